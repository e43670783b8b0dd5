"""Parse the text layer of manuals and warranty certificates into typed tables, chunks and prompts.

Extractors, predicates and scorers are plain functions over columns, so a model-backed UDF can replace any of the
pattern-based defaults.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    element_at,
    greatest,
    instr,
    lit,
    posexplode,
    regexp_extract_all,
    substring,
    when,
)

from tillhouse.functions.arithmetic import ratio_half_up
from tillhouse.functions.text import (
    MISSING_PLACEHOLDER,
    file_stem,
    fill_template,
    find_words,
    extract_labelled_value,
    is_full_match,
)
from tillhouse.operators.relational import dedup_latest, skew_join

# Takes a text column and field names, and returns each field's raw value, or null.
Extractor = Callable[[Column, Sequence[str]], Mapping[str, Column]]
# Takes a text column and a category, and returns a match score.
Scorer = Callable[[Column, str], Column]

MANUAL_FOLDER = "obj://docs/manuals/"
WARRANTY_FOLDER = "obj://docs/warranties/"
URI = "source_pdf_uri"
CONTENT = "extracted_full_content"

# Fields for each document type, in the order they appear in the consolidated text.
MANUAL_FIELDS = (
    "document_title",
    "document_part_no",
    "equipment_covered",
    "system_specifications",
    "ports_and_power_budgets",
    "fru_service_procedures",
    "diagnostics_and_error_codes",
    "software_and_os_stacks",
    "offline_and_compliance_rules",
)
WARRANTY_FIELDS = (
    "product_id",
    "product_name",
    "brand",
    "category",
    "retail_price_usd",
    "warranty_duration_months",
    "warranty_start",
    "coverage_type",
    "service_level",
    "service_region",
    "coverage_scope_details",
    "exclusions_and_limitations",
    "official_retailer_guarantee_and_sla",
    "support_and_claims_process",
    "support_url",
    "support_email",
)
# Validation regex and target data type for each numeric warranty field.
WARRANTY_NUMBERS = {
    "retail_price_usd": (r"\d{1,9}(?:\.\d+)?", "double"),
    "warranty_duration_months": (r"\d{1,9}", "bigint"),
}
_TRANSCRIPTION = "FULL TEXT TRANSCRIPTION"


def _format_label(field: str) -> str:
    return field.replace("_", " ").upper()


def labelled_lines(text: Column, fields: Sequence[str]) -> dict[str, Column]:
    """Extract each field from its first matching ``Label: value`` line. This is the default extractor."""
    return {
        field: extract_labelled_value(text, _format_label(field)) for field in fields
    }


def with_value_aliases(
    extractor: Extractor, field: str, aliases: Mapping[str, str]
) -> Extractor:
    """Wrap an extractor to replace values of ``field`` that exactly match a key in ``aliases``."""

    def extract(text: Column, fields: Sequence[str]) -> dict[str, Column]:
        values = dict(extractor(text, fields))
        if field in values:
            replacements = (
                when(values[field] == alias, value) for alias, value in aliases.items()
            )
            values[field] = coalesce(*replacements, values[field])
        return values

    return extract


def filter_pdfs(objects: DataFrame, folder: str) -> DataFrame:
    """Filter the object table to PDF files under ``folder``."""
    return objects.filter(col("uri").startswith(folder) & col("uri").endswith(".pdf"))


def extract_fields(
    objects: DataFrame, fields: Sequence[str], extractor: Extractor = labelled_lines
) -> DataFrame:
    """Return each document's URI, ``updated``, ``text`` and raw fields. Unreadable documents are kept, with nulls."""
    values = extractor(col("text"), fields)
    return objects.select(
        col("uri").alias(URI),
        "updated",
        "text",
        *(values[field].alias(field) for field in fields),
    )


def extract_manuals(
    objects: DataFrame,
    extractor: Extractor = labelled_lines,
    folder: str = MANUAL_FOLDER,
) -> DataFrame:
    """Extract each manual's sections and consolidate them under headings, followed by the full text."""
    sections = "".join(
        f"## {_format_label(field)}\n{{{field}}}\n\n" for field in MANUAL_FIELDS[2:]
    )
    title = "# DOCUMENT: {document_title} (Part No: {document_part_no})\n"
    content = fill_template(f"{title}{sections}## {_TRANSCRIPTION}\n{{text}}")
    extracted = extract_fields(filter_pdfs(objects, folder), MANUAL_FIELDS, extractor)
    return extracted.select(
        URI,
        file_stem(URI).alias("document_filename"),
        *MANUAL_FIELDS,
        content.alias(CONTENT),
        "updated",
    )


def extract_warranties(
    objects: DataFrame,
    extractor: Extractor = labelled_lines,
    folder: str = WARRANTY_FOLDER,
) -> DataFrame:
    """Extract each certificate's typed terms and consolidate them one per line, followed by the full text."""
    extracted = extract_fields(filter_pdfs(objects, folder), WARRANTY_FIELDS, extractor)
    validated = extracted.withColumns(
        {
            field: when(is_full_match(col(field), pattern), col(field))
            for field, (pattern, _) in WARRANTY_NUMBERS.items()
        }
    )
    terms = fill_template(
        "".join(f"{_format_label(field)}: {{{field}}}\n" for field in WARRANTY_FIELDS)
    )
    consolidated = validated.withColumn(CONTENT, concat_ws("", terms, "text"))
    typed = consolidated.withColumns(
        {
            field: col(field).cast(dtype)
            for field, (_, dtype) in WARRANTY_NUMBERS.items()
        }
    )
    return typed.select(URI, *WARRANTY_FIELDS, CONTENT, "updated")


def get_latest_documents(documents: DataFrame, key: str) -> DataFrame:
    """Return the most recently updated document per non-null ``key``, breaking ties by the greatest URI."""
    return dedup_latest(documents.dropna(subset=key), [key], ["updated", URI])


def flag_documents(documents: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Add one boolean column per named predicate, treating null as false."""
    return documents.withColumns(
        {name: predicate.eqNullSafe(True) for name, predicate in predicates.items()}
    )


def make_keyword_scorer(keywords: Mapping[str, Sequence[str]]) -> Scorer:
    """Create a scorer that counts occurrences of a category's keywords in a text."""
    all_keywords = [word for words in keywords.values() for word in words]

    def score(text: Column, category: str) -> Column:
        # The inner search is the same for all categories, so Spark scans the text only once.
        return F.size(
            find_words(
                array_join(find_words(text, all_keywords), " "), keywords[category]
            )
        )

    return score


def classify_documents(
    documents: DataFrame, categories: Sequence[str], scorer: Scorer
) -> DataFrame:
    """Add the top-scoring ``product_category`` for ``text`` and its ``score``. Ties go to the first category listed."""
    scores = array(*(scorer(col("text"), category) for category in categories))
    best_index = coalesce(array_position("_scores", col("score")), lit(1)).cast("int")
    scored = documents.withColumn("_scores", scores).withColumn(
        "score", array_max("_scores")
    )
    return scored.withColumn(
        "product_category", element_at(lit(list(categories)), best_index)
    ).drop("_scores")


def chunk_text(
    documents: DataFrame, text_column: str, size: int = 500, overlap: int = 100
) -> DataFrame:
    """Replace a text column with overlapping chunks (``chunk_index``, ``chunk_content``), sized in code points."""
    if not 0 <= overlap < size:
        raise ValueError(
            f"the overlap must be at least 0 and below the size of {size}, got {overlap}"
        )
    # Single pass: a lookahead captures each chunk, then the match advances one stride. Substrings would each
    # rescan the text from the start.
    chunks = regexp_extract_all(
        text_column, lit(f"(?s)(?=(.{{1,{size}}})).{{1,{size - overlap}}}"), 1
    )
    return documents.select(
        "*", posexplode(chunks).alias("chunk_index", "chunk_content")
    ).drop(text_column)


def chunk_manuals(manuals: DataFrame, size: int = 500, overlap: int = 100) -> DataFrame:
    """Chunk extracted manuals, labelling each chunk with its equipment and the ``section`` containing its midpoint."""
    headings = [*map(_format_label, MANUAL_FIELDS[2:]), _TRANSCRIPTION]
    section_offsets = array(
        *(instr(CONTENT, f"\n## {heading}\n") for heading in headings)
    ).alias("starts")
    chunks = chunk_text(
        manuals.select(URI, "equipment_covered", section_offsets, CONTENT),
        CONTENT,
        size,
        overlap,
    )
    midpoint = col("chunk_index") * (size - overlap) + F.length("chunk_content") / 2
    section_index = F.size(F.filter("starts", lambda offset: offset <= midpoint))
    return chunks.withColumn(
        "section", lit(["DOCUMENT", *headings])[section_index]
    ).drop("starts")


def build_grounded_prompts(
    incidents: DataFrame, manuals: DataFrame, template: str
) -> DataFrame:
    """Join each incident to the latest manual for its terminal model and render a ``prompt`` from both."""
    latest_manuals = get_latest_documents(manuals, "equipment_covered").withColumn(
        "terminal_model", col("equipment_covered")
    )
    return skew_join(incidents, latest_manuals, "terminal_model").withColumn(
        "prompt", fill_template(template)
    )


def audit_completeness(manuals: DataFrame) -> DataFrame:
    """Report the populated fields and consolidated text length of each extracted manual."""
    return manuals.select(
        URI,
        *(col(field).isNotNull().alias(f"has_{field}") for field in MANUAL_FIELDS),
        substring("equipment_covered", 1, 40).alias("equipment_preview"),
        F.length(CONTENT).alias("full_content_char_count"),
    )


def evaluate_extraction_quality(warranties: DataFrame, min_chars: int) -> DataFrame:
    """Summarize in one row whether every certificate has a name, a price, a duration and enough text to embed."""
    length = F.length(CONTENT)
    missing_counts = {
        "n_missing_name": count_if(
            coalesce("product_name", lit(MISSING_PLACEHOLDER)) == MISSING_PLACEHOLDER
        ),
        "n_missing_price": count_if(col("retail_price_usd").isNull()),
        "n_missing_duration": count_if(col("warranty_duration_months").isNull()),
    }
    return warranties.agg(
        F.count("*").alias("total_rows"),
        *(count.alias(name) for name, count in missing_counts.items()),
        ratio_half_up(F.sum(length), F.count("*"), 1).alias("avg_content_chars"),
        F.min(length).alias("min_content_chars"),
        F.max(length).alias("max_content_chars"),
        ((greatest(*missing_counts.values()) == 0) & (F.min(length) >= min_chars))
        .eqNullSafe(True)
        .alias("passed"),
    )
