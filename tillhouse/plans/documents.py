"""Extraction, classification and LLM inference jobs for manuals and warranty certificates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.text import file_stem, contains_any
from tillhouse.operators.documents import (
    CONTENT,
    MANUAL_FIELDS,
    URI,
    WARRANTY_FOLDER,
    Extractor,
    Scorer,
    classify_documents,
    audit_completeness,
    extract_manuals,
    extract_warranties,
    evaluate_extraction_quality,
    flag_documents,
    build_grounded_prompts,
    make_keyword_scorer,
    labelled_lines,
    filter_pdfs,
)
from tillhouse.operators.inference import (
    TextModel,
    cover_sheet_model,
    excerpting_memo_model,
    generate_text,
)
from tillhouse.operators.relational import repartition_across_cores
from tillhouse.operators.telemetry import extract_events
from tillhouse.sources.readers import read_source, read_table
from tillhouse.sources.workspace import output_folder
from tillhouse.sources.writers import write_table

# Keywords for each product category. Categories are listed in order of precedence.
CATEGORY_KEYWORDS = {
    "Smartphones & Tablets": ("phone", "tablet"),
    "Laptops & Computing": ("laptop", "keyboard", "desktop"),
    "Audio & Headphones": ("earbuds", "speaker", "soundbar"),
    "Wearables & Smartwatches": ("watch", "tracker", "ring"),
    "Home & Kitchen Appliances": ("kettle", "oven", "blender"),
    "Cameras & Imaging": ("camera", "lens", "printer"),
}
CATEGORIES = tuple(CATEGORY_KEYWORDS)
CATEGORY_SCORER = make_keyword_scorer(CATEGORY_KEYWORDS)

INCIDENT_FIELDS = ("store_id", "pos_terminal_id", "terminal_model", "incident_code")
REPAIR_SECTIONS = (
    "diagnostics_and_error_codes",
    "fru_service_procedures",
    "offline_and_compliance_rules",
)
COVER_SHEET_PROMPT = "Name this manual's title, its equipment and its part number, separated by vertical bars."
MEMO_TEMPLATE = """\
Write a short repair memo for the staff of {store_id}. Rely on the manual excerpts alone, and say so if they \
don't cover the fault.

Lane {pos_terminal_id}, a {terminal_model}, shows {incident_code}. The staff report: {text}

What the codes mean: {diagnostics_and_error_codes}

How to replace parts: {fru_service_procedures}

How to trade in the meantime: {offline_and_compliance_rules}
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object table, which includes the text layer of every stored file."""
    return read_table(spark, data_dir, "document_objects")


def read_manuals(spark: SparkSession, folder: str, stored: str | None) -> DataFrame:
    """Read ``manual_extraction_load`` output (any extractor) from ``stored``, or run the default extraction."""
    return (
        read_source(spark, stored)
        if stored
        else extract_manuals(read_documents(spark, folder))
    )


def read_warranties(spark: SparkSession, folder: str, stored: str | None) -> DataFrame:
    """Read ``warranty_extraction_load`` output (any extractor) from ``stored``, or run the default extraction."""
    return (
        read_source(spark, stored)
        if stored
        else extract_warranties(read_documents(spark, folder))
    )


def _build_policy_questions() -> dict[str, Column]:
    coverage = col("coverage_scope_details")
    guarantee = col("official_retailer_guarantee_and_sla")
    return {
        "has_accidental_damage_coverage": contains_any(
            coverage, ["accidental damage", "drops", "liquid spills"]
        ),
        "offers_replacement_option": contains_any(
            guarantee, ["replacement", "refund", "exchange"]
        ),
    }


def _build_incident_prompts(
    spark: SparkSession, data_dir: str, template: str
) -> DataFrame:
    incidents = extract_events(
        read_table(spark, data_dir, "agent_events"),
        "TERMINAL_INCIDENT",
        *INCIDENT_FIELDS,
        "text",
    )
    return build_grounded_prompts(
        incidents, extract_manuals(read_documents(spark, data_dir)), template
    )


def manual_extraction_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    extractor: Extractor = labelled_lines,
) -> DataFrame:
    """Extract each equipment manual's sections and consolidated text, and write them to a table."""
    manuals = extract_manuals(read_documents(spark, data_dir), extractor)
    return write_table(manuals, f"{output_folder(spark, output_dir)}/manuals").drop(
        "updated"
    )


def warranty_extraction_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    extractor: Extractor = labelled_lines,
) -> DataFrame:
    """Extract each warranty certificate's typed fields and consolidated text, and write them to a table."""
    warranties = extract_warranties(read_documents(spark, data_dir), extractor)
    return write_table(
        warranties, f"{output_folder(spark, output_dir)}/warranties"
    ).drop("updated")


def manual_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields were extracted from each manual, along with its content length."""
    return audit_completeness(extract_manuals(read_documents(spark, data_dir)))


def warranty_extraction_gate(
    spark: SparkSession, data_dir: str, *, min_chars: int = 800
) -> DataFrame:
    """Check whether the extracted warranties meet the completeness and length requirements for embedding."""
    return evaluate_extraction_quality(
        extract_warranties(read_documents(spark, data_dir)), min_chars
    )


def warranty_policy_flags(
    spark: SparkSession, data_dir: str, *, questions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute boolean policy flags for each certificate, by default for accidental damage and replacement."""
    conditions = _build_policy_questions() if questions is None else questions
    flagged = flag_documents(
        extract_warranties(read_documents(spark, data_dir)), conditions
    )
    return flagged.select(URI, file_stem(URI).alias("document_name"), *conditions)


def warranty_classification(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = CATEGORIES,
    scorer: Scorer = CATEGORY_SCORER,
) -> DataFrame:
    """Classify each certificate into exactly one product category. No training is required."""
    certificates = filter_pdfs(read_documents(spark, data_dir), WARRANTY_FOLDER)
    return classify_documents(certificates, categories, scorer).select(
        "uri", "product_category", "score"
    )


def manual_batch_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    prompt: str = COVER_SHEET_PROMPT,
    model: TextModel = cover_sheet_model,
) -> DataFrame:
    """Run the model on every manual with the same prompt, and return a result and status for each."""
    manuals = extract_manuals(
        repartition_across_cores(read_documents(spark, data_dir), "uri")
    )
    return generate_text(manuals, lit(prompt), [*MANUAL_FIELDS, CONTENT], model).select(
        URI, "result", "status"
    )


def incident_grounded_prompts(
    spark: SparkSession, data_dir: str, *, template: str = MEMO_TEMPLATE
) -> DataFrame:
    """Build a memo prompt for each terminal incident, grounded in the repair sections of the terminal's manual."""
    return _build_incident_prompts(spark, data_dir, template).select(
        "event_id", *INCIDENT_FIELDS, URI, "prompt"
    )


def incident_memo_generation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    template: str = MEMO_TEMPLATE,
    model: TextModel = excerpting_memo_model,
) -> DataFrame:
    """Generate a repair memo for each incident from the terminal's manual, and write the memos to a table."""
    prompts = repartition_across_cores(
        _build_incident_prompts(spark, data_dir, template), "event_id"
    )
    responses = generate_text(
        prompts, col("prompt"), [*INCIDENT_FIELDS, "text", *REPAIR_SECTIONS], model
    )
    memos = responses.select(
        "event_id", *INCIDENT_FIELDS, URI, col("result").alias("memo"), "status"
    )
    return write_table(memos, f"{output_folder(spark, output_dir)}/incident_memos")
