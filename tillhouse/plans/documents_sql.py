"""DuckDB reference queries for the document jobs."""

from tillhouse.operators.documents import MANUAL_FIELDS, WARRANTY_FIELDS
from tillhouse.plans.shared_sql import EVENTS, divide_half_up, json_string


def _format_label(field: str) -> str:
    return field.replace("_", " ")


def _extract_fields_sql(folder: str, fields: tuple[str, ...]) -> str:
    field_exprs = ", ".join(
        rf"""nullif(trim([line FOR line IN lines IF starts_with(lower(line), '{_format_label(field)}:')][1][{len(field) + 2}:],
            E' \t\r'), '') AS {field}"""
        for field in fields
    )
    return rf"""(
    SELECT uri AS source_pdf_uri, updated, text, {field_exprs}
    FROM (SELECT *, string_split(text, E'\n') AS lines FROM document_objects)
    WHERE starts_with(uri, 'obj://docs/{folder}/') AND ends_with(uri, '.pdf'))"""


_FILENAME_STEM = "string_split(source_pdf_uri, '/')[-1][:-5]"
_SECTIONS = " || ".join(
    rf"E'## {_format_label(field).upper()}\n' || coalesce({field}, 'N/A') || E'\n\n'"
    for field in MANUAL_FIELDS[2:]
)
_TERMS = " || ".join(
    rf"'{_format_label(field).upper()}: ' || coalesce({field}, 'N/A') || E'\n'"
    for field in WARRANTY_FIELDS
)

MANUALS = rf"""(
SELECT source_pdf_uri, {_FILENAME_STEM} AS document_filename, {", ".join(MANUAL_FIELDS)},
    '# DOCUMENT: ' || coalesce(document_title, 'N/A') || ' (Part No: ' || coalesce(document_part_no, 'N/A') || E')\n'
        || {_SECTIONS} || E'## FULL TEXT TRANSCRIPTION\n' || coalesce(text, 'N/A') AS extracted_full_content,
    updated
FROM {_extract_fields_sql("manuals", MANUAL_FIELDS)})"""

WARRANTIES = rf"""(
SELECT * EXCLUDE (text) REPLACE (
        retail_price_usd::DOUBLE AS retail_price_usd, warranty_duration_months::BIGINT AS warranty_duration_months),
    {_TERMS} || coalesce(text, '') AS extracted_full_content
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(retail_price_usd, '\d{{1,9}}(\.\d+)?') THEN retail_price_usd END
            AS retail_price_usd,
        CASE WHEN regexp_full_match(warranty_duration_months, '\d{{1,9}}') THEN warranty_duration_months END
            AS warranty_duration_months)
    FROM {_extract_fields_sql("warranties", WARRANTY_FIELDS)}))"""

RAW_WARRANTY_DURATIONS = f"""(
SELECT source_pdf_uri, warranty_duration_months AS printed_duration FROM {_extract_fields_sql("warranties", WARRANTY_FIELDS)})"""

NEWEST_FIRST = "ORDER BY updated DESC, source_pdf_uri DESC"
CURRENT_WARRANTIES = f"""(
SELECT * FROM {WARRANTIES} WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id {NEWEST_FIRST}) = 1)"""

MANUAL_EXTRACTION_LOAD = f"SELECT * EXCLUDE (updated) FROM {MANUALS}"
WARRANTY_EXTRACTION_LOAD = f"SELECT * EXCLUDE (updated) FROM {WARRANTIES}"

MANUAL_COMPLETENESS_AUDIT = f"""
SELECT source_pdf_uri, {", ".join(f"{field} IS NOT NULL AS has_{field}" for field in MANUAL_FIELDS)},
    equipment_covered[:40] AS equipment_preview, length(extracted_full_content)::INT AS full_content_char_count
FROM {MANUALS}"""

WARRANTY_EXTRACTION_GATE = f"""
SELECT count(*) AS total_rows,
    count(*) FILTER (product_name IS NULL OR product_name = 'N/A') AS n_missing_name,
    count(*) FILTER (retail_price_usd IS NULL) AS n_missing_price,
    count(*) FILTER (warranty_duration_months IS NULL) AS n_missing_duration,
    {divide_half_up("sum(chars)", "count(*)", 1)} AS avg_content_chars,
    min(chars) AS min_content_chars, max(chars) AS max_content_chars,
    coalesce(n_missing_name + n_missing_price + n_missing_duration = 0 AND min_content_chars >= 800, false) AS passed
FROM (SELECT *, length(extracted_full_content)::INT AS chars FROM {WARRANTIES})"""

WARRANTY_POLICY_FLAGS = f"""
SELECT source_pdf_uri, {_FILENAME_STEM} AS document_name,
    regexp_matches(lower(coalesce(coverage_scope_details, '')), 'accidental damage|drops|liquid spills')
        AS has_accidental_damage_coverage,
    regexp_matches(lower(coalesce(official_retailer_guarantee_and_sla, '')), 'replacement|refund|exchange')
        AS offers_replacement_option
FROM {WARRANTIES}"""

WARRANTY_CLASSIFICATION = """
SELECT uri, category.name AS product_category,
    len([word FOR word IN words IF list_contains(category.keywords, lower(word))])::INT AS score
FROM (
    SELECT uri, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS words, unnest([
        {'place': 1, 'name': 'Smartphones & Tablets', 'keywords': ['phone', 'tablet']},
        {'place': 2, 'name': 'Laptops & Computing', 'keywords': ['laptop', 'keyboard', 'desktop']},
        {'place': 3, 'name': 'Audio & Headphones', 'keywords': ['earbuds', 'speaker', 'soundbar']},
        {'place': 4, 'name': 'Wearables & Smartwatches', 'keywords': ['watch', 'tracker', 'ring']},
        {'place': 5, 'name': 'Home & Kitchen Appliances', 'keywords': ['kettle', 'oven', 'blender']},
        {'place': 6, 'name': 'Cameras & Imaging', 'keywords': ['camera', 'lens', 'printer']}]) AS category
    FROM document_objects WHERE starts_with(uri, 'obj://docs/warranties/') AND ends_with(uri, '.pdf'))
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY score DESC, category.place) = 1"""

MANUAL_BATCH_INFERENCE = f"""
SELECT source_pdf_uri,
    CASE WHEN legible THEN concat_ws(' | ',
        coalesce(document_title, 'N/A'), coalesce(equipment_covered, 'N/A'), coalesce(document_part_no, 'N/A'))
        ELSE 'CANNOT_READ_FILE' END AS result,
    CASE WHEN legible THEN 'OK' ELSE 'UNREADABLE' END AS status
FROM (SELECT *, coalesce(document_title, equipment_covered, document_part_no) IS NOT NULL AS legible FROM {MANUALS})"""

INCIDENTS_WITH_MANUALS = f"""
SELECT *
FROM (
    SELECT event_id, {json_string("store_id")} AS store_id, {json_string("pos_terminal_id")} AS pos_terminal_id,
        {json_string("terminal_model")} AS terminal_model, {json_string("incident_code")} AS incident_code,
        {json_string("text")} AS text
    FROM {EVENTS} WHERE event_type = 'TERMINAL_INCIDENT')
JOIN (SELECT * FROM {MANUALS} QUALIFY row_number() OVER (PARTITION BY equipment_covered {NEWEST_FIRST}) = 1)
    ON terminal_model = equipment_covered"""
