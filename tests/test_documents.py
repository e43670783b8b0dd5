"""Tests for document extraction, chunking, classification and model inference. All documents are synthetic."""

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    append_to_table,
    create_df,
    run_sql,
    sample_dir,
    collect_tuples,
    utc,
)
from tillhouse.operators.documents import (
    CONTENT,
    URI,
    chunk_text,
    classify_documents,
    extract_manuals,
    extract_warranties,
    evaluate_extraction_quality,
    make_keyword_scorer,
)
from tillhouse.operators.inference import (
    excerpting_memo_model,
    generate_text,
    make_model_extractor,
)
from tillhouse.plans import documents, documents_sql


def stored(prefix, texts):
    return [
        {
            "uri": f"obj://docs/{prefix}/{name}",
            "updated": utc("2026-01-01"),
            "text": text,
        }
        for name, text in texts.items()
    ]


def test_extracts_field_from_first_line_starting_with_label(spark):
    texts = {
        "crlf.pdf": "BRAND:\t Élan: two \r\nBrand: second",
        "empty first.pdf": "brand: \r\nBrand: second",
        "mid line.pdf": "Sub brand: no\n Brand: no\nx\rBrand: no",
        "unreadable.pdf": None,
        "other.PDF": "Brand: skipped",
    }
    extracted = extract_warranties(
        create_df(spark, "document_objects", stored("warranties", texts))
    )
    assert collect_tuples(extracted, "brand") == [
        ("Élan: two",),
        (None,),
        (None,),
        (None,),
    ]
    assert collect_tuples(extracted, CONTENT)[3][0].endswith("SUPPORT EMAIL: N/A\n")


def test_casts_numeric_fields_and_preserves_source_format_in_content(spark):
    texts = {
        "a.pdf": "Product Name: Kettle\nRetail Price USD: 019.50\nWarranty Duration Months: 24",
        "b.pdf": "Product Name: N/A\nRetail Price USD: $19\nWarranty Duration Months: two",
    }
    extracted = extract_warranties(
        create_df(spark, "document_objects", stored("warranties", texts))
    )
    assert collect_tuples(
        extracted, "retail_price_usd", "warranty_duration_months"
    ) == [(19.5, 24), (None, None)]
    (valid_content,), (invalid_content,) = collect_tuples(extracted, CONTENT)
    assert (
        "RETAIL PRICE USD: 019.50\n" in valid_content
        and "RETAIL PRICE USD: N/A\n" in invalid_content
    )
    assert collect_tuples(
        evaluate_extraction_quality(extracted, 1), "n_missing_name", "passed"
    ) == [(1, False)]
    assert collect_tuples(
        evaluate_extraction_quality(extracted.limit(1), len(valid_content)), "passed"
    ) == [(True,)]
    assert collect_tuples(
        evaluate_extraction_quality(extracted.limit(1), len(valid_content) + 1),
        "passed",
    ) == [(False,)]


def test_model_extractor_returns_null_for_failed_documents(spark):
    extractor = make_model_extractor(lambda text, fields: {fields[0]: 100 // int(text)})
    objects = create_df(
        spark,
        "document_objects",
        stored("manuals", {"a.pdf": "4", "b.pdf": "0", "c.pdf": None}),
    )
    assert collect_tuples(
        extract_manuals(objects, extractor), "document_filename", "document_title"
    ) == [
        ("a", "25"),
        ("b", None),
        ("c", None),
    ]


def test_chunking_splits_by_code_point_and_keeps_partial_chunks(spark):
    texts = [
        ("a😀\né\r" * 30_000)[:length]
        for length in (0, 1, 400, 401, 500, 501, 14_725, 150_000)
    ]
    chunks = chunk_text(
        create_df(spark, "id int, text string", [*enumerate(texts), (99, None)]), "text"
    )
    assert collect_tuples(chunks) == [
        (doc_id, start // 400, text[start : start + 500])
        for doc_id, text in enumerate(texts)
        for start in range(0, len(text), 400)
    ]
    with pytest.raises(ValueError):
        chunk_text(chunks, "chunk_content", size=10, overlap=10)


def test_classification_counts_whole_words_and_breaks_ties_by_category_order(spark):
    keywords = {"first": ["oven"], "second": ["ring", "ringtone"]}
    texts = [
        "RING, ring_tone éring ringtone; oven",
        "oven ring",
        "string rings ring2",
        None,
    ]
    classified = classify_documents(
        create_df(spark, "text string", zip(texts)),
        list(keywords),
        make_keyword_scorer(keywords),
    )
    assert collect_tuples(classified, "product_category", "score") == [
        ("second", 4),
        ("first", 1),
        ("first", 0),
        ("first", 0),
    ]


def test_generate_text_falls_back_on_model_errors_and_invalid_output(spark):
    def stub_model(prompt, document):
        return {"fine": f"{prompt} fine", "silent": None, "odd": 7}[document["text"]]

    responses = generate_text(
        create_df(spark, "text string", zip(["fine", "silent", "odd", None])),
        lit("say"),
        ["text"],
        stub_model,
    )
    assert collect_tuples(responses, "result", "status") == [
        ("say fine", "OK"),
        *[("CANNOT_READ_FILE", "UNREADABLE")] * 3,
    ]


def test_incident_prompts_and_memos_are_grounded_in_matching_manual(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_sql(documents_sql.INCIDENTS_WITH_MANUALS, data_dir)
    prompts = documents.incident_grounded_prompts(spark, data_dir)
    memos = documents.incident_memo_generation(spark, data_dir)
    key_columns = ["event_id", *documents.INCIDENT_FIELDS, URI]
    assert_same_rows(prompts.drop("prompt"), expected.select(key_columns))
    assert_same_rows(
        memos.filter("status = 'OK'").select(*key_columns), expected.select(key_columns)
    )

    prompts_by_event = dict(collect_tuples(prompts, "event_id", "prompt"))
    memos_by_event = dict(collect_tuples(memos, "event_id", "memo"))
    for row in expected.to_pylist():
        for name in (*documents.INCIDENT_FIELDS, "text", *documents.REPAIR_SECTIONS):
            assert (row[name] or "") in prompts_by_event[row["event_id"]]
        assert (row["fru_service_procedures"] or "") in memos_by_event[row["event_id"]]


def test_prompt_template_uses_verbatim_values_from_latest_manual(spark, tmp_path):
    manuals = {
        name: f"Equipment Covered: Lane 1\nFRU Service Procedures: {{text}} {name}"
        for name in ("a.pdf", "b.pdf")
    }
    append_to_table(tmp_path, "document_objects", stored("manuals", manuals))
    contents = [
        '{"terminal_model": "Lane 1", "store_id": 7}',
        '{"terminal_model": "lane 1"}',
        '{"terminal_model": "Lane 1"',
    ]
    append_to_table(
        tmp_path,
        "agent_events",
        [
            {"event_type": "TERMINAL_INCIDENT", "content": content}
            for content in contents
        ],
    )
    prompts = documents.incident_grounded_prompts(
        spark, str(tmp_path), template="{store_id}: {fru_service_procedures}"
    )
    assert collect_tuples(prompts, "prompt") == [("N/A: {text} b.pdf",)]


def test_offline_memo_quotes_only_matching_error_code_entry():
    incident = dict.fromkeys(
        [*documents.INCIDENT_FIELDS, "text", *documents.REPAIR_SECTIONS]
    )
    incident["diagnostics_and_error_codes"] = (
        "ERR-FAN-12 means dust. Blow it out. ERR-FAN-1 means a jam. Free it."
    )
    memo = excerpting_memo_model("", incident | {"incident_code": "ERR-FAN-1"})
    assert "ERR-FAN-1 means a jam. Free it." in memo and "dust" not in memo
    assert "doesn't list this fault" in excerpting_memo_model("", incident)
