"""Tests that model failures are never silent: searches fail, and checkouts or windows go to an audit queue."""

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    collect_multiset,
    make_checkout,
    run_sql,
    sample_dir,
    collect_tuples,
)
from tillhouse.operators.embeddings import DEFAULT_EMBEDDER, Embedder
from tillhouse.operators.inference import BatchModel, generate_text
from tillhouse.plans import documents, retrieval, retrieval_sql

ORDER = "order_anomaly_model"
CASHIER = "cashier_abuse_model"


def test_embedder_outage_fails_searches_and_preserves_stored_embeddings(
    spark, tmp_path
):
    def raise_connection_error(texts):
        raise ConnectionError("outage staged by the test")

    data_dir = sample_dir("sf0.001")
    output_dir = str(tmp_path)
    retrieval.manual_semantic_search(spark, data_dir, output_dir=output_dir)
    retrieval.manual_chunk_index_build(spark, data_dir, output_dir=output_dir)
    searches = {
        retrieval.manual_semantic_search: {"output_dir": output_dir},
        retrieval.warranty_semantic_search: {},
        retrieval.guarded_manual_retrieval: {
            "stored_chunks": f"{output_dir}/manual_chunks"
        },
    }
    for search, kwargs in searches.items():
        with pytest.raises(Exception, match="outage staged by the test"):
            search(
                spark,
                data_dir,
                embedder=Embedder(DEFAULT_EMBEDDER.dimensions, raise_connection_error),
                **kwargs,
            ).collect()
    hits_df = retrieval.manual_semantic_search(
        spark, data_dir, stored_embeddings=f"{output_dir}/manual_embeddings"
    )
    assert_same_rows(hits_df, run_sql(retrieval_sql.MANUAL_SEMANTIC_SEARCH, data_dir))


def test_model_is_loaded_once_per_task_and_called_in_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    load_count = spark.sparkContext.accumulator(0)
    call_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda batch: call_count.add(1) or [
            f"{prompt} {100 // context['id']}" for prompt, context in batch
        ]

    responses_df = generate_text(
        spark.range(200, numPartitions=2),
        lit("about"),
        ["id"],
        BatchModel(load_model, 10),
    )
    assert collect_tuples(responses_df, "result")[:3] == [
        ("CANNOT_READ_FILE",),
        ("about 100",),
        ("about 50",),
    ]
    assert (load_count.value, call_count.value) == (2, 20 + 10)


def test_memo_model_receives_grounded_prompt(spark):
    data_dir = sample_dir("sf0.001")
    template = "{incident_code}: {fru_service_procedures}"
    memos_df = documents.incident_memo_generation(
        spark, data_dir, template=template, model=lambda prompt, context: prompt
    )
    prompts = collect_multiset(
        documents.incident_grounded_prompts(spark, data_dir, template=template),
        "event_id",
        "prompt",
    )
    assert (
        collect_multiset(memos_df, "event_id", "memo") == prompts
        and len({prompt for _, prompt in prompts}) > 1
    )
