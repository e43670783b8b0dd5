"""End-to-end tests that each corpus pipeline stage removes only the documents it targets."""

import hashlib

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import generate_text, replace_words
from tests.support import create_arrow_table, collect_tuples
from tillhouse.llm.jobs import PIECE_MODEL, tokenizer_path

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, key int"
)


def write_input_tables(input_dir, texts, labels, benchmark_items):
    documents = [
        (doc_id, text, None, None, text and len(text) or None, 7)
        for doc_id, text in texts
    ]
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, documents), input_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id long, toxic int", labels),
        input_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id long, text string", enumerate(benchmark_items)),
        input_dir / "benchmark.parquet",
    )


def test_tokenized_output_reflects_all_stages(spark, tmp_path):
    # The toxic word and the secret token are synthetic.
    item = generate_text("item", 30)
    token = hashlib.sha1(b"made up").hexdigest()
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)} | {
        50: None,
        51: "",
        None: generate_text("no id", 80),
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 80)} zorkface" for doc_id in range(30, 41)
    }
    duplicates = {60: clean[0], 61: replace_words(clean[1], [40])}
    contaminated = {70: f"{generate_text(70, 80)} {replace_words(item, [5, 15, 25])}"}
    retained = {
        80: f'{generate_text(80, 80)} token = "{token}"',
        81: toxic[30].removesuffix("zorkface"),
    }
    texts = clean | toxic | duplicates | contaminated | retained
    write_input_tables(
        tmp_path,
        [*texts.items(), (2, clean[2])],
        [(doc_id, int(doc_id in toxic)) for doc_id in range(40)],
        [item],
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    remaining_ids = set(texts)
    for (stage_name, _), removed in zip(
        corpus_pipeline.STAGES, [toxic, duplicates, contaminated, {}]
    ):
        stage_df, remaining_ids = spark.read.parquet(
            str(tmp_path / "out" / stage_name)
        ), remaining_ids - set(removed)
        assert (
            stage_df.dtypes
            == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        )
        assert {
            doc_id for (doc_id,) in collect_tuples(stage_df, "doc_id")
        } == remaining_ids
    decode = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL)).decode
    expected = {
        doc_id: (texts[doc_id] or "").replace(token, "[SECRET]")
        for doc_id in remaining_ids
    }
    assert encoded_df.count() == len(expected)
    assert {
        doc_id: decode(ids)
        for doc_id, ids in collect_tuples(encoded_df, "doc_id", "ids")
    } == expected


def test_empty_tables(spark, tmp_path):
    write_input_tables(tmp_path, [], [], [])
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
