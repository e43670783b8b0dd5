"""Corpus preprocessing pipeline: filter toxic text, deduplicate, decontaminate, redact secrets, and tokenize.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. The input directory must contain ``documents``, toxicity
``labels`` for a subset of them, and the ``benchmark`` to decontaminate against.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jobs import PIECE_MODEL, read_corpus_table, tokenizer_path
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.secret_examples import train_default_filter
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session
from tillhouse.sources.workspace import output_folder
from tillhouse.sources.writers import write_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are toxic."""
    return drop_toxic(
        docs,
        read_corpus_table(spark, sf_dir, "labels"),
        labelled_docs=read_corpus_table(spark, sf_dir),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars`` from the redacted text."""
    redacted_df = redact_secrets(docs, train_default_filter(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids``, their byte ``offsets`` in the cleaned text, and ``n_tokens``."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet table named after the stage, which the next one reads."""
    output_root = output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = write_table(
            stage_fn(spark, docs, sf_dir), f"{output_root}/{stage_name}", "error"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
