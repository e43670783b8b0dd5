"""Jobs that run each text operator on its full input table: ``documents``, ``pages`` or ``conversations``."""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    element_at,
    get,
    length,
    lit,
    sha2,
    size,
)

from tillhouse.llm.chats import render_conversations
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.secret_examples import train_default_filter
from tillhouse.llm.secret_scan import SecretFilter, scan_secrets
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, KnnConfig, score_toxicity
from tillhouse.llm.urls import UrlRule, apply_url_rules
from tillhouse.sources.readers import table_path
from tillhouse.sources.workspace import output_folder

ID_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """Resolve a vocabulary file's path relative to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def adaptive_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    spreads: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Evaluate each document's quality against thresholds learned for its language and source."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir), spreads=spreads, min_documents=min_documents
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def maximal_conversations(
    spark: SparkSession, data_dir: str, *, turns_per_row: int = 4096
) -> DataFrame:
    """Render logged conversations as training text, dropping earlier snapshots of the same chat."""
    return render_conversations(
        read_corpus_table(spark, data_dir, "conversations"), turns_per_row=turns_per_row
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, verbatim or with some words replaced."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, voting: KnnConfig = KnnConfig()
) -> DataFrame:
    """Score each document's toxicity with k-NN over labeled examples, holding out 20% of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    nearest = get("evidence", 0)
    return score_toxicity(read_corpus_table(spark, data_dir), labels, voting).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest["example"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as binary token id files, then read back each document's offset, length and checksum."""
    folder = f"{output_folder(spark, output_dir)}/token_ids"
    write_token_files(
        read_corpus_table(spark, data_dir),
        folder,
        tokenizer_file or tokenizer_path(ID_TOKENIZER),
        end_id,
    )
    tokenized = read_token_files(spark, folder, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, model: SecretFilter | None = None
) -> DataFrame:
    """Scan each document for credentials and return the findings and redacted text."""
    docs = read_corpus_table(spark, data_dir)
    return scan_secrets(docs, model or train_default_filter(docs)).select(
        "doc_id",
        size("findings").cast("long").alias("n_candidates"),
        size(F.filter("findings", lambda finding: finding["is_secret"]))
        .cast("long")
        .alias("n_secrets"),
        "findings",
        "redacted",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Iterable[UrlRule] = URL_RULES,
    default: str = "allow",
) -> DataFrame:
    """Allow or block each crawled page using the longest rule that matches its URL."""
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules, default)


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 50
) -> DataFrame:
    """Remove passages that occur in an earlier document, returning removal counts and a digest of the remainder."""
    n_remaining = length("remaining")
    return remove_repeats(read_corpus_table(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - n_remaining).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir), similarity)


def sentence_pieces(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with a SentencePiece model, returning digests for comparing runs."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir),
        model_file or tokenizer_path(PIECE_MODEL),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("offsets", -1) - element_at("offsets", 1))
        .cast("long")
        .alias("n_aligned_bytes"),
    )
