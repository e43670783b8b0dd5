"""Tests that token ids match the ``tokenizers`` library and round-trip through Elias-Fano indexed files."""

import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import sample_dir, collect_tuples
from tillhouse.llm import chunk_cache, elias_fano, token_files
from tillhouse.llm.jobs import ID_TOKENIZER, token_id_files, tokenizer_path
from tillhouse.llm.token_files import ShardReader, read_token_files, write_token_files
from tillhouse.llm.token_ids import TokenIdEncoder

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000.,'-|<7éß日\U0001f600",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_path(ID_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=700).map(sorted)
)
def test_elias_fano_select_returns_encoded_values(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        sequence.select([len(values)])


def test_elias_fano_encoded_size_is_near_optimal():
    bounds = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 50_000))
    encoded = elias_fano.encode(bounds)
    assert 8 * len(encoded) / len(bounds) < np.log2(np.e * 1000) + 1
    np.testing.assert_array_equal(
        elias_fano.EliasFano(encoded).select(np.arange(len(bounds))), bounds
    )
    with pytest.raises(ValueError):
        elias_fano.encode(bounds[::-1])


@pytest.mark.parametrize("name", [ID_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(chunk_cache, "MAX_ENTRIES", 200)
    encoder = TokenIdEncoder(Path(tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = np.random.default_rng(0)
    for _ in range(200):
        texts = [
            "".join(rng.choice(FRAGMENTS, rng.integers(12)))
            for _ in range(rng.integers(1, 60))
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_each_distinct_word_is_encoded_once(monkeypatch):
    encoded_chunks = []
    original_encode = TokenIdEncoder._encode_chunk
    monkeypatch.setattr(
        TokenIdEncoder,
        "_encode_chunk",
        lambda self, chunk: encoded_chunks.append(chunk)
        or original_encode(self, chunk),
    )
    encoder = TokenIdEncoder(Path(tokenizer_path(ID_TOKENIZER)).read_text())
    for texts in ([" the end of the text.", " of text"], [" end of the end."]):
        encoder.encode(pa.array(texts))
    assert encoded_chunks == [b" the", b" end", b" of", b" text", b"."]


def test_job_matches_reference_token_ids_in_document_order(spark, library):
    sf_dir = sample_dir("sf0.001")
    documents = (
        pq.read_table(f"{sf_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = [np.array([*library(text), 2], "<u4") for text in documents["text"]]
    expected = zip(
        documents["doc_id"],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(collect_tuples(token_id_files(spark, sf_dir))) == list(expected)


def test_edge_case_rows_round_trip_across_shards_with_large_token_ids(
    spark, configure, tmp_path, library
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "my ids")
    manifest_df = write_token_files(
        corpus(spark, rows),
        output_dir,
        tokenizer_path(ID_TOKENIZER),
        70_000,
        shard_ids=1000,
    )
    stored = sorted(
        collect_tuples(
            read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
        )
    )
    assert manifest_df.count() > 3
    assert [row[0] for row in stored] == list(
        accumulate((row[1] for row in stored[:-1]), initial=0)
    )
    assert [row[2] for row in stored] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert Counter((row[2], *row[3]) for row in stored) == Counter(
        (doc_id, *library(text), 70_000) for doc_id, text in rows
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            corpus(spark, []), output_dir, tokenizer_path(ID_TOKENIZER), 2
        )


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch, library):
    def write_then_crash_on_first_attempt(file, parts):
        from tillhouse.llm.token_files import _write_shard

        result = _write_shard(file, parts)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return result

    monkeypatch.setattr(token_files, "_write_shard", write_then_crash_on_first_attempt)
    texts = [generate_text(seed, 20) for seed in range(5)]
    manifest_df = write_token_files(
        corpus(spark, enumerate(texts)), str(tmp_path), tokenizer_path(ID_TOKENIZER), 2
    )
    [(shard_name,)] = collect_tuples(manifest_df, "file")
    assert len(list(tmp_path.glob("*.ids"))) == 2
    assert read_token_files(spark, str(tmp_path)).count() == 5
    assert ShardReader(pa.memory_map(str(tmp_path / shard_name))).ids(
        3, 4
    ).tolist() == [*library(texts[3]), 2]
    # Drop the last byte to simulate a truncated shard.
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader((tmp_path / shard_name).read_bytes()[:-1]))


def test_empty_input(spark, tmp_path):
    write_token_files(corpus(spark, []), str(tmp_path), tokenizer_path(ID_TOKENIZER), 2)
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []
