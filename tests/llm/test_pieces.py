"""Tests that token ids, byte offsets and decoded text match the SentencePiece library."""

import hashlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from tests.llm.support import corpus, make_edge_case_rows
from tests.support import collect_multiset, create_df, sample_dir, collect_tuples
from tillhouse.llm.jobs import (
    PIECE_MODEL,
    read_corpus_table,
    sentence_pieces,
    tokenizer_path,
)
from tillhouse.llm.pieces import PieceModel, decode_pieces, encode_pieces

# Includes a ligature, full-width letters, combining marks, and characters that normalisation expands or removes.
FRAGMENTS = [
    *" \n\t\x01\u00a0\u3000\u200b▁ﬁＡ㍿¨eé\u0301\u0323ｶﾞ각ༀ\U0001f600",
    " ",
    "  ",
    "the",
    "Word",
    "<s>",
]


def variant(rules=None, squeezes=False, adds_space=True, byte_fallback=True):
    """Return the sample model with the given normalisation and byte fallback settings."""
    model = ModelProto.FromString(Path(tokenizer_path(PIECE_MODEL)).read_bytes())
    if rules:
        compiled_spec = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        )
        model.normalizer_spec.precompiled_charsmap = compiled_spec.precompiled_charsmap
    (
        model.normalizer_spec.remove_extra_whitespaces,
        model.normalizer_spec.add_dummy_prefix,
    ) = (squeezes, adds_space)
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"squeezes": True},
        {"rules": "nmt_nfkc", "squeezes": True},
        {"rules": "nfkc_cf", "adds_space": False},
        {"rules": "nmt_nfkc", "byte_fallback": False},
    ],
    ids=str,
)
def test_ids_and_byte_offsets_match_sentencepiece(settings):
    serialized = variant(**settings).SerializeToString()
    rng = np.random.default_rng(0)
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    for _ in range(150):
        texts = [
            "".join(rng.choice(FRAGMENTS, rng.integers(10)))
            for _ in range(rng.choice([1, 40]))
        ]
        ids, bounds, offsets = model.encode(pa.array(texts))
        for row, (text, (start, end)) in enumerate(zip(texts, pairwise(bounds))):
            expected = reference.encode_as_offset_mapping(text.encode())
            assert ids[start:end].tolist() == expected["ids"], text
            assert (
                list(pairwise(offsets[start + row : end + row + 1]))
                == expected["offsets"]
            ), text


def test_edge_case_rows_round_trip(spark, library):
    rows = make_edge_case_rows()
    model_file = tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(corpus(spark, rows), model_file)
    actual = Counter(
        (doc_id, tuple(ids), len(offsets), offsets[-1])
        for doc_id, ids, offsets in collect_tuples(encoded_df)
    )
    reference_rows = [
        (doc_id, tuple(library.encode(text or "")), len((text or "").encode()))
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, ids, len(ids) + 1, n_bytes) for doc_id, ids, n_bytes in reference_rows
    )
    assert collect_multiset(decode_pieces(encoded_df, model_file)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    null_ids_df = create_df(
        spark,
        "doc_id long, ids array<long>",
        [(1, None), (2, [None, *library.encode("tea")])],
    )
    assert collect_multiset(decode_pieces(null_ids_df, model_file)) == {
        (1, ""): 1,
        (2, "tea"): 1,
    }


def test_job_digests_match_sentencepiece_ids_and_text(spark, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text)
        hash_inputs = (",".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            len(text.encode()),
        )

    rows = collect_tuples(
        read_corpus_table(spark, sample_dir("sf0.001")), "doc_id", "text"
    )
    assert collect_multiset(sentence_pieces(spark, sample_dir("sf0.001"))) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_handles_empty_input_and_rejects_unsupported_model(spark):
    assert (
        collect_tuples(encode_pieces(corpus(spark, []), tokenizer_path(PIECE_MODEL)))
        == []
    )
    model = variant()
    model.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(ValueError):
        PieceModel(model.SerializeToString())
