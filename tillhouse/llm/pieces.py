"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Text is normalized here so that its alignment with the source can be recorded. The library only segments normalized
words into pieces, whose lengths are then mapped through the alignment to source byte spans.
"""

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillhouse.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    row_counts,
)
from tillhouse.llm.chunk_cache import ChunkCache
from tillhouse.llm.frames import document_id, map_slices, sanitized_text
from tillhouse.llm.normalization import SPACE_MARKER, CharacterMap, Normalizer

_INNER_SPACE_MARKER_PATTERN = re.compile("[^▁]▁")
_PIECE_DTYPE = np.dtype([("id", np.int32), ("size", np.int32)])


class PieceModel:
    """A SentencePiece model that encodes and decodes a batch of texts exactly as the library does."""

    def __init__(self, serialized: bytes) -> None:
        model = ModelProto.FromString(serialized)
        spec = model.normalizer_spec
        _check_supported(model)
        char_map = CharacterMap(spec.precompiled_charsmap)
        self._normalizer = Normalizer(
            char_map, spec.remove_extra_whitespaces, spec.add_dummy_prefix
        )
        self._decoder = SentencePieceProcessor(model_proto=serialized)
        self._sizes = np.array(
            [
                1 if entry.type == entry.BYTE else len(entry.piece.encode())
                for entry in model.pieces
            ]
        )
        vocab = {entry.piece for entry in model.pieces}
        # BPE merges cannot cross a word boundary unless a piece in the vocabulary spans one.
        self._words_are_independent = (
            model.trainer_spec.model_type == TrainerSpec.BPE
            and SPACE_MARKER.decode() in vocab
            and not any(map(_INNER_SPACE_MARKER_PATTERN.search, vocab))
        )
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._cache = ChunkCache(self._segment, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, their per-text bounds and the source offsets. A text with n ids has n + 1 offsets."""
        source, source_bounds = flatten_binary_array(texts)
        normalized = self._normalizer.normalize(source, source_bounds)
        packed, bounds = self._cache.encode(
            normalized.data, normalized.bounds, self._word_starts(normalized.data)
        )
        pieces = packed.view(_PIECE_DTYPE)
        offsets = np.insert(
            normalized.origins[sizes_to_offsets(pieces["size"])[:-1]],
            bounds[1:],
            normalized.ends,
        )
        offsets -= np.repeat(
            source_bounds[:-1].astype(offsets.dtype), np.diff(bounds) + 1
        )
        return pieces["id"].copy(), bounds, offsets

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each row of token ids to text."""
        return [self._decoder.decode(ids[start:end]) for start, end in pairwise(bounds)]

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        if not self._words_are_independent:
            return np.zeros(0, np.int64)
        first, second, third = SPACE_MARKER
        marker_positions = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return marker_positions[
            np.diff(marker_positions, prepend=0) != len(SPACE_MARKER)
        ]

    def _segment(self, chunks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Segment chunks, returning each piece's id and byte length packed into an int64, and the per-chunk bounds."""
        encoded = self._segmenter.encode(list(chunks), num_threads=1)
        bounds = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        pieces = np.empty(bounds[-1], _PIECE_DTYPE)
        pieces["id"] = np.fromiter(chain.from_iterable(encoded), np.int32, len(pieces))
        pieces["size"] = self._sizes[pieces["id"]]
        for row in np.flatnonzero(
            row_counts(pieces["id"] == self._segmenter.unk_id(), bounds)
        ):
            piece_strings = self._segmenter.encode(chunks[row].decode(), out_type=str)
            pieces["size"][bounds[row] : bounds[row + 1]] = [
                len(piece.encode()) for piece in piece_strings
            ]
        return pieces.view(np.int64), bounds


def _check_supported(model: ModelProto) -> None:
    if (
        model.trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError("only models that mark the start of a word are supported")
    user_defined_pieces = [
        entry.piece for entry in model.pieces if entry.type == entry.USER_DEFINED
    ]
    data, bounds = flatten_binary_array(pa.array(user_defined_pieces, pa.string()))
    if not np.array_equal(
        CharacterMap(model.normalizer_spec.precompiled_charsmap).apply(data, bounds)[0],
        data,
    ):
        raise ValueError(
            "user-defined pieces that the character map would rewrite are not supported"
        )


@lru_cache(maxsize=1)
def _load_cached_model(serialized: bytes) -> PieceModel:
    """Load the model once per process so that its cache is reused across tasks."""
    return PieceModel(serialized)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    """Broadcast the model so executors don't need its file. Unsupported models fail fast on the driver."""
    serialized = Path(model_file).read_bytes()
    _check_supported(ModelProto.FromString(serialized))
    return df.sparkSession.sparkContext.broadcast(serialized)


def encode_pieces(
    docs: DataFrame, model_file: str, round_trip: bool = False
) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids`` and ``offsets``, without BOS or EOS tokens. Requires no shuffle.

    Piece ``i`` covers the UTF-8 byte range ``[offsets[i], offsets[i + 1])`` of the original text. When one character
    produces several pieces, the last gets its span and the others get an empty span. Null or empty text produces no
    ids. If ``round_trip`` is set, a ``decoded`` column holds the text decoded from the ids.
    """
    model_broadcast = _broadcast_model(docs, model_file)

    def encode_batch(batch: pa.RecordBatch) -> list:
        model = _load_cached_model(model_broadcast.value)
        ids, bounds, offsets = model.encode(batch["text"])
        columns = [
            batch["doc_id"],
            to_list_array(ids, bounds),
            to_list_array(offsets, bounds + np.arange(len(bounds))),
        ]
        return [*columns, model.decode(ids, bounds)] if round_trip else columns

    schema = "doc_id long, ids array<int>, offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return map_slices(
        docs.select(document_id(), sanitized_text()), encode_batch, schema
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return each ``doc_id`` with its ``ids`` decoded to ``text``. Nulls are ignored; out-of-range ids raise."""
    model_broadcast = _broadcast_model(encoded, model_file)

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            _load_cached_model(model_broadcast.value).decode(
                *flatten_list_array(batch["ids"])
            ),
        ]

    ids = array_compact(coalesce(col("ids").cast("array<int>"), array())).alias("ids")
    return map_slices(
        encoded.select(document_id(), ids), decode_batch, "doc_id long, text string"
    )
