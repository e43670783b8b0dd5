"""Split batches of texts into dictionary-encoded words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    ranges,
    mix64,
    take_rows,
)

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        values, starts, offsets = self._shingles(self.hashes(), width)
        n_windows = len(values) - width + 1
        hashes = values[:n_windows]
        for shift in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + values[shift : shift + n_windows]
        return mix64(hashes[starts]), offsets

    def shingle_codes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_hashes``, but return dictionary codes that are collision-free within the batch."""
        values, starts, offsets = self._shingles(self.codes.astype(np.int32) + 1, width)
        buffer = pa.py_buffer(sliding_window_view(values, width)[starts].tobytes())
        shingles = pa.Array.from_buffers(
            pa.binary(4 * width), len(starts), [None, buffer]
        )
        return shingles.dictionary_encode().indices.to_numpy(), offsets

    def _shingles(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word values with short texts zero-padded, each shingle's start index, and per-text offsets."""
        sizes = np.diff(self.bounds)
        padded_sizes = np.where(sizes > 0, np.maximum(sizes, width), 0)
        pad_indices = np.concatenate(
            [
                np.repeat(self.bounds[1:], padded_sizes - sizes),
                np.full(width, len(values)),
            ]
        )
        counts = np.maximum(padded_sizes - width + 1, 0)
        return (
            np.insert(values, pad_indices, 0),
            ranges(sizes_to_offsets(padded_sizes)[:-1], counts),
            sizes_to_offsets(counts),
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: spaces, tabs, line endings, vertical tabs and form feeds."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words made of Unicode letters, marks and digits."""
    data, offsets = flatten_binary_array(texts)
    raw_words = split_words(
        to_binary_array(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets).view(
            pa.large_string()
        )
    )
    # Unicode operations are slow, so run them once per distinct word, and the regex only on non-alphanumeric words.
    lowercased = pc.utf8_lower(raw_words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    replacements = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    normalized = split_words(
        pc.replace_with_mask(lowercased, has_non_alnum, replacements)
    )
    codes, word_offsets = take_rows(
        normalized.codes, normalized.bounds, raw_words.codes
    )
    return TokenizedTexts(normalized.vocabulary, codes, word_offsets[raw_words.bounds])
