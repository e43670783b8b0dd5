"""Cache tokenizer output for each distinct text chunk, since tokenizers are slow and most words in a corpus repeat."""

from collections.abc import Callable, Sequence
from itertools import islice, pairwise

import numpy as np

from tillhouse.llm.arrays import to_binary_array, sizes_to_offsets, take_rows

# Together these limits keep a cache under about 100 MB.
MAX_ENTRIES = 600_000
MAX_CHUNK_BYTES = 32


class ChunkCache:
    """Memoizes a function that encodes text chunks into tokens and offsets."""

    def __init__(
        self,
        encode: Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]],
        dtype: np.dtype,
    ) -> None:
        self._encode = encode
        self._dtype = np.dtype(dtype)
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return tokens and per-text offsets. Splitting at ``split_points`` (byte offsets) must not affect tokens."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._look_up(chunks.dictionary.to_numpy(zero_copy_only=False))
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self._dtype.itemsize
        )
        dictionary_tokens = np.frombuffer(b"".join(encoded), self._dtype)
        tokens, token_offsets = take_rows(
            dictionary_tokens, sizes_to_offsets(sizes), chunks.indices.to_numpy()
        )
        return tokens, token_offsets[np.searchsorted(chunk_offsets, offsets)]

    def _look_up(self, chunks: np.ndarray) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        cache_misses = [index for index, tokens in enumerate(encoded) if tokens is None]
        if cache_misses:
            tokens, offsets = self._encode(chunks[cache_misses])
            packed = tokens.astype(self._dtype).tobytes()
            for index, (start, end) in zip(
                cache_misses, pairwise((offsets * self._dtype.itemsize).tolist())
            ):
                encoded[index] = packed[start:end]
                if len(chunks[index]) <= MAX_CHUNK_BYTES:
                    self._known[chunks[index]] = encoded[index]
        if len(self._known) > MAX_ENTRIES:
            # Frequent chunks tend to appear early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), MAX_ENTRIES * 3 // 4))
        return encoded
