"""Encode batches of texts as token ids using a ``tokenizers`` definition."""

import codecs
import json
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import flatten_binary_array, flatten_list_array
from tillhouse.llm.chunk_cache import ChunkCache

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
# Below this code point, all current Unicode versions agree on which characters are letters.
_STABLE_LETTERS_END = "ࠀ"


def _byte_alphabet() -> str:
    """Return the byte-to-character map. Printable bytes map to themselves, others to the next unused code point."""
    alphabet = set(ByteLevel.alphabet())
    unused_chars = map(chr, count(256))
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(unused_chars)
        for byte in range(256)
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether word boundaries depend only on the standard byte-level pre-tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or definition["model"].get("dropout")
        )
        and not any(
            token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            or token["content"].isalpha()
            for token in definition["added_tokens"]
        )
    )


def _build_byte_class(members: set[int]) -> bytes:
    return bytes(byte in members for byte in range(256))


def _in_byte_class(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(byte_class), bool)


class TokenIdEncoder:
    """Encoder that matches ``tokenizers`` output for each text, without added special tokens, truncation or padding.

    For byte-level tokenizers, texts are split at guaranteed pre-tokenizer boundaries so that words can be
    cached. For any other tokenizer, texts are passed to the library unsplit.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(definition)
        self._byte_level = _is_plain_byte_level(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._visible = _build_byte_class(
            set(range(ord("!"), 256))
            - _UNICODE_SPACE_LEAD_BYTES
            - {token[0] for token in added_tokens}
        )
        self._punctuation = _build_byte_class(
            set(string.punctuation.encode()).difference(*added_tokens)
        )
        self._letters = _build_byte_class(set(string.ascii_letters.encode()))
        self._alphabet, self._model = _byte_alphabet(), self._tokenizer.model
        self._cache = ChunkCache(self._encode_chunks, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        data, offsets = flatten_binary_array(texts)
        return self._cache.encode(
            data,
            offsets,
            self._word_starts(data, offsets) if self._byte_level else offsets,
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split points: spaces before a visible character in the same text, and punctuation after a letter."""
        is_space = data == ord(" ")
        is_space[offsets[offsets > 0] - 1] = False
        spaces = np.flatnonzero(is_space)
        punctuation = np.flatnonzero(_in_byte_class(data, self._punctuation))
        precedes_visible = _in_byte_class(data[spaces + 1], self._visible)
        follows_letter = _in_byte_class(data[punctuation - 1], self._letters)
        return np.concatenate([spaces[precedes_visible], punctuation[follows_letter]])

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        text = chunk.decode()
        is_word = text.removeprefix(" ").isalpha() and (
            text.isascii() or max(text) < _STABLE_LETTERS_END
        )
        if is_word and self._byte_level:
            # The pre-tokenizer would not split a single word, and skipping it halves the cost.
            byte_level_text, _ = codecs.charmap_decode(chunk, "strict", self._alphabet)
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_chunks(self, chunks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return flatten_list_array(
            pa.array(list(map(self._encode_chunk, chunks)), pa.list_(pa.uint32()))
        )


@lru_cache(maxsize=1)
def id_encoder(definition: str) -> TokenIdEncoder:
    """Return a per-process encoder, so that its cache is reused across tasks."""
    return TokenIdEncoder(definition)
