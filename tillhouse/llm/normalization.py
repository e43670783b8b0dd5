"""Batched SentencePiece text normalization that tracks the source offset of every output byte."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import ranges, find_run_offsets

SPACE = ord(" ")
SPACE_MARKER = "▁".encode()


class CharacterMap:
    """A model's compiled replacement rules: a double-array trie over source bytes, then the replacement strings.

    Each 32-bit trie unit stores its byte label in bits 0-7, an end-of-rule flag in bit 8, and the offset of its
    children in bits 10 and up, scaled by 256 if bit 9 is set. A unit with bit 31 set stores a replacement's offset.
    """

    def __init__(self, charsmap: bytes) -> None:
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._children = np.arange(len(self._units)) ^ (
            self._units >> 10 << (self._units >> 6 & 8)
        )
        self._strings = np.frombuffer(charsmap[trie_end:], np.uint8)
        self._string_ends = np.flatnonzero(self._strings == 0)

    def apply(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mapped bytes, their source offsets, and a mask of source bytes that map to a single space."""
        starts, ends, replacements = self._leftmost_longest(data, bounds)
        origins = np.arange(len(data), dtype=np.int32)
        is_space = data == SPACE
        if not len(starts):
            return data, origins, is_space
        sizes = (
            self._string_ends[np.searchsorted(self._string_ends, replacements)]
            - replacements
        )
        matched_positions = ranges(starts, ends - starts)
        is_space[matched_positions] = np.repeat(
            (sizes == 1) & (self._strings[replacements] == SPACE), ends - starts
        )
        repeat_counts = np.ones(len(data), np.int32)
        repeat_counts[matched_positions] = 0
        repeat_counts[starts] = sizes
        origins = np.repeat(origins, repeat_counts)
        mapped = data[origins]
        mapped[ranges(np.searchsorted(origins, starts), sizes)] = self._strings[
            ranges(replacements, sizes)
        ]
        return mapped, origins, is_space

    def _longest_matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Walk the trie from all characters at once. Return each longest match's start, end and replacement offset."""
        starts = (
            np.flatnonzero(data & 0xC0 != 0x80)
            if len(self._units)
            else np.zeros(0, np.int64)
        )
        limits = np.repeat(bounds[1:], np.diff(np.searchsorted(starts, bounds)))
        ends = np.zeros_like(starts)
        replacements = np.zeros_like(starts)
        active = np.arange(len(starts))
        positions = starts
        children = np.repeat(self._children[:1], len(starts))
        while len(active):
            nodes = children ^ data[positions]
            has_transition = self._units[nodes] & 0x800000FF == data[positions]
            active = active[has_transition]
            positions = positions[has_transition] + 1
            nodes = nodes[has_transition]
            children = self._children[nodes]
            is_terminal = self._units[nodes] & 0x100 != 0
            ends[active[is_terminal]] = positions[is_terminal]
            replacements[active[is_terminal]] = (
                self._units[children[is_terminal]] & 0x7FFFFFFF
            )
            in_bounds = positions < limits[active]
            active = active[in_bounds]
            positions = positions[in_bounds]
            children = children[in_bounds]
        matched = ends > 0
        return starts[matched], ends[matched], replacements[matched]

    def _leftmost_longest(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select matches from left to right, skipping any that start inside an already selected match."""
        starts, ends, replacements = self._longest_matches(data, bounds)
        next_match = np.searchsorted(starts, ends)
        selected = np.ones(len(starts), bool)
        for match in np.flatnonzero(next_match > np.arange(len(starts)) + 1):
            if selected[match]:
                selected[match + 1 : next_match[match]] = False
        return starts[selected], ends[selected], replacements[selected]


@dataclass(frozen=True)
class NormalizedBatch:
    """Normalized bytes with their ``bounds``. ``origins`` (per byte) and ``ends`` (per text) are source offsets."""

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Normalizer:
    """Maps characters, optionally trims and collapses spaces and adds a dummy prefix, then escapes every space."""

    characters: CharacterMap
    squeezes_spaces: bool
    adds_space: bool

    def normalize(self, source: np.ndarray, bounds: np.ndarray) -> NormalizedBatch:
        """Normalize a batch of texts, which must be valid UTF-8."""
        data, origins, is_space = self.characters.apply(source, bounds)
        # Propagate each character's start offset to its UTF-8 continuation bytes (at most three).
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        for _ in range(3):
            origins[continuations] = origins[continuations - 1]
        bounds = bounds.astype(origins.dtype)
        starts, ends = bounds[:-1], bounds[1:].copy()
        if self.squeezes_spaces:
            non_space_positions = np.append(np.flatnonzero(~is_space), len(source))
            starts = non_space_positions[np.searchsorted(non_space_positions, starts)]
            is_required = _filter_redundant_spaces(
                data, origins, np.searchsorted(origins, bounds)
            )
            data = data[is_required]
            origins = origins[is_required]
        if self.adds_space:
            prefix_origins = starts[starts < ends].astype(origins.dtype)
            positions = np.searchsorted(origins, prefix_origins)
            data = np.insert(data, positions, SPACE)
            origins = np.insert(origins, positions, prefix_origins)
        origins = np.repeat(origins, np.where(data == SPACE, len(SPACE_MARKER), 1))
        escaped = data.tobytes().replace(b" ", SPACE_MARKER)
        data = np.frombuffer(escaped, np.uint8)
        if self.squeezes_spaces:
            keep_mask = np.ones(len(data), bool)
            for row, (start, end) in enumerate(
                pairwise(np.searchsorted(origins, bounds).tolist())
            ):
                while escaped.endswith(SPACE_MARKER, start, end):
                    end -= len(SPACE_MARKER)
                    keep_mask[end : end + len(SPACE_MARKER)], ends[row] = (
                        False,
                        origins[end],
                    )
            data = data[keep_mask]
            origins = origins[keep_mask]
        return NormalizedBatch(data, np.searchsorted(origins, bounds), origins, ends)


def _filter_redundant_spaces(
    data: np.ndarray, origins: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a mask that excludes leading spaces and spaces that extend a run begun by an earlier source character."""
    spaces = np.flatnonzero(data == SPACE)
    rows = np.searchsorted(bounds, spaces, "right") - 1
    run_offsets = find_run_offsets(spaces - np.arange(len(spaces)) + rows)
    run_start = np.repeat(spaces[run_offsets[:-1]], np.diff(run_offsets))
    is_required = np.ones(len(data), bool)
    is_required[spaces] = (run_start > bounds[rows]) & (
        origins[run_start] == origins[spaces]
    )
    return is_required
