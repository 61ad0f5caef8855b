"""Vectorized tokenization of text batches into case-insensitive 64-bit word hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from starboard.llm.arrays import sizes_to_offsets, mix_bits64

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def is_not_space(character: str) -> bool:
    return not character.isspace()


def is_letter_or_digit(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


class Words:
    """Texts tokenized into runs of word characters. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``.

    A polynomial prefix sum over all characters gives the hash of any substring by subtraction.
    """

    def __init__(self, texts: Sequence[str], is_word_character: Callable[[str], bool]):
        codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        unique_codes = np.flatnonzero(np.bincount(codes))
        alphabet = np.zeros(unique_codes[-1] + 1, np.uint64)
        alphabet[unique_codes] = [
            ord(c.lower()[0]) + 1 if is_word_character(c) else 0
            for c in map(chr, unique_codes)
        ]
        char_hashes = mix_bits64(alphabet)[codes]
        word_boundaries = np.flatnonzero(np.diff(char_hashes != 0)) + 1

        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self._sums = np.cumsum(char_hashes * _powers(_BASE, len(codes)))
        self._scales = _powers(_INVERSE_BASE, len(codes))[self._starts]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hashes_until(slice(None), self._ends)

    def offsets(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given words within their texts, in code points."""
        text_starts = self._text_starts[self.text_of[indices]]
        return self._starts[indices] - text_starts, self._ends[indices] - text_starts

    def stem_hashes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Return ``length``-character prefix hashes, distinct from word hashes, or 0 for words of at most that length."""
        ends = self._starts[indices] + length
        is_longer = ends < self._ends[indices]
        return np.where(
            is_longer,
            ~self._hashes_until(indices, np.minimum(ends, self._ends[indices])),
            0,
        )

    def padded(
        self, width: int, values: np.ndarray | None = None, filler: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes (or per-word ``values``) padded by ``width`` around each text, and each word's position."""
        values = self.hashes if values is None else values
        positions = np.arange(len(values)) + width * (self.text_of + 1)
        padded_values = np.full(
            len(values) + width * len(self.bounds), filler, values.dtype
        )
        padded_values[positions] = values
        return padded_values, positions

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_of, values, len(self.counts)).astype(np.float64)

    def _hashes_until(
        self, indices: np.ndarray | slice, ends: np.ndarray
    ) -> np.ndarray:
        return mix_bits64(
            (self._sums[ends - 1] - self._sums[self._starts[indices] - 1])
            * self._scales[indices]
        )


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return a combined hash of the values at the ascending ``offsets`` for each complete sliding window."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined *= _BASE
        combined += hashes[offset : offset + count]
    return mix_bits64(combined)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
