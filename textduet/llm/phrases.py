"""Content-defined chunking of byte strings into overlapping phrases.

A position is an anchor if, among the grams (fixed-length substrings) that start in the next ``gap`` bytes,
the first or last has the minimum hash (Kempa and Kociumaka, "String synchronizing sets", 2019). Anchors are at most
``gap`` bytes apart, and identical text has the same anchors at any offset. A phrase spans from one anchor to
the end of the bytes that determine the next. No phrase is a prefix of another, so sequences of phrases
sort exactly as their bytes do (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIN_WINDOW_BYTES = 32

# The 64-bit and 32-bit golden ratio constants used in Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROLL = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class PhraseChunker:
    """Chunks text so that every substring of ``window`` bytes contains at least one complete phrase."""

    window: int

    def __post_init__(self) -> None:
        if self.window < MIN_WINDOW_BYTES:
            raise ValueError(
                f"A repeat must be at least {MIN_WINDOW_BYTES} bytes long."
            )

    @property
    def gram(self) -> int:
        """The gram length in bytes. It spans several words because identical grams tie and all become anchors."""
        return max(8, 2 ** (self.window // 24).bit_length())

    @property
    def gap(self) -> int:
        """The maximum distance between adjacent anchors. The average distance is half of this."""
        return (self.window - self.gram) // 3

    @property
    def overlap(self) -> int:
        """The number of bytes that determine an anchor. Adjacent phrases share these bytes."""
        return self.gap + self.gram

    @property
    def core(self) -> int:
        """The minimum number of bytes in any window that are covered by its complete phrases."""
        return self.window - 2 * (self.gap - 1)

    def anchors(self, text: bytes) -> np.ndarray:
        """Return the anchor offsets of ``text`` in ascending order."""
        if len(text) < self.overlap:
            return np.zeros(0, np.int64)
        uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        hashes = (uint64_view * _MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        span = 8
        while span < self.gram:
            hashes = hashes[:-span] * _ROLL ^ hashes[span:]
            span = 2 * span
        rolling_min, span = hashes, 1
        while span <= self.gap:
            step = min(span, self.gap + 1 - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[self.gap :])
        )

    def joined_anchors(
        self, texts: list[bytes]
    ) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """Find the anchors of multiple texts in one pass.

        Return the concatenated bytes, the text offsets and anchor offsets within them, and each anchor's text index.
        """
        concatenated = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        anchors = self.anchors(concatenated)
        text_indices = np.searchsorted(offsets, anchors, "right") - 1
        is_within_text = anchors + self.overlap <= offsets[text_indices + 1]
        return (
            concatenated,
            offsets,
            anchors[is_within_text],
            text_indices[is_within_text],
        )
