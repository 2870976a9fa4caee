"""Detect periodic runs in byte strings, such as separator lines, padding, or a repeated word or line.

If a window recurs at an offset no greater than its own length, the text is periodic with that offset as its
period. Within the run, every byte is part of a repeated window, and every window equals one that starts
in the first period.
"""

from __future__ import annotations

from collections.abc import Iterator

_PROBES_PER_WINDOW = 4


def split_at_runs(
    text: bytes, window: int
) -> Iterator[tuple[int, int, tuple[int, int] | None]]:
    """Skip the middle of each long run and yield ``(start, stop, run)`` for the remaining segments.

    ``run`` is the span of repeated bytes in which the segment ends, or None. Segments do not overlap, and each
    contains at least one window. Any window not contained in a segment lies within a run, and duplicates a
    window in that run's segment.
    """
    start = probe = 0
    while probe + 3 * window <= len(text):
        match_start = text.find(
            text[probe : probe + window], probe + 1, probe + 2 * window
        )
        if match_start < 0:
            probe += window // _PROBES_PER_WINDOW
            continue
        run_stop = _find_period_end(text, match_start + window, match_start - probe)
        stop = match_start + window - 1
        next_start = run_stop - window + 1
        if stop <= next_start:
            yield start, stop, (probe, run_stop)
            start = next_start
        probe = max(next_start, probe + window // _PROBES_PER_WINDOW)
    if len(text) - start >= window:
        yield start, len(text), None


def _find_period_end(text: bytes, offset: int, period: int) -> int:
    """Return the first index from ``offset`` whose byte differs from the one a period earlier, or ``len(text)``."""
    step = 1024
    while step:
        if text.startswith(text[offset - period : offset - period + step], offset):
            offset += step
        else:
            step //= 2
    return offset
