"""Find all maximal scoring segments of score sequences in linear time."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from lakedeps.llm.arrays import lengths_to_offsets, reduce_rows


class Segments(NamedTuple):
    """Parallel arrays of each segment's row, first and last score index, and total score, sorted by row."""

    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    totals: np.ndarray


class Excursions:
    """Intervals where the running sum of a row's integer scores, floored at zero, stays positive.

    No maximal segment crosses the end of an excursion or exceeds its peak. One vectorized pass therefore finds each
    row's ``best`` total, and only the few excursions with a high peak need the exact search.
    """

    def __init__(self, scores: np.ndarray, offsets: np.ndarray):
        self._scores, self._offsets = scores, offsets
        # Reset the running sum before each row by inserting the negated sum of the previous row's positive scores.
        resets = -np.append(0, reduce_rows(np.maximum(scores, 0), offsets))
        prefix_sums = np.cumsum(np.insert(scores.astype(np.int64), offsets, resets))
        heights = prefix_sums - np.minimum.accumulate(prefix_sums)
        boundaries = np.flatnonzero(np.diff(heights > 0)) + 1
        self._rows = (
            np.searchsorted(offsets + np.arange(len(offsets)), boundaries[::2]) - 1
        )
        self._starts, self._ends = (
            boundaries[::2] - self._rows - 1,
            boundaries[1::2] - self._rows - 1,
        )
        self._peaks = np.maximum.reduceat(heights, boundaries[::2])
        self.best = reduce_rows(
            self._peaks,
            np.searchsorted(self._rows, np.arange(len(offsets))),
            np.maximum,
        )

    def segments(self, thresholds: np.ndarray) -> Segments:
        """Return every maximal segment whose total score is at least its row's threshold."""
        matches = []
        for excursion in np.flatnonzero(self._peaks >= thresholds[self._rows]):
            row = self._rows[excursion]
            start = self._starts[excursion]
            prefix_sums = lengths_to_offsets(
                self._scores[start : self._ends[excursion]]
            ).tolist()
            for left, right in maximal_segments(prefix_sums):
                if prefix_sums[right] - prefix_sums[left] >= thresholds[row]:
                    matches.append(
                        (
                            row,
                            start + left,
                            start + right - 1,
                            prefix_sums[right] - prefix_sums[left],
                        )
                    )
        return Segments(*np.array(matches, np.int64).reshape(-1, 4).T)


def maximal_segments(prefix_sums: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Return the bounds of all maximal scoring segments from the scores' prefix sums (Ruzzo and Tompa, 1999).

    Each candidate links to the nearest earlier one that starts at a lower prefix sum, to avoid rescanning segments.
    """
    candidates: list[tuple[int, int, int]] = []
    for right in range(1, len(prefix_sums)):
        if prefix_sums[right] <= prefix_sums[right - 1]:
            continue
        left, prev_index = right - 1, len(candidates) - 1
        while prev_index >= 0:
            prev_left, prev_right, backlink = candidates[prev_index]
            if prefix_sums[prev_left] < prefix_sums[left]:
                if prefix_sums[prev_right] >= prefix_sums[right]:
                    break
                left = prev_left
                del candidates[prev_index:]
            prev_index = backlink
        candidates.append((left, right, prev_index))
    return ((left, right) for left, right, _ in candidates)
