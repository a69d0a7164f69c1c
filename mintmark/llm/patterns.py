"""Plan sequence packing using only the histogram of piece lengths.

This follows the non-negative least squares packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Runtime and plan size are bounded by the capacity, regardless of corpus size.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

from mintmark.llm.arrays import segmented_arange

# Three-piece patterns are evenly downsampled to approximately this limit.
MAX_PATTERNS = 60_000
SOLVER_ITERATIONS = 500


class Layout(NamedTuple):
    """A packing layout shared by ``repeats`` sequences, with ``parts`` as ordered (length, copies) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Return layouts that pack exactly ``histogram[n]`` pieces of each length n. The last index is the capacity."""
    patterns = generate_exact_fit_patterns(histogram)
    layouts, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return layouts + best_fit_decreasing(residual)


def generate_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Generate zero-padded triples of observed lengths, in descending order, that sum exactly to the capacity."""
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    longest = np.flatnonzero(histogram)
    free_space = capacity - longest
    min_shortest = np.maximum(1, free_space - longest)
    n_choices = np.maximum(0, free_space // 2 - min_shortest + 1)
    stride = 1 + int(n_choices.sum() * is_available.mean() ** 2 / MAX_PATTERNS)
    counts = np.maximum(0, -((longest % stride - n_choices) // stride))
    shortest = np.repeat(
        min_shortest + longest % stride, counts
    ) + stride * segmented_arange(counts)
    first = np.concatenate([longest[free_space <= longest], np.repeat(longest, counts)])
    third = np.concatenate([np.zeros(len(first) - len(shortest), int), shortest])
    patterns = np.column_stack([first, capacity - first - third, third])
    return patterns[is_available[patterns].all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using weighted non-negative least squares.

    Uses the matrix-free multiplicative updates of Daube-Witherspoon and Muehllehner (1986). Errors in long pieces are
    weighted more heavily, since those are the hardest to place afterwards.
    """
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)
    slot_lengths = np.ascontiguousarray(patterns.T)
    target = (weights * histogram)[slot_lengths].sum(axis=0)
    repeats = np.where(slot_lengths[2] == 0, 1.0, 0.01)
    for _ in range(SOLVER_ITERATIONS):
        fitted_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slot_lengths
        )
        repeats *= target / (weights * fitted_counts)[slot_lengths].sum(axis=0)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Layout], np.ndarray]:
    """Round repeat counts without exceeding the available pieces. Return the layouts and the residual histogram."""
    layouts, remaining = [], histogram.tolist()
    rounded = np.floor(repeats + 0.5).astype(np.int64)
    order = np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]
    for pattern, target_repeats in zip(
        patterns[order].tolist(), rounded[order].tolist()
    ):
        parts = tuple(
            (length, pattern.count(length))
            for length in dict.fromkeys(pattern)
            if length
        )
        if feasible_repeats := min(
            target_repeats, *(remaining[length] // copies for length, copies in parts)
        ):
            layouts.append(Layout(parts, feasible_repeats))
            for length, copies in parts:
                remaining[length] -= copies * feasible_repeats
    return layouts, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Pack each piece, longest first, into the fullest sequence it fits. Identical sequences are updated in bulk."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Layout]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, layout = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, Layout((), remaining))
            )
            copies = min(free_space // length, remaining)
            n_filled = min(layout.repeats, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    Layout((*layout.parts, (length, copies)), n_filled),
                ),
            )
            if layout.parts and n_filled < layout.repeats:
                insort(
                    bins, (free_space, Layout(layout.parts, layout.repeats - n_filled))
                )
            remaining -= n_filled * copies
    return [layout for _, layout in bins]
