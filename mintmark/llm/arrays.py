"""Executor-side NumPy helpers for hashing token sequences, winnowing and working with spans."""

from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_digest

# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)

# Capped so that a run length fits in one byte.
MAX_RUN_LENGTH = 127


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> _HALF_WORD_BITS
    return mixed


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate pseudo-random odd multipliers that are deterministic across machines."""
    return hash_tokens([b"%d" % i for i in range(count)]) | np.uint64(1)


def hash_tokens(tokens: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, tokens)), "<u8")


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` values, in about log2(length) passes."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        combined_hashes = mix64(hashes[:-step])
        combined_hashes += hashes[step:]
        hashes = combined_hashes
        current_length = current_length + step
    return mix64(hashes)


def find_anchor_runs(
    hashes: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive sliding windows with the same anchor into runs; return anchors, starts and counts.

    A window's anchor is the minimum hash of its n-grams of ``anchor_length`` (winnowing; Schleimer et al., 2003). It
    depends only on the window's content, so equal windows have equal anchors at any position. A run in which the anchor
    n-gram repeats is split before its last window, so a repeated window always has an anchor that two runs share.
    """
    ngram_hashes = hash_ngrams(hashes, anchor_length)
    min_hashes = ngram_hashes
    current_length = anchor_length
    while current_length < window:
        step = min(current_length - anchor_length + 1, window - current_length)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        current_length = current_length + step
    starts, counts = find_equal_runs(min_hashes)
    is_repeat = ngram_hashes[: len(min_hashes)][:-1] == min_hashes[1:]
    if is_repeat.any() or counts.max(initial=0) > MAX_RUN_LENGTH:
        is_start = segmented_arange(counts) % MAX_RUN_LENGTH == 0
        is_periodic = np.logical_or.reduceat(np.append(is_repeat, False), starts)
        is_start[(starts + counts - 1)[is_periodic]] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(min_hashes))
    return min_hashes[starts], starts, counts


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    boundaries = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=boundaries[1:-1])
    boundaries = boundaries.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def segmented_arange(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def segmented_sum(values: np.ndarray, counts: Sequence[int]) -> np.ndarray:
    """Sum consecutive segments of the given lengths. Segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(prefix_sums[np.cumsum(counts)], prepend=0)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, stops
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the maximal half-open spans where ``mask`` is true."""
    starts, counts = find_equal_runs(mask)
    is_true_run = mask[starts]
    return list(
        zip(starts[is_true_run].tolist(), (starts + counts)[is_true_run].tolist())
    )
