"""Bit-parallel banded edit distance between two word sequences (Myers, 1999; Hyyrö, 2003)."""

from collections.abc import Sequence
from itertools import compress, count
from operator import ne


def is_within_edit_distance(
    left: Sequence[bytes], right: Sequence[bytes], max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts as the main diagonal and widens only while the result is inconclusive, so near-duplicates take
    linear time.
    """
    length_diff = abs(len(left) - len(right))
    if length_diff > max_distance:
        return False
    left, right = _strip_common_affixes(left, right)
    band = 0
    cost = length_diff + sum(map(ne, left, right))
    while cost > max_distance > band:
        band = min(max_distance, max(8 * band, length_diff + 64))
        cost = banded_edit_distance(left, right, band)
    return cost <= max_distance


def _strip_common_affixes(
    left: Sequence[bytes], right: Sequence[bytes]
) -> tuple[Sequence[bytes], Sequence[bytes]]:
    """Remove the common prefix and suffix from both sequences, which does not change their edit distance."""
    for _ in range(2):
        prefix_length = next(
            compress(count(), map(ne, left, right)), min(len(left), len(right))
        )
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def banded_edit_distance(
    rows: Sequence[bytes], columns: Sequence[bytes], band: int
) -> int:
    """Return an upper bound on the edit distance, which is exact when the distance is at most ``band``."""
    # vp and vn are the positive and negative vertical delta masks: bit i is set if the cost increases (vp) or
    # decreases (vn) from row top + i to the next row in the current column.
    top = bottom = cost_at_top = vp = vn = 0
    block_size = max(2 * band, 64)
    for block_start in range(0, len(columns), block_size):
        new_bottom = min(len(rows), block_start + block_size + band)
        vp |= (1 << new_bottom - top) - (1 << bottom - top)
        shift = min(max(0, block_start - band), new_bottom) - top
        dropped_mask = (1 << shift) - 1
        cost_at_top += (vp & dropped_mask).bit_count() - (vn & dropped_mask).bit_count()
        top = top + shift
        bottom = new_bottom
        vp = vp >> shift
        vn = vn >> shift

        match_masks = {}
        band_mask = (1 << bottom - top) - 1
        for row, word in enumerate(rows[top:bottom]):
            match_masks[word] = match_masks.get(word, 0) | 1 << row
        for word in columns[block_start : block_start + block_size]:
            xv = match_masks.get(word, 0) | vn
            diagonal_zero = ((xv & vp) + vp ^ vp) | xv
            hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
            vp = ((vp & diagonal_zero) << 1 | ~(hp | diagonal_zero)) & band_mask
            vn = hp & diagonal_zero & band_mask
            cost_at_top += 1
    return cost_at_top + vp.bit_count() - vn.bit_count() + len(rows) - bottom
