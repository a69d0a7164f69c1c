"""Incremental suffix array index for one shard, using the logarithmic method (Bentley and Saxe, 1980).

Passages are indexed in batches. Each batch's suffix array is merge-scanned against every level to find suffixes whose
first ``length`` bytes are already indexed. These duplicates are never stored. The rest form a new level, and levels of
the same size class are merged, so there are O(log n) levels and each suffix is merged O(log n) times.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from mintmark.llm.arrays import segmented_arange, mask_to_spans
from mintmark.llm.tasks import batch_by_weight

BATCH_SUFFIXES = 1 << 16

type Passage = tuple[int, int, bytes]
"""A (document id, byte offset in the document, content) tuple."""


@dataclass(frozen=True, eq=False)
class Level:
    """A suffix array over ``text``, sorted only by the first ``length`` bytes, which is sufficient for matching."""

    text: bytes
    suffixes: np.ndarray
    length: int

    @classmethod
    def sort(cls, text: bytes, starts: np.ndarray, length: int) -> "Level":
        # Presort by the first 8 bytes as an integer. This is much faster and leaves little work for the string sort.
        sort_keys = np.ndarray(len(text), ">u8", text + bytes(8), strides=(1,))[
            starts
        ].astype(np.uint64)
        presorted = cls(text, starts[np.argsort(sort_keys)], length)
        return presorted.select(np.argsort(presorted.prefixes, kind="stable"))

    @cached_property
    def prefixes(self) -> np.ndarray:
        return np.ndarray(
            len(self.text) - self.length + 1, f"S{self.length}", self.text, strides=(1,)
        )[self.suffixes]

    @property
    def size_class(self) -> int:
        return len(self.suffixes).bit_length()

    def select(self, indexer: np.ndarray) -> "Level":
        return Level(self.text, self.suffixes[indexer], self.length)

    def distinct(self) -> "Level":
        """Deduplicate suffixes by prefix, keeping the one with the lowest offset."""
        group_starts = np.flatnonzero(
            np.append(True, self.prefixes[1:] != self.prefixes[:-1])
        )
        return Level(
            self.text, np.minimum.reduceat(self.suffixes, group_starts), self.length
        )

    def _interleave(self, newer: "Level") -> np.ndarray:
        """Return the merge order of both levels' suffixes. A stable sort merges two sorted runs in linear time."""
        return np.argsort(
            np.concatenate([self.prefixes, newer.prefixes]), kind="stable"
        )

    def lacks(self, newer: "Level") -> np.ndarray:
        """Return a mask of the prefixes in ``newer`` missing from this level. ``newer`` must be deduplicated."""
        insert_at = np.flatnonzero(
            self._interleave(newer) >= len(self.suffixes)
        ) - np.arange(len(newer.suffixes))
        return self.prefixes[insert_at - 1] != newer.prefixes

    def merge(self, newer: "Level") -> "Level":
        suffixes = np.concatenate([self.suffixes, newer.suffixes + len(self.text)])
        return Level(
            self.text + newer.text, suffixes[self._interleave(newer)], self.length
        )


def add_passages(
    levels: list[Level], passages: Iterable[Passage], length: int
) -> Iterator[tuple[int, int, int]]:
    """Add passages to ``levels`` in place and yield (doc_id, start, stop) for byte spans duplicating earlier text."""
    for batch in batch_by_weight(
        passages, lambda passage: len(passage[2]) - length + 1, BATCH_SUFFIXES
    ):
        yield from _add_batch(levels, batch, length)


def _add_batch(
    levels: list[Level], batch: Sequence[Passage], length: int
) -> Iterator[tuple[int, int, int]]:
    doc_ids, doc_offsets, contents = zip(*batch)
    sizes = np.fromiter(map(len, contents), np.int64)
    batch_offsets = np.cumsum(sizes) - sizes
    suffix_counts = sizes - length + 1
    starts = np.repeat(batch_offsets, suffix_counts) + segmented_arange(suffix_counts)
    new_level = Level.sort(b"".join(contents), starts, length).distinct()
    for level in levels:
        new_level = new_level.select(level.lacks(new_level))

    is_duplicate = np.zeros(len(new_level.text), bool)
    is_duplicate[starts], is_duplicate[new_level.suffixes] = True, False
    spans = np.array(mask_to_spans(is_duplicate), np.int64).reshape(-1, 2)
    passage_indices = np.searchsorted(batch_offsets, spans[:, 0], "right") - 1
    spans += (np.array(doc_offsets) - batch_offsets)[passage_indices, None] + [
        0,
        length - 1,
    ]

    if len(new_level.suffixes):
        levels.append(_drop_unreferenced_passages(new_level, contents, sizes))
    while len(levels) > 1 and levels[-1].size_class >= levels[-2].size_class:
        levels[-2:] = [levels[-2].merge(levels[-1])]
    return zip(np.array(doc_ids)[passage_indices].tolist(), *spans.T.tolist())


def _drop_unreferenced_passages(
    level: Level, contents: Sequence[bytes], sizes: np.ndarray
) -> Level:
    """Compact the level's text by dropping passages in which none of its suffixes start."""
    passage_indices = np.repeat(np.arange(len(sizes)), sizes)[level.suffixes]
    is_referenced = np.bincount(passage_indices, minlength=len(sizes)) > 0
    text = b"".join(
        content
        for content, referenced in zip(contents, is_referenced.tolist())
        if referenced
    )
    return Level(
        text,
        level.suffixes - np.cumsum(sizes * ~is_referenced)[passage_indices],
        level.length,
    )
