"""Detect benchmark passages in training texts using spaced seeds, tolerating a few substituted words.

An overlap is a window of consecutive tokens that matches a window of a benchmark item in all but a few positions. Each
window is hashed under fixed masks that ignore some of its positions (Ma, Tromp and Li, "PatternHunter", 2002). The
masks are chosen so that at least one ignores all the substituted positions, so joining on the hashes has no false
negatives. Candidate windows are then verified token by token.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from mintmark.execution import materialize, workspace
from mintmark.llm.arrays import generate_odd_multipliers, hash_tokens
from mintmark.llm.corpus import text_bytes, prefiltered_anti_join
from mintmark.llm.tasks import batch_by_weight, map_batches, map_rows, iter_rows
from mintmark.operators.joins import join_lookup

# Training seeds are shuffled only if they pass a Bloom filter of the benchmark seeds, capped at 2^26 bits. A larger
# benchmark raises the false positive rate but does not affect results. Each probe reads a different part of the seed.
FILTER_BITS_PER_SEED = 64
MAX_FILTER_BITS = 1 << 26
PROBE_SHIFTS = (38, 19, 0)
TOKEN_BATCH_SIZE = 1 << 14

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Spaces and punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = re.compile(r"[ -¿ -⁯　-〃！，：；？]")


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into lowercase words on whitespace and punctuation."""
    if not text.isascii():
        text = (
            _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace"))
            .lower()
            .encode()
        )
    return text.lower().translate(_ASCII_PUNCTUATION).split()


@dataclass(frozen=True)
class SeedFamily:
    """Masks for windows of ``span`` tokens. Any set of ``substitutions`` positions is ignored by at least one mask."""

    span: int
    substitutions: int

    @cached_property
    def combs(self) -> list[range]:
        """Window positions, split round-robin into groups. Each mask keeps two groups and ignores the rest."""
        n_groups = self.substitutions + 2
        return [range(start, self.span, n_groups) for start in range(n_groups)]

    @cached_property
    def _weights(self) -> np.ndarray:
        return generate_odd_multipliers(self.span)

    def seeds(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """For each mask, yield the hashes of all windows in a token sequence."""
        n_windows = max(0, len(hashes) - self.span + 1)
        group_hashes = [
            sum(
                hashes[offset : offset + n_windows] * self._weights[offset]
                for offset in group
            )
            for group in self.combs
        ]
        return (left + right for left, right in combinations(group_hashes, 2))


@dataclass(frozen=True)
class OverlapRule:
    """Matching thresholds: an overlap is ``window`` tokens with at most ``substitutions`` mismatches.

    Shorter items must match over their full length, with proportionally fewer substitutions. Items with fewer than
    ``least_tokens`` tokens are too short to indicate contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    least_tokens: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.substitutions + 2 <= self.least_tokens <= self.window:
            raise ValueError(
                "An overlap needs two more tokens than substitutions, and least_tokens <= window."
            )

    def family(self, span: int) -> SeedFamily:
        return SeedFamily(span, self.substitutions * span // self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a materialized table of contaminated documents: ``doc_id``, ``text_hash``, ``item_ids`` and ``windows``.

    ``benchmark`` must have ``item_id`` and ``text``. Each window holds its ``start`` and ``stop`` token offsets and the
    number of ``substitutions``. A passage shared by several items is attributed to all of them. Items with a null id
    still match but are omitted from ``item_ids``. Null and empty texts never match, on either side.
    """
    with workspace(docs.sparkSession, "seeds") as materialize_temp:
        item_seeds = materialize_temp(_extract_benchmark_seeds(benchmark, rule))
        benchmark_seeds = materialize_temp(item_seeds.drop("item_id").distinct())
        items_by_window = item_seeds.groupBy("expected").agg(
            array_sort(collect_set("item_id")).alias("item_ids")
        )
        counts_by_span = dict(
            benchmark_seeds.groupBy(size("expected")).count().collect()
        )
        candidates = _extract_training_seeds(
            docs,
            list(map(rule.family, counts_by_span)),
            _build_seed_bloom_filter(benchmark_seeds, sum(counts_by_span.values())),
        )
        substitutions_expr = "size(filter(zip_with(tokens, expected, (own, other) -> own != other), differs -> differs))"
        verified = (
            candidates.join(benchmark_seeds, "seed")
            .where("size(tokens) = size(expected)")
            .selectExpr(
                "*",
                "start + size(tokens) AS stop",
                f"{substitutions_expr} AS substitutions",
            )
            .where("substitutions <= allowed")
        )
        overlaps = (
            join_lookup(verified, items_by_window, "expected", "inner")
            .groupBy("doc_id", "text_hash")
            .agg(
                array_sort(array_distinct(flatten(collect_set("item_ids")))).alias(
                    "item_ids"
                ),
                array_sort(collect_set(struct("start", "stop", "substitutions"))).alias(
                    "windows"
                ),
            )
        )
        return materialize(overlaps, "overlaps")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, and the ``item_ids`` and ``windows`` from ``find_overlaps`` for each row.

    Both arrays are empty for clean rows. Each row is checked on its own full text, even if its id is null or
    duplicated. Other columns are ignored. Empty input gives empty output, and an empty benchmark flags nothing.
    """
    overlaps = find_overlaps(docs, benchmark, rule)
    doc_keys = docs.select("doc_id", xxhash64("text").alias("text_hash"))
    return doc_keys.join(
        overlaps,
        _document_join_condition(doc_keys["doc_id"], doc_keys["text_hash"], overlaps),
        "left",
    ).select(
        doc_keys["doc_id"],
        col("windows").isNotNull().alias("contaminated"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "windows")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    overlaps = find_overlaps(docs, benchmark, rule)
    return prefiltered_anti_join(
        docs,
        overlaps,
        _document_join_condition(docs["doc_id"], xxhash64(docs["text"]), overlaps),
    )


def _document_join_condition(
    doc_id: Column, text_hash: Column, overlaps: DataFrame
) -> Column:
    return doc_id.eqNullSafe(overlaps["doc_id"]) & (text_hash == overlaps["text_hash"])


def _extract_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return every ``seed`` of each item's windows, with the ``expected`` tokens and ``allowed`` substitution count."""

    def generate_seeds(item_id: int | None, text: bytes) -> Iterator[tuple]:
        hashes = hash_tokens(tokenize_words(text))
        if len(hashes) >= rule.least_tokens:
            family = rule.family(min(len(hashes), rule.window))
            windows = sliding_window_view(hashes.astype(np.int32), family.span).tolist()
            for mask_seeds in family.seeds(hashes):
                for seed, window in zip(mask_seeds.view(np.int64).tolist(), windows):
                    yield seed, window, family.substitutions, item_id

    items = benchmark.select(col("item_id").cast("long"), text_bytes())
    return map_rows(
        items,
        generate_seeds,
        "seed long, expected array<int>, allowed int, item_id long",
    )


def _build_seed_bloom_filter(benchmark_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter sized for ``n_seeds`` seeds, as an array of 64-bit words."""
    n_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_SEED << n_seeds.bit_length())
    probes = array(
        *(
            shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in PROBE_SHIFTS
        )
    )
    bit_positions = benchmark_seeds.select(explode(probes).alias("slot"))
    nonzero_words = (
        bit_positions.groupBy(expr("slot DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, "<i8")
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words


def _extract_training_seeds(
    docs: DataFrame, families: Sequence[SeedFamily], bloom_filter: np.ndarray
) -> DataFrame:
    """Return the document seeds that pass the Bloom filter, each with its window's ``start`` and ``tokens``."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def find_candidate_positions(
        seeds: np.ndarray, filter_bits: np.ndarray
    ) -> np.ndarray:
        def probe(values: np.ndarray, shift: int) -> np.ndarray:
            return filter_bits.take(
                (values >> np.uint64(shift)).view(np.int64) & (len(filter_bits) - 1)
            )

        positions = probe(seeds, PROBE_SHIFTS[0]).nonzero()[0]
        for shift in PROBE_SHIFTS[1:]:
            positions = positions[probe(seeds[positions], shift)]
        return positions

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        filter_bits = np.unpackbits(
            broadcast_filter.value.view(np.uint8), bitorder="little"
        ).view(bool)
        hashed_docs = (
            (doc_id, text_hash, hash_tokens(tokenize_words(text)))
            for doc_id, text_hash, text in iter_rows(batches)
        )
        for doc_batch in batch_by_weight(
            hashed_docs, lambda doc: len(doc[2]), TOKEN_BATCH_SIZE
        ):
            doc_ids, text_hashes, token_arrays = zip(*doc_batch)
            hashes, doc_offsets = np.concatenate(token_arrays), np.cumsum(
                [0, *map(len, token_arrays)]
            )
            for family in families:
                candidates = [
                    (
                        positions := find_candidate_positions(seeds, filter_bits),
                        seeds[positions],
                    )
                    for seeds in family.seeds(hashes)
                ]
                positions, seeds = map(np.concatenate, zip(*candidates))
                doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
                within_doc = positions + family.span <= doc_offsets[doc_indices + 1]
                if within_doc.any():
                    positions, doc_indices = (
                        positions[within_doc],
                        doc_indices[within_doc],
                    )
                    windows = hashes[
                        positions[:, None] + np.arange(family.span)
                    ].astype(np.int32)
                    key_columns = [
                        pa.array(column, pa.int64()).take(doc_indices)
                        for column in (doc_ids, text_hashes)
                    ]
                    yield *key_columns, positions - doc_offsets[doc_indices], seeds[
                        within_doc
                    ].view(np.int64), list(windows)

    keyed_texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text"), text_bytes()
    )
    return map_batches(
        keyed_texts,
        scan_partition,
        "doc_id long, text_hash long, start int, seed long, tokens array<int>",
    )
