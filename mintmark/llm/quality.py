"""Text quality filtering with two fixed rules and per-group outlier detection on text statistics."""

import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from mintmark.execution import materialize
from mintmark.llm.arrays import find_equal_runs, hash_ngrams, merge_spans, hash_tokens
from mintmark.llm.corpus import text_bytes
from mintmark.llm.robust import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from mintmark.llm.tasks import map_rows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_nonletters",
    "n_capitals",
)

# Statistics transformed to be roughly normal, each mapped to its scale: a difference considered negligible.
FEATURES = {
    "ln(n_words)": 0.25,
    "ln(word_chars / n_words)": 0.06,
    "ln(n_distinct_words) / ln(n_words)": 0.02,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_nonletters / word_chars)": 0.055,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.16,
    "sqrt(n_repeat_words / n_words)": 0.16,
}

# One mask per byte class: start of a non-whitespace code point, symbol, digit or punctuation, uppercase letter.
_BYTE_CLASSES = np.array(
    [
        [
            not bytes([byte]).isspace() and not 0x80 <= byte < 0xC0
            for byte in range(256)
        ],
        *(
            [chr(byte) in charset for byte in range(256)]
            for charset in (
                "#*$%&|<>",
                string.digits + string.punctuation,
                string.ascii_uppercase,
            )
        ),
    ],
    np.int64,
)


def compute_text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` of a UTF-8 text, splitting words on ASCII whitespace and ignoring blank lines.

    A line is a duplicate if it equals an earlier one. A word is repeated if it is in an 8-gram that occurs at least twice.
    """
    hashes = hash_tokens(text.split())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_chars, n_symbols, n_nonletters, n_capitals = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_distinct = len(find_equal_runs(np.sort(hashes))[0])
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat_words = _count_repeated_words(hashes)
    return (
        len(hashes),
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        len(lines),
        n_distinct,
        n_nonletters,
        n_capitals,
    )


def _count_repeated_words(hashes: np.ndarray) -> int:
    ngrams = hash_ngrams(hashes, REPEAT_WINDOW)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    positions = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, ngrams), mode="clip") == ngrams
    )
    starts, stops = merge_spans(positions, positions + REPEAT_WINDOW)
    return int((stops - starts).sum())


def evaluate_quality(
    docs: DataFrame,
    support: float = 0.75,
    confidence: float = 0.999,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the full-text ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the base rules if it has fewer than 20 words or over 30% repeated words. Passing texts are compared
    within their ``lang`` and ``source`` group by Mahalanobis ``distance``, using a minimum covariance determinant
    estimate with support fraction ``support``. A text is kept if its squared distance is within the ``confidence``
    quantile of the chi-square distribution. Groups with fewer than ``min_group_size`` passing texts fall back to the
    whole language. If that is also too small, the text is kept with a null distance.

    A null text has no words, and a null language or source is grouped like any other value. Every row is counted and
    yields one output row, even if its id is null or duplicated. Other columns are ignored, and empty input produces
    empty output.
    """

    def compute_row_stats(*row: int | bytes | None) -> Iterator[tuple]:
        yield *row[:-1], *compute_text_statistics(row[-1])

    keyed = docs.select(
        col("doc_id").cast("long"),
        _hash_group_key("lang", "source"),
        _hash_group_key("lang"),
        text_bytes(),
    )
    columns = ("doc_id", "by_source", "by_language", *STATISTICS)
    stats = materialize(
        map_rows(
            keyed, compute_row_stats, ", ".join(f"{name} long" for name in columns)
        ),
        "statistics",
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    vector = array(*(expr(feature) / scale for feature, scale in FEATURES.items()))
    scored = stats.withColumns(
        {"base_failed": base_failed, "vector": when(~base_failed, vector)}
    )
    explode_groups = "explode(array(by_source, by_language)) AS group"
    points = scored.where(~base_failed).selectExpr(
        explode_groups, "doc_id AS salt", "vector"
    )
    estimates = fit_robust_estimates(points, len(FEATURES), support, min_group_size)
    for group_col in ("by_source", "by_language"):
        scored = scored.join(
            estimates.withColumnRenamed("group", group_col), group_col, "left"
        )
        scored = scored.withColumn(
            group_col, squared_mahalanobis_distance(len(FEATURES))
        ).drop("center", "whitening")
    squared_distance = coalesce("by_source", "by_language")
    is_inlier = coalesce(
        squared_distance <= chi_square_quantile(confidence, len(FEATURES)), lit(True)
    )
    result_cols = [
        (~col("base_failed") & is_inlier).alias("kept"),
        sqrt(squared_distance).alias("distance"),
    ]
    return scored.select("doc_id", *STATISTICS, "base_failed", *result_cols)


def _hash_group_key(*columns: str) -> Column:
    return xxhash64(to_json(array(*(col(name).cast("string") for name in columns))))
