"""Joins with no safe built-in Spark equivalent: daily as-of joins, skewed joins and fan-outs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, struct

from mintmark.execution import get_core_aligned_parallelism

# Many small salt buckets per task balance the load, but each needs enough rows to justify replicating its series.
SLICES_PER_TASK = 64
MIN_SLICE_ROWS = 8


def forward_fill(
    events: DataFrame, key: str, event_date_col: str, dates: Column, date_col: str
) -> DataFrame:
    """Return each key's latest event on or before each of ``dates``, with that date in ``date_col``.

    ``events`` must have one row per ``key`` and ``event_date_col``, and ``dates`` must be an array of distinct dates,
    so each key's timeline is bounded by the date range. Dates before a key's first event are omitted. Large tables
    can then do an as-of lookup with a plain equi-join on the date.
    """
    value_cols_sql = ", ".join(name for name in events.columns if name != key)
    timelines = events.groupBy(key).agg(
        expr(
            f"collect_list(struct({event_date_col} AS {date_col}, struct({value_cols_sql}) AS event)) AS own"
        )
    )
    return (
        timelines.withColumn("days", dates)
        .selectExpr(
            key,
            f"inline(concat(own, transform(days, asked -> struct(asked AS {date_col}, NULL AS event))))",
        )
        .selectExpr(
            "*",
            f"last(event, true) OVER (PARTITION BY {key} ORDER BY {date_col}) AS in_force",
        )
        .where("event IS NULL AND in_force IS NOT NULL")
        .select(key, date_col, "in_force.*")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per key. Null keys never match.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A lookup table that was
    just aggregated by the join key needs no shuffle, which would leave a hot key on a single task. A null-safe join
    turns the key into an expression, forcing another shuffle. Small lookup tables are still broadcast.
    """
    non_null_lookup = lookup_df.where(f"{key} IS NOT NULL").withColumnRenamed(
        key, "_key"
    )
    return df.join(non_null_lookup, expr(f"{key} <=> _key"), how).drop("_key")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe ``left_semi`` or ``left_anti`` join on all columns of ``keys_df``."""
    renamed_keys = keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns))
    return df.join(
        renamed_keys,
        expr(" AND ".join(f"{name} <=> _key_{name}" for name in keys_df.columns)),
        how,
    )


def salted_join(skewed_df: DataFrame, series_df: DataFrame, *keys: str) -> DataFrame:
    """Inner-join ``skewed_df`` to ``series_df``, which has many rows per key, salting the hot keys.

    AQE detects skew from a join's input size, so it misses skew in the output. Each hot key is split into salt buckets
    in proportion to its share of the rows, its series is replicated to each bucket, and the buckets are distributed
    across all tasks. The salt is derived from row values and, for duplicate rows, their count, so it is deterministic
    across task retries. The output is sorted by the join keys within each partition.
    """
    num_partitions = get_core_aligned_parallelism(skewed_df.sparkSession)
    columns = skewed_df.columns
    hot_keys = _find_hot_keys(skewed_df, keys, num_partitions * SLICES_PER_TASK)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), list(keys), "left").fillna({"_slices": 1})

    salted = (
        with_bucket_count(skewed_df.groupBy(*columns).agg(expr("count(*) AS _copies")))
        .selectExpr("*", "explode(sequence(1, least(_copies, _slices))) AS _turn")
        .selectExpr(
            *columns,
            f"pmod(hash({', '.join(columns)}) + _turn, _slices) AS _slice",
            "(_copies - _turn) DIV _slices + 1 AS _share",
        )
        .repartition(num_partitions, *keys, "_slice")
        .selectExpr(*columns, "_slice", "explode(sequence(1, _share)) AS _copy")
    )
    replicated = (
        with_bucket_count(series_df)
        .selectExpr(*series_df.columns, "explode(sequence(0, _slices - 1)) AS _slice")
        .repartition(num_partitions, *keys, "_slice")
    )
    joined = salted.join(replicated.hint("merge").alias("_series"), [*keys, "_slice"])
    # Select the join keys from the series side to preserve the planner's constraints on them, such as non-nullability.
    result = joined.select(
        *(
            col(f"_series.{name}").alias(name) if name in keys else name
            for name in joined.columns
        )
    )
    return result.drop("_slice", "_copy")


def _find_hot_keys(df: DataFrame, keys: tuple[str, ...], num_buckets: int) -> DataFrame:
    """Return keys that overflow one of ``num_buckets`` equal-sized buckets; fewer than ``num_buckets`` can qualify."""
    counts = (
        df.groupBy(*keys)
        .count()
        .withColumn("total", df.selectExpr("count(*)").scalar())
    )
    bucket_count_sql = (
        f"ceil(count / greatest(total / {num_buckets}, {MIN_SLICE_ROWS})) AS _slices"
    )
    return counts.selectExpr(*keys, bucket_count_sql).where("_slices > 1")


def explode_variants(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Cross-join ``df`` with ``variants`` without shuffling ``df``. ``variants`` must be small, e.g. the currencies."""
    variants_array = variants.agg(collect_list(struct(*variants.columns))).scalar()
    return df.withColumn("_variants", variants_array).selectExpr(
        *df.columns, "inline(_variants)"
    )
