"""Consecutive row numbers and prefix sums for arbitrarily large groups, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, spark_partition_id, struct, xxhash64

from mintmark.execution import materialize, get_parallelism


def add_shuffled_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number per non-null ``group_col`` in deterministic pseudorandom order.

    Rows are ordered by a hash of ``key_cols``. The hash's leading bits split each group into buckets that are numbered
    independently and then offset by the sizes of the preceding buckets. No task processes a whole group, and the
    result does not depend on partitioning. ``df`` is read twice.
    """
    bucket_bits = (4 * get_parallelism(df.sparkSession)).bit_length()
    bucketed = df.select(
        struct("*").alias("row"),
        col(group_col).alias("group"),
        xxhash64(*key_cols).alias("place"),
    ).withColumn("slice", shiftright("place", 64 - bucket_bits))
    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("slice")
    ) - col("count")
    offsets = (
        bucketed.groupBy("group", "slice")
        .count()
        .select("group", "slice", preceding_count.alias("before"))
    )
    bucket_window = Window.partitionBy("group", "slice").orderBy(
        "place", *(col("row")[key] for key in key_cols)
    )
    row_number = col("before") + F.row_number().over(bucket_window) - 1
    return bucketed.join(offsets, ["group", "slice"]).select(
        "row.*", row_number.alias(output_col)
    )


def add_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``count`` within each group of non-null ``group_cols``.

    ``order_cols`` must be unique within a group. Rows are range-partitioned and materialized, then each partition is
    summed independently and offset by the preceding totals, so no task processes a whole group.
    """
    partitioned = df.repartitionByRange(
        get_parallelism(df.sparkSession), *group_cols, *order_cols
    )
    materialized = materialize(
        partitioned.withColumn("range", spark_partition_id()), "ranges"
    )
    partition_cols = [*group_cols, "range"]

    def exclusive_sum(keys: Sequence[str], *order_by: Column | str) -> Column:
        return F.sum("count").over(Window.partitionBy(*keys).orderBy(*order_by)) - col(
            "count"
        )

    totals = materialized.groupBy(*partition_cols).agg(F.sum("count").alias("count"))
    offsets = totals.select(
        *partition_cols, exclusive_sum(group_cols, "range").alias("shift")
    )
    return materialized.join(offsets, partition_cols).select(
        *df.columns,
        (col("shift") + exclusive_sum(partition_cols, *order_cols)).alias(output_col)
    )
