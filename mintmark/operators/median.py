"""An exact daily median that scales to any number of values per day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast

# Log-scale buckets per factor of e; the full decimal(18,6) range fits in about 900 buckets.
BUCKETS_PER_E = 16

# True if a group of ``count`` values, preceded by ``below`` smaller ones, contains a median rank of ``total`` values.
_CONTAINS_MEDIAN = "below < total DIV 2 + 1 AND below + count >= (total + 1) DIV 2"


def compute_daily_median(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Compute the exact decimal ``median`` of ``value_col`` per ``date_col``, ignoring rows where either is null.

    The median is the mean of the middle one or two values. Spark's built-in ``median`` holds all of a group's values
    in one task's memory. This version builds a histogram to find the buckets containing the median, then ranks only
    the distinct values in those buckets in a second pass. Neither pass shuffles the input rows.
    """
    # A nullable bucket would add a filter to the second pass only, preventing exchange reuse between the passes.
    bucket_sql = f"coalesce(floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_E}), 0) AS bucket"
    non_null_df = df.selectExpr(date_col, f"{value_col} AS value").where(
        f"value IS NOT NULL AND {date_col} IS NOT NULL"
    )
    bucketed_df = non_null_df.selectExpr("*", bucket_sql)

    # Safe to broadcast: there are at most two median buckets per day.
    candidates = bucketed_df.join(
        broadcast(_find_median_buckets(bucketed_df, date_col)), [date_col, "bucket"]
    )
    count_below_sql = f"below_bucket + sum(count) OVER (PARTITION BY {date_col}, bucket ORDER BY value) - count AS below"
    ranked = (
        candidates.groupBy(*candidates.columns).count().selectExpr("*", count_below_sql)
    )
    return (
        ranked.where(_CONTAINS_MEDIAN)
        .groupBy(date_col)
        .agg(avg("value").alias("median"))
    )


def _find_median_buckets(bucketed_df: DataFrame, date_col: str) -> DataFrame:
    histogram = bucketed_df.groupBy(date_col, "bucket").count()
    ranked = histogram.selectExpr(
        "*",
        f"sum(count) OVER (PARTITION BY {date_col} ORDER BY bucket) - count AS below",
        f"sum(count) OVER (PARTITION BY {date_col}) AS total",
    )
    return ranked.where(_CONTAINS_MEDIAN).selectExpr(
        date_col, "bucket", "below AS below_bucket", "total"
    )
