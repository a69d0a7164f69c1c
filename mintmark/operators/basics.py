"""Helpers for unions and for scalar subqueries that provide table-level aggregates without a join."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the maximum of a column, which is null if the column has no values."""
    return df.agg(F.max(column)).scalar()


def distinct_dates_subquery(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the array of distinct dates in a column. Its size is bounded by the date range."""
    return df.agg(collect_set(column)).scalar()


def filter_to_latest(df: DataFrame, time_col: str) -> DataFrame:
    """Return the rows where ``time_col`` equals its maximum across the DataFrame."""
    return df.where(col(time_col) == max_value_subquery(df, time_col))
