"""Resolve the tracked coins and currencies, and plan the lookback window for each one's next fetch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mintmark.functions.keys import coin_slug, upper_code

# Lookback windows: the maximum history the APIs serve, and the overlap that an incremental run refetches.
BACKFILL_DAYS = 365
INCREMENTAL_DAYS = {"coins": 2, "currencies": 7}

_NORMALISERS = {"coins": coin_slug, "currencies": upper_code}


def get_tracked_entries(lists_df: DataFrame, kind: str) -> DataFrame:
    """Return the distinct, normalised ``entry`` values from all lists of one kind, ``coins`` or ``currencies``."""
    entries_df = lists_df.where(col("kind") == kind).selectExpr(
        "explode(split(entries, ',')) AS entry"
    )
    return (
        entries_df.select(_NORMALISERS[kind]("entry").alias("entry"))
        .where("entry != ''")
        .distinct()
    )


def filter_tracked(
    df: DataFrame, lists_df: DataFrame, kind: str, column: str
) -> DataFrame:
    """Keep rows whose normalised ``column`` value matches a tracked entry. Nulls never match."""
    entries_df = get_tracked_entries(lists_df, kind)
    return df.join(
        entries_df, _NORMALISERS[kind](column) == entries_df["entry"], "left_semi"
    )


def plan_fetch_windows(
    lists_df: DataFrame,
    kind: str,
    landed_df: DataFrame,
    coverage_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Plan the next fetch window for every tracked entry of one kind.

    ``window_days`` is the backfill window if ``landed_df`` is empty and the incremental window otherwise. That leaves
    a newly tracked entry without history, so ``catch_up_days`` gives the window needed to close each entry's gap.
    Gaps are derived from ``coverage_df``, which holds the ``entry`` and ``day`` pairs that have clean data.
    """
    window_days = BACKFILL_DAYS if landed_df.isEmpty() else INCREMENTAL_DAYS[kind]
    last_dates_df = coverage_df.groupBy("entry").agg(F.max("day").alias("last_date"))
    gap_days_sql = f"coalesce(datediff(DATE '{as_of}', last_date), {BACKFILL_DAYS})"
    entries_df = get_tracked_entries(lists_df, kind).join(
        last_dates_df, "entry", "left"
    )
    return entries_df.selectExpr(
        f"'{kind}' AS kind",
        "entry",
        f"{window_days} AS window_days",
        "last_date",
        f"least(greatest({gap_days_sql}, {window_days}), {BACKFILL_DAYS}) AS catch_up_days",
    )
