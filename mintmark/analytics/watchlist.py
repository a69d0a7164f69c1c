"""Prices of the tracked coins in the tracked currencies."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from mintmark.execution import materialize
from mintmark.functions.money import to_local
from mintmark.models.silver import filter_usd_rates
from mintmark.operators.basics import distinct_dates_subquery
from mintmark.operators.joins import forward_fill, join_lookup
from mintmark.sources.tracking import get_tracked_entries


def convert_snapshot_prices(
    tracked_lists: DataFrame, snapshots: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert tracked coins' snapshot prices to each tracked currency at the rate as of the snapshot date, if any.

    The as-of lookup is resolved once per date and currency. The small result is materialized so that Spark knows its
    size and can broadcast it, which avoids shuffling the snapshots by date.
    """
    currencies = get_tracked_entries(tracked_lists, "currencies").toDF("quote_currency")
    daily_rates = materialize(
        _forward_fill_rates(
            currencies, rates, distinct_dates_subquery(snapshots, "snapshot_date")
        ),
        "day-rates",
    )
    tracked_snapshots = join_lookup(
        snapshots,
        get_tracked_entries(tracked_lists, "coins").toDF("coin_id"),
        "coin_id",
        "left_semi",
    )
    return tracked_snapshots.join(daily_rates, "snapshot_date").select(
        "coin_id",
        "snapshot_ts",
        expr("quote_currency AS currency_code"),
        "price_usd",
        "rate_date",
        "rate_to_usd",
        to_local("price_usd").alias("price_local"),
    )


def _forward_fill_rates(
    currencies: DataFrame, rates: DataFrame, dates: Column
) -> DataFrame:
    """Forward-fill rates to one row per currency and date. Each currency is seeded with a null rate to avoid gaps."""
    published_rates = (
        filter_usd_rates(rates)
        .join(currencies, "quote_currency", "left_semi")
        .selectExpr("*", "rate_date AS since")
    )
    seed_rows = currencies.selectExpr("*", f"DATE '{date.min}' AS since")
    rate_history = published_rates.unionByName(seed_rows, allowMissingColumns=True)
    return forward_fill(rate_history, "quote_currency", "since", dates, "snapshot_date")
