"""Gold dimension tables for coins, currencies and dates, all derived from the source data."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mintmark.functions.keys import date_key, surrogate_key
from mintmark.models.silver import get_latest_snapshots
from mintmark.operators.basics import max_value_subquery
from mintmark.operators.series import collapse_consecutive_runs
from mintmark.operators.versions import deduplicate_by_key
from mintmark.settings import BASE_CURRENCY

COIN_ATTRIBUTES = ("symbol", "name", "max_supply")

# English names for ISO 4217 currency codes. Unlisted currencies fall back to their code.
CURRENCY_NAMES = {
    "USD": "US Dollar",
    "EUR": "Euro",
    "GBP": "British Pound Sterling",
    "JPY": "Japanese Yen",
    "IDR": "Indonesian Rupiah",
    "SGD": "Singapore Dollar",
    "AUD": "Australian Dollar",
    "CHF": "Swiss Franc",
    "CAD": "Canadian Dollar",
    "CNY": "Chinese Yuan",
    "HKD": "Hong Kong Dollar",
    "INR": "Indian Rupee",
    "KRW": "South Korean Won",
    "NZD": "New Zealand Dollar",
    "SEK": "Swedish Krona",
    "NOK": "Norwegian Krone",
    "DKK": "Danish Krone",
    "PLN": "Polish Zloty",
    "BRL": "Brazilian Real",
    "ZAR": "South African Rand",
}


def coins(
    snapshots: DataFrame, prices: DataFrame, markets: DataFrame | None = None
) -> DataFrame:
    """Return one row per coin in ``snapshots``, with its latest attributes and its snapshot and price date ranges.

    A coin is active if it appears in the latest market-wide snapshot. If ``markets`` (the trusted source rows of
    ``snapshots``) is provided, attributes are read from it so that only the keys of older snapshots are shuffled.
    """
    latest = (
        deduplicate_by_key(snapshots, ["coin_id"], ["snapshot_ts"])
        if markets is None
        else get_latest_snapshots(markets)
    )
    snapshot_stats = snapshots.groupBy("coin_id").agg(
        expr("min(snapshot_date) AS first_seen_date"),
        expr("max(snapshot_date) AS last_seen_date"),
        expr("max(snapshot_ts) AS last_seen"),
        expr("count(*) AS snapshot_count"),
    )
    with_attributes = snapshot_stats.join(
        latest.select("coin_id", *COIN_ATTRIBUTES), "coin_id"
    )
    return with_attributes.join(price_date_ranges(prices), "coin_id", "left").select(
        surrogate_key("coin_id").alias("coin_key"),
        "coin_id",
        *COIN_ATTRIBUTES,
        "first_seen_date",
        "last_seen_date",
        "snapshot_count",
        "first_price_date",
        "last_price_date",
        expr("coalesce(days_of_history, 0) AS days_of_history"),
        (col("last_seen") == max_value_subquery(snapshots, "snapshot_ts")).alias(
            "is_active"
        ),
    )


def price_date_ranges(prices: DataFrame) -> DataFrame:
    """Return each coin's first and last price dates and its number of days with a price."""
    return prices.groupBy("coin_id").agg(
        expr("min(price_date) AS first_price_date"),
        expr("max(price_date) AS last_price_date"),
        expr("count(*) AS days_of_history"),
    )


def coin_versions(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each coin's symbol, name and max supply, with a validity period per version."""
    return collapse_consecutive_runs(
        snapshots, "coin_id", "snapshot_ts", COIN_ATTRIBUTES
    ).selectExpr(
        "* EXCEPT (row_count)",
        "valid_to IS NULL AS is_current",
        "row_count AS snapshot_count",
    )


def currencies(rates: DataFrame) -> DataFrame:
    """Build the currency dimension, with one row per quote currency in ``rates``."""
    map_args = ", ".join(
        f"'{text}'" for text in chain.from_iterable(CURRENCY_NAMES.items())
    )
    codes = rates.selectExpr("quote_currency AS currency_code").distinct()
    return codes.select(
        surrogate_key("currency_code").alias("currency_key"),
        "currency_code",
        expr(
            f"coalesce(try_element_at(map({map_args}), currency_code), currency_code) AS currency_name"
        ),
        expr(f"currency_code = '{BASE_CURRENCY}' AS is_base"),
    )


def calendar(prices: DataFrame) -> DataFrame:
    """Build the date dimension from the first price date to one year after the last. Sunday is ``day_of_week`` 0."""
    date_range = prices.selectExpr(
        "sequence(min(price_date), add_months(max(price_date), 12)) AS days"
    )
    date_spine = date_range.selectExpr("explode_outer(days) AS full_date").where(
        "full_date IS NOT NULL"
    )
    return date_spine.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "day(full_date) AS day",
        "dayofweek(full_date) - 1 AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
        "weekofyear(full_date) AS iso_week",
        "dayofyear(full_date) AS day_of_year",
    )
