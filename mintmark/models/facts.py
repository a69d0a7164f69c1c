"""Gold fact tables: daily prices, market snapshots and daily exchange rates, with star schema dimension keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mintmark.functions.keys import date_key, surrogate_key
from mintmark.functions.money import to_rounded_double, pct_change

PRICE_FACT_COLUMNS = (
    "coin_key",
    "date_key",
    "coin_id",
    "price_date",
    "price_usd",
    "market_cap_usd",
    "total_volume_usd",
    "prev_price_usd",
    "price_change_usd",
    "daily_return_pct",
)

SNAPSHOT_FACT_COLUMNS = (
    "coin_key",
    "date_key",
    "coin_id",
    "snapshot_ts",
    "snapshot_date",
    "price_usd",
    "market_cap_usd",
    "fully_diluted_valuation_usd",
    "total_volume_usd",
    "high_24h_usd",
    "low_24h_usd",
    "price_change_24h_usd",
    "price_change_percentage_24h",
    "price_change_percentage_7d",
    "price_change_percentage_30d",
    "market_cap_change_24h_usd",
    "market_cap_change_percentage_24h",
    "market_cap_rank",
    "circulating_supply",
    "total_supply",
    "ath_usd",
    "ath_change_percentage",
    "atl_usd",
    "atl_change_percentage",
)

# Prices are already unique per coin and day, so the window partition size is bounded by the number of calendar days.
COIN_DATE_WINDOW = "PARTITION BY coin_id ORDER BY price_date"


def with_dimension_keys(df: DataFrame, date_col: str) -> DataFrame:
    """Add the coin and date dimension keys."""
    return df.withColumns(
        {"coin_key": surrogate_key("coin_id"), "date_key": date_key(date_col)}
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Add the previous price, price change and return, based on each coin's preceding row regardless of date gaps.

    Each price is converted to a rounded double once, before the window, so queries that only need returns avoid
    shuffling wide decimals.
    """
    lagged = prices.withColumn("level", to_rounded_double("price_usd")).selectExpr(
        "*",
        f"lag(price_usd) OVER ({COIN_DATE_WINDOW}) AS prev_price_usd",
        f"lag(level) OVER ({COIN_DATE_WINDOW}) AS previous_level",
    )
    return lagged.select(
        *prices.columns,
        "prev_price_usd",
        expr("try_subtract(price_usd, prev_price_usd) AS price_change_usd"),
        pct_change(col("level"), col("previous_level")).alias("daily_return_pct"),
    )


def price_fact(prices: DataFrame) -> DataFrame:
    """Build the price fact table, with each coin's daily price, previous price, price change and return."""
    return with_dimension_keys(with_returns(prices), "price_date").selectExpr(
        *PRICE_FACT_COLUMNS
    )


def snapshot_fact(snapshots: DataFrame) -> DataFrame:
    """Build the market snapshot fact table, with one row per coin and snapshot timestamp."""
    return with_dimension_keys(snapshots, "snapshot_date").selectExpr(
        *SNAPSHOT_FACT_COLUMNS
    )


def rate_fact(filled_rates: DataFrame) -> DataFrame:
    """Build the exchange rate fact table, with one USD rate per price date and currency."""
    return filled_rates.select(
        date_key("rate_date").alias("date_key"),
        surrogate_key("quote_currency").alias("currency_key"),
        "*",
    )


def reporting_rates(daily_rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return the rate fact with currency codes and names, exposing ``price_date`` as the join key for the marts."""
    return daily_rates.join(
        currencies.select("currency_key", "currency_name"), "currency_key", "left"
    ).selectExpr(
        "date_key",
        "rate_date AS price_date",
        "currency_key",
        "quote_currency AS currency_code",
        "currency_name",
        "rate_to_usd",
        "is_filled AS is_filled_rate",
    )
