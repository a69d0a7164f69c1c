"""Jobs that each build one warehouse relation from an input folder.

Each job publishes its relation as a view or table in a scratch warehouse, then reads it back as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from mintmark.models.dimensions import coin_versions
from mintmark.plans.build import build_from_folder, create_scratch_warehouse
from mintmark.plans.relations import PRICE_FACT, RATE_FACT, SNAPSHOT_FACT, Relations


def _publish_relation(
    spark: SparkSession, folder: str, name: str, *materialized_inputs: str
) -> DataFrame:
    """Publish one relation, storing ``materialized_inputs`` first and computing its other inputs on the fly."""
    return build_from_folder(spark, folder, name, *materialized_inputs)[name]


def br_completed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed loads, whose rows are safe to use downstream."""
    return _publish_relation(spark, folder, "br_completed_loads")


def br_coins_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw market snapshots from completed loads."""
    return _publish_relation(spark, folder, "br_coins_markets")


def br_coin_market_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw price history from completed loads."""
    return _publish_relation(spark, folder, "br_coin_market_chart")


def br_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw exchange rates from completed loads."""
    return _publish_relation(spark, folder, "br_fx_rates")


def stg_coin_prices_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return one positive price per coin and closed trading day, from completed loads."""
    return _publish_relation(spark, folder, "stg_coin_prices_daily")


def stg_coin_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned and typed market snapshot per coin and timestamp."""
    return _publish_relation(spark, folder, "stg_coin_snapshots")


def stg_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each published rate, plus identity rates for the base currencies."""
    return _publish_relation(spark, folder, "stg_fx_rates")


def stg_fx_rates_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return USD rates forward-filled to every date that has a coin price."""
    return _publish_relation(spark, folder, "stg_fx_rates_filled")


def dim_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Build the coin dimension."""
    return _publish_relation(spark, folder, "dim_coin")


def dim_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Build the currency dimension."""
    return _publish_relation(spark, folder, "dim_currency")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension."""
    return _publish_relation(spark, folder, "dim_date")


def coin_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gold table with the version history of each coin's symbol, name and maximum supply."""
    table = create_scratch_warehouse(spark).table("gold", "coin_attribute_history")
    table.replace(
        coin_versions(Relations.of_folder(spark, folder)["stg_coin_snapshots"])
    )
    return table.read()


def fct_coin_price_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily price fact table with a full refresh."""
    return _publish_relation(spark, folder, PRICE_FACT)


def fct_coin_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshot fact table with a full refresh."""
    return _publish_relation(spark, folder, SNAPSHOT_FACT)


def fct_fx_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily exchange rate fact table."""
    return _publish_relation(spark, folder, RATE_FACT)


def mart_portfolio_value_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Value each lot on every day it was held, in every currency.

    Rates and currencies are materialised first so Spark has the size statistics to broadcast them.
    Coins are materialised too, to avoid cleaning the snapshots again each time the lots are checked for key skew.
    """
    return _publish_relation(
        spark,
        folder,
        "mart_portfolio_value_daily",
        RATE_FACT,
        "dim_currency",
        "dim_coin",
    )


def mart_portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return portfolio totals and daily change per day and currency."""
    return _publish_relation(spark, folder, "mart_portfolio_summary")


def mart_coin_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's latest price, trailing returns, volatility and rank in every currency."""
    return _publish_relation(spark, folder, "mart_coin_performance")


def mart_market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return market-wide totals, typical return, breadth and top movers per day and currency."""
    return _publish_relation(spark, folder, "mart_market_overview")
