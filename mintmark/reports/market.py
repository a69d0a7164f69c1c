"""Coin-level and market-wide reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, expr

from mintmark.functions.money import (
    STORAGE_DECIMAL,
    in_billions,
    in_millions,
    percent_of,
    round_for_display,
)
from mintmark.models.dimensions import price_date_ranges
from mintmark.operators.basics import filter_to_latest
from mintmark.plans.relations import PRICE_FACT, SNAPSHOT_FACT, Relations
from mintmark.settings import BASE_CURRENCY

BREADTH_DAYS = 30

# Fallback sort value for coins with no market cap rank.
UNRANKED = 999

# Minimum return-to-volatility ratio per tier, in descending order, and the default tier for all other coins.
MOMENTUM_TIERS = {"Strong Outperformer": 2, "Moderate Outperformer": 0.5, "Neutral": 0}
LOWEST_TIER = "Underperformer"


def _filter_by_currency(mart: DataFrame, currency: str = BASE_CURRENCY) -> DataFrame:
    return mart.where(col("currency_code") == currency)


def _sort_by_rank(coins: DataFrame) -> DataFrame:
    return coins.orderBy(
        expr(f"coalesce(market_cap_rank, {UNRANKED})"),
        desc_nulls_last("market_cap_usd"),
    )


def _round_columns(*names: str) -> list[Column]:
    return [round_for_display(name).alias(name) for name in names]


def coin_list(gold: Relations) -> DataFrame:
    """Report each coin's price, 7-day and 30-day returns and volatility, sorted by market cap rank."""
    coins = _filter_by_currency(gold["mart_coin_performance"])
    return coins.orderBy(asc_nulls_last("market_cap_rank")).select(
        "coin_id",
        "symbol",
        round_for_display("latest_price_usd").alias("price_usd"),
        round_for_display("return_7d_pct", 1).alias("d7"),
        round_for_display("return_30d_pct", 1).alias("d30"),
        round_for_display("volatility_30d_pct", 1).alias("vol_30d"),
        expr("market_cap_rank AS rank"),
    )


def performance_table(gold: Relations) -> DataFrame:
    """Report each coin's price, market cap, volume, trailing returns and volatility, sorted by market cap rank."""
    return _sort_by_rank(_filter_by_currency(gold["mart_coin_performance"])).select(
        "coin_id",
        "market_cap_rank",
        "symbol",
        "coin_name",
        round_for_display("latest_price_usd", 4).alias("price_usd"),
        in_billions("market_cap_usd").alias("market_cap_billions_usd"),
        in_millions("total_volume_usd").alias("volume_24h_millions_usd"),
        *_round_columns(
            "return_1d_pct",
            "return_7d_pct",
            "return_30d_pct",
            "return_90d_pct",
            "volatility_30d_pct",
        ),
        "days_of_history",
    )


def momentum_tiers(gold: Relations) -> DataFrame:
    """Report each coin's 30-day return-to-volatility ratio and momentum tier, highest ratio first."""
    coins_with_volatility = _filter_by_currency(gold["mart_coin_performance"]).where(
        "volatility_30d_pct IS NOT NULL"
    )
    tier_cases_sql = " ".join(
        f"WHEN ratio >= {min_ratio} THEN '{tier}'"
        for tier, min_ratio in MOMENTUM_TIERS.items()
    )
    ratio_sql = f"try_divide(CAST(return_30d_pct AS {STORAGE_DECIMAL}), CAST(volatility_30d_pct AS {STORAGE_DECIMAL})) AS ratio"
    tiered_coins = coins_with_volatility.selectExpr("*", ratio_sql).select(
        "coin_id",
        "symbol",
        "coin_name",
        *_round_columns("return_30d_pct", "volatility_30d_pct"),
        round_for_display("ratio").alias("return_to_risk_ratio_30d"),
        expr(f"CASE {tier_cases_sql} ELSE '{LOWEST_TIER}' END AS risk_adjusted_tier"),
    )
    return tiered_coins.orderBy(desc_nulls_last("return_to_risk_ratio_30d"))


def return_ranking(gold: Relations) -> DataFrame:
    """List all coins by unrounded 30-day return, highest first, with the days since each coin's first price."""
    coins = _filter_by_currency(gold["mart_coin_performance"])
    coins_with_age = coins.join(
        price_date_ranges(gold[PRICE_FACT]), "coin_id", "left"
    ).selectExpr(
        "coin_id",
        "symbol",
        "latest_price_usd",
        "return_7d_pct",
        "return_30d_pct",
        "volatility_30d_pct",
        f"datediff(DATE '{gold.as_of}', first_price_date) AS days_since_first_price",
    )
    return coins_with_age.orderBy(desc_nulls_last("return_30d_pct"), "coin_id")


def best_returns(
    gold: Relations, currency: str = "IDR", count: int = 3, min_history_days: int = 90
) -> DataFrame:
    """List the top ``count`` coins by 30-day return among those with enough history, priced in ``currency``."""
    eligible_coins = _filter_by_currency(gold["mart_coin_performance"], currency).where(
        f"days_of_history >= {min_history_days} AND return_30d_pct IS NOT NULL"
    )
    top_coins = eligible_coins.orderBy(desc("return_30d_pct"), "coin_id").limit(count)
    return top_coins.select(
        "coin_id",
        "symbol",
        "coin_name",
        round_for_display("latest_price_local").alias(f"price_{currency.lower()}"),
        *_round_columns("return_30d_pct"),
        "days_of_history",
    )


def breadth(gold: Relations, days: int = BREADTH_DAYS) -> DataFrame:
    """Report advance/decline counts, market totals and top movers for the latest ``days`` market days, newest first."""
    recent_overview = (
        _filter_by_currency(gold["mart_market_overview"])
        .orderBy(desc("price_date"))
        .limit(days)
    )
    return recent_overview.select(
        "price_date",
        "tracked_coins",
        "advancing_coins",
        "declining_coins",
        percent_of("CAST(advancing_coins AS decimal(19,0))", "tracked_coins", 1).alias(
            "advancing_ratio_pct"
        ),
        round_for_display("avg_daily_return_pct").alias("market_avg_daily_return_pct"),
        round_for_display("median_daily_return_pct").alias(
            "market_median_daily_return_pct"
        ),
        in_billions("total_market_cap_usd").alias("total_market_cap_billions_usd"),
        in_millions("total_volume_usd").alias("total_volume_millions_usd"),
        "top_gainer_coin_id",
        *_round_columns("top_gainer_return_pct"),
        "top_loser_coin_id",
        *_round_columns("top_loser_return_pct"),
    )


def liquidity(gold: Relations) -> DataFrame:
    """Report each coin's 24-hour spread and turnover in the latest snapshot, sorted by market cap rank."""
    coin_lookup = gold["dim_coin"].selectExpr("coin_id", "symbol", "name AS coin_name")
    latest_snapshot = filter_to_latest(gold[SNAPSHOT_FACT], "snapshot_ts").join(
        coin_lookup, "coin_id", "left"
    )
    return _sort_by_rank(latest_snapshot).select(
        "coin_id",
        "symbol",
        "coin_name",
        "market_cap_rank",
        round_for_display("price_usd", 4).alias("current_price_usd"),
        round_for_display("high_24h_usd", 4).alias("high_24h_usd"),
        round_for_display("low_24h_usd", 4).alias("low_24h_usd"),
        percent_of("try_subtract(high_24h_usd, low_24h_usd)", "low_24h_usd").alias(
            "spread_24h_pct"
        ),
        in_millions("total_volume_usd").alias("volume_24h_millions_usd"),
        in_billions("market_cap_usd").alias("market_cap_billions_usd"),
        percent_of("total_volume_usd", "market_cap_usd").alias("turnover_ratio_pct"),
        expr("snapshot_ts AS snapshot_timestamp_utc"),
    )
