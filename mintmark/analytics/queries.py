"""Analytics queries that run against an input folder or a built warehouse.

Only fitted models are persisted. They are written to the ``target`` warehouse if given, and otherwise to the default
chosen by ``resolve_output_warehouse``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mintmark.analytics import (
    anomalies,
    coins,
    forecasts,
    holdings,
    lookalikes,
    market,
    segments,
    watchlist,
)
from mintmark.execution import materialize
from mintmark.plans.build import resolve_output_warehouse
from mintmark.plans.incremental import compute_recent_price_fact
from mintmark.plans.relations import PRICE_FACT, RATE_FACT, Relations

# Train/test split: the volatility model trains on data available before this date and is evaluated from it onwards.
DEFAULT_SPLIT = date(2024, 2, 1)


def _load_prices(spark: SparkSession, folder: str) -> DataFrame:
    return Relations.at(spark, folder)["stg_coin_prices_daily"]


def _load_price_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Relations.at(spark, folder)[PRICE_FACT]


def _load_recent_price_fact(spark: SparkSession, folder: str) -> DataFrame:
    return compute_recent_price_fact(
        Relations.at(spark, folder), lookalikes.WINDOW_DAYS
    )


def rolling_coin_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing returns, volatility and moving averages per coin and day."""
    return coins.rolling_performance(_load_price_fact(spark, folder))


def calendar_trailing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's trailing returns by calendar days, so gaps in its history do not extend the horizons."""
    return coins.calendar_returns(_load_prices(spark, folder))


def coin_max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates."""
    return coins.max_drawdowns(_load_prices(spark, folder))


def monthly_coin_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly OHLCV bars and returns for each coin."""
    relations = Relations.at(spark, folder)
    return coins.monthly_ohlcv_bars(
        relations["stg_coin_prices_daily"], relations["dim_coin"]
    )


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's exponentially weighted daily volatility over its full history."""
    return coins.compute_ewma_volatility(_load_price_fact(spark, folder))


def market_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's ten largest coins and their share of total market cap."""
    return market.compute_market_dominance(_load_prices(spark, folder))


def market_cap_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compound the daily returns of all coins into a market-cap-weighted index."""
    return market.cap_weighted_index(_load_price_fact(spark, folder))


def coin_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's beta against the market index."""
    return market.market_betas(_load_price_fact(spark, folder))


def leader_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each coin's daily returns with those of each of the ten largest coins."""
    return market.correlations_with_top_coins(_load_price_fact(spark, folder))


def approx_market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct coin counts, and each day's median return."""
    return market.approx_daily_overview(_load_price_fact(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of daily returns across all coins, per month and over the full history."""
    return market.estimate_return_quantiles(_load_price_fact(spark, folder))


def tracked_snapshots_local(spark: SparkSession, folder: str) -> DataFrame:
    """Return all snapshots of the tracked coins, priced in each tracked currency."""
    relations = Relations.at(spark, folder)
    return watchlist.convert_snapshot_prices(
        relations["tracked_lists"],
        relations["stg_coin_snapshots"],
        relations["stg_fx_rates"],
    )


def allocation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily allocation of the portfolio's USD value by coin."""
    relations = Relations.at(spark, folder)
    return holdings.daily_allocation(
        relations["portfolio_holdings"], relations[PRICE_FACT], relations[RATE_FACT]
    )


def pnl_fx_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose P&L per coin and currency into price and FX effects."""
    relations = Relations.at(spark, folder)
    rates = materialize(relations[RATE_FACT], "rates")
    return holdings.profit_attribution(
        relations["portfolio_holdings"], relations[PRICE_FACT], rates
    )


def money_weighted_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's money-weighted return as a constant daily growth factor."""
    relations = Relations.at(spark, folder)
    return holdings.money_weighted_growth(
        relations["portfolio_holdings"], relations["stg_coin_prices_daily"]
    )


def similar_coin_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of coins with highly correlated recent returns."""
    return lookalikes.find_correlated_pairs(_load_recent_price_fact(spark, folder))


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of highly correlated coins to reveal hidden concentration risk."""
    return lookalikes.find_correlated_clusters(_load_recent_price_fact(spark, folder))


def price_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Extrapolate each coin's recent price trend over the next week."""
    relations = Relations.at(spark, folder)
    return forecasts.forecast_price_trends(
        relations["stg_coin_prices_daily"], relations.as_of
    )


def volatility_forecast(
    spark: SparkSession,
    folder: str,
    split_date: date = DEFAULT_SPLIT,
    target: str | None = None,
) -> DataFrame:
    """Backtest a single model pooled across all coins, returning predicted and actual next-week volatility."""
    return forecasts.backtest_volatility(
        resolve_output_warehouse(spark, folder, target),
        _load_price_fact(spark, folder),
        split_date,
    )


def coin_risk_segments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster coins into five risk segments by return, volatility and market cap."""
    return segments.segment_coins(
        resolve_output_warehouse(spark, folder, target), _load_price_fact(spark, folder)
    )


def price_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily prices that are likely errors, along with their expected values."""
    relations = Relations.at(spark, folder)
    return anomalies.detect_price_anomalies(
        relations["stg_coin_prices_daily"], relations["stg_coin_snapshots"]
    )
