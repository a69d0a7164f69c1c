"""Entry points for running reports on an input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mintmark.models.portfolio import latest_valuation_dates
from mintmark.models.silver import get_closed_day_points
from mintmark.plans.build import build, build_and_test, create_scratch_warehouse
from mintmark.plans.incremental import compute_recent_price_fact
from mintmark.plans.relations import PRICE_FACT, Relations
from mintmark.reports import market, portfolio
from mintmark.reports.export import export_results
from mintmark.reports.serve import serve_report
from mintmark.session import new_scratch_path
from mintmark.settings import DEFAULT_AS_OF


def portfolio_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the portfolio summary mart and report the latest value and unrealized P&L in each currency."""
    warehouse = create_scratch_warehouse(spark, folder)
    build(warehouse, DEFAULT_AS_OF, ["mart_portfolio_summary"])
    return serve_report(warehouse, "portfolio")


def performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the coin performance mart and report each coin's price, returns, volatility and rank."""
    warehouse = create_scratch_warehouse(spark, folder)
    build(warehouse, DEFAULT_AS_OF, ["mart_coin_performance"])
    return serve_report(warehouse, "performance")


def portfolio_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the portfolio's latest value, cost basis, unrealized P&L and daily change in each currency."""
    return portfolio.executive_summary(_build_last_two_day_relations(spark, folder))


def holdings_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Report each lot's latest USD value, unrealized P&L and portfolio weight."""
    return portfolio.allocation(Relations.of_folder(spark, folder))


def portfolio_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Report the portfolio's daily USD value with moving averages, running peak and drawdown."""
    return portfolio.trajectory(Relations.of_folder(spark, folder))


def fx_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Report the portfolio's latest value and the FX rate used for each currency."""
    return portfolio.currency_exposure(_build_last_two_day_relations(spark, folder))


def performance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each coin's price, market cap, volume, trailing returns and volatility, sorted by market cap rank."""
    return market.performance_table(Relations.of_folder(spark, folder))


def risk_adjusted_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Report each coin's 30-day return-to-volatility ratio and momentum tier."""
    return market.momentum_tiers(Relations.of_folder(spark, folder))


def coin_return_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """List all coins by 30-day return, with the days since each coin's first price."""
    return market.return_ranking(Relations.of_folder(spark, folder))


def top_coins_by_return(spark: SparkSession, folder: str) -> DataFrame:
    """List the top three coins by 30-day return among those with at least 90 days of history, priced in IDR."""
    return market.best_returns(Relations.of_folder(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Report advance/decline counts, market totals and top movers for the latest 30 market days."""
    relations = Relations.of_folder(spark, folder)
    relations[PRICE_FACT] = compute_recent_price_fact(relations, market.BREADTH_DAYS)
    return market.breadth(relations)


def liquidity_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Report each coin's 24-hour spread and turnover in the latest snapshot."""
    return market.liquidity(Relations.of_folder(spark, folder))


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse, export ten reports and the full price fact table, and return row counts and control totals."""
    warehouse = create_scratch_warehouse(spark, folder)
    build_and_test(warehouse, DEFAULT_AS_OF, full_refresh=True)
    statement = f"SELECT * FROM gold.{PRICE_FACT}"
    return export_results(
        warehouse, new_scratch_path(spark, "export"), statement, "daily_return_pct"
    )


def _build_last_two_day_relations(spark: SparkSession, folder: str) -> Relations:
    """Build relations with prices for the last two valuation dates. The summary is valid only for its latest date."""
    relations = Relations.of_folder(spark, folder)
    price_points = get_closed_day_points(
        relations["br_coin_market_chart"], relations.as_of
    )
    valuation_dates = latest_valuation_dates(
        relations["portfolio_holdings"], price_points, 2
    )
    relations[PRICE_FACT] = relations["stg_coin_prices_daily"].where(
        col("price_date").isin(valuation_dates)
    )
    return relations
