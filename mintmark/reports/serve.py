"""Serve reports by name from a built warehouse."""

from pyspark.sql import DataFrame

from mintmark.plans.relations import Relations
from mintmark.reports import market, portfolio
from mintmark.storage.warehouse import Warehouse

REPORTS = {
    "portfolio": portfolio.current_value,
    "summary": portfolio.executive_summary,
    "allocation": portfolio.allocation,
    "trajectory": portfolio.trajectory,
    "currencies": portfolio.currency_exposure,
    "performance": market.coin_list,
    "matrix": market.performance_table,
    "momentum": market.momentum_tiers,
    "returns": market.return_ranking,
    "top": market.best_returns,
    "breadth": market.breadth,
    "liquidity": market.liquidity,
}


def serve_report(warehouse: Warehouse, report_name: str) -> DataFrame:
    """Run one of ``REPORTS`` on the warehouse's stored tables. Takes no lock, so it works during a pipeline run."""
    return REPORTS[report_name](Relations.of_warehouse(warehouse))
