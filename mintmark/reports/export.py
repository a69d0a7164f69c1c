"""Export job: write full reports and SQL query results to files, preserving row order."""

from functools import partial

from pyspark.sql import DataFrame

from mintmark.execution import run_concurrently
from mintmark.operators.basics import union_all
from mintmark.plans.relations import Relations
from mintmark.plans.sql_names import run_query
from mintmark.reports import market, portfolio
from mintmark.storage.warehouse import Warehouse

# Each exported report and its control total column, which consumers can sum to verify completeness.
EXPORTS = {
    "portfolio_executive_summary": (portfolio.executive_summary, "portfolio_value"),
    "holdings_allocation": (portfolio.allocation, "position_value_usd"),
    "portfolio_trajectory": (portfolio.trajectory, "portfolio_value_usd"),
    "performance_matrix": (market.performance_table, "price_usd"),
    "risk_adjusted_momentum": (market.momentum_tiers, "return_30d_pct"),
    "market_breadth": (market.breadth, "advancing_coins"),
    "fx_sensitivity": (portfolio.currency_exposure, "fx_rate_to_usd"),
    "liquidity_spread": (market.liquidity, "current_price_usd"),
    "portfolio_report": (portfolio.current_value, "value"),
    "performance_report": (market.coin_list, "price_usd"),
}


def export_results(
    warehouse: Warehouse,
    output_path: str,
    statement: str | None = None,
    control_column: str | None = None,
) -> DataFrame:
    """Write ``EXPORTS``, and the result of ``statement`` as ``sql``, to new Parquet folders under ``output_path``.

    The warehouse is not modified. Row order is preserved when an export's files are read in part-number order.
    Returns one row per ``report`` with the ``row_count`` and ``control_total`` computed from the written files.
    """
    spark = warehouse.spark
    gold = Relations.of_warehouse(warehouse)
    sql_export = (
        {"sql": (run_query(warehouse, statement), control_column)} if statement else {}
    )
    results = {
        name: (report(gold), total_column)
        for name, (report, total_column) in EXPORTS.items()
    } | sql_export

    def write_and_summarize(
        name: str, df: DataFrame, total_column: str | None
    ) -> DataFrame:
        folder = f"{output_path.rstrip('/')}/{name}"
        df.write.parquet(folder)
        total_sql = f"try_sum(`{total_column}`)" if total_column else "NULL"
        return spark.read.parquet(folder).selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"try_cast({total_sql} AS decimal(38,6)) AS control_total",
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(write_and_summarize, name, *result)
                for name, result in results.items()
            ],
        )
    )
