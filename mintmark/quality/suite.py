"""Data test definitions for the warehouse, and the job that runs them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from mintmark.execution import collect_all, create_literal_dataframe
from mintmark.plans.relations import Relations
from mintmark.quality import checks
from mintmark.settings import REPORTING_CURRENCIES
from mintmark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {
    "br_completed_loads": ("load_id",),
    "br_coins_markets": ("id", "_load_id"),
    "br_coin_market_chart": ("coin_id", "_load_id"),
    "br_fx_rates": ("quote", "_load_id"),
    "stg_coin_prices_daily": ("coin_id", "price_date", "price_usd"),
    "stg_coin_snapshots": ("coin_id", "snapshot_ts", "price_usd"),
    "stg_fx_rates": ("rate_date", "quote_currency", "rate_to_usd"),
    "stg_fx_rates_filled": ("rate_date", "quote_currency", "rate_to_usd", "is_filled"),
    "portfolio_holdings": ("holding_id", "coin_id", "quantity", "cost_basis_usd"),
    "dim_coin": ("coin_key", "coin_id", "symbol"),
    "dim_currency": ("currency_key", "currency_code", "is_base"),
    "dim_date": ("date_key", "full_date", "is_weekend"),
    "fct_coin_price_daily": ("coin_key", "date_key", "price_usd"),
    "fct_coin_snapshot": ("coin_key", "date_key", "price_usd"),
    "fct_fx_rate_daily": ("currency_key", "date_key", "rate_to_usd", "is_filled"),
    "mart_portfolio_value_daily": (
        "coin_key",
        "currency_key",
        "position_value_usd",
        "position_value_local",
    ),
    "mart_portfolio_summary": ("currency_key", "total_value_local", "holdings_count"),
    "mart_coin_performance": ("coin_key", "currency_key", "latest_price_usd"),
    "mart_market_overview": ("currency_key", "tracked_coins"),
}

UNIQUE_COLUMNS = {
    "br_completed_loads": ("load_id",),
    "portfolio_holdings": ("holding_id",),
    "dim_coin": ("coin_key", "coin_id"),
    "dim_currency": ("currency_key", "currency_code"),
    "dim_date": ("date_key", "full_date"),
}

# Maps each foreign key (column, parent relation, parent column) to its child relations.
FOREIGN_KEYS = {
    ("_load_id", "br_completed_loads", "load_id"): (
        "br_coins_markets",
        "br_coin_market_chart",
        "br_fx_rates",
    ),
    ("coin_key", "dim_coin", "coin_key"): (
        "fct_coin_price_daily",
        "fct_coin_snapshot",
        "mart_portfolio_value_daily",
        "mart_coin_performance",
    ),
    ("date_key", "dim_date", "date_key"): (
        "fct_coin_price_daily",
        "fct_coin_snapshot",
        "fct_fx_rate_daily",
    ),
    ("currency_key", "dim_currency", "currency_key"): (
        "fct_fx_rate_daily",
        "mart_portfolio_value_daily",
        "mart_portfolio_summary",
        "mart_coin_performance",
        "mart_market_overview",
    ),
}

NOT_NULL_TESTS = tuple(
    checks.not_null(name, column)
    for name, columns in REQUIRED_COLUMNS.items()
    for column in columns
)
UNIQUE_TESTS = tuple(
    checks.unique(name, column)
    for name, columns in UNIQUE_COLUMNS.items()
    for column in columns
)
RELATIONSHIP_TESTS = tuple(
    checks.relationships(name, *key)
    for key, names in FOREIGN_KEYS.items()
    for name in names
)
DATA_TESTS = (
    *NOT_NULL_TESTS,
    *UNIQUE_TESTS,
    *RELATIONSHIP_TESTS,
    checks.accepted_values("dim_currency", "currency_code", REPORTING_CURRENCIES),
    checks.no_future_dates("fct_coin_price_daily", "price_date"),
)


@dataclass(frozen=True)
class Outcome:
    """The stored ``results`` of a test run, with total and failed test counts."""

    results: DataFrame
    tests: int
    failed_tests: int

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return self.failed_tests == 0


def run_data_tests(
    warehouse: Warehouse, tests: Sequence[checks.DataTest] = DATA_TESTS
) -> Outcome:
    """Run all tests on a built warehouse without stopping at failed tests, and store the results."""
    return record_results(
        warehouse, evaluate_tests(Relations.of_warehouse(warehouse), tests)
    )


def evaluate_tests(relations: Relations, tests: Sequence[checks.DataTest]) -> list[Row]:
    """Run the tests and collect one row per test with its kind, relation, column and failure count."""
    return collect_all(
        [
            query.select(*checks.TEST_KEY_COLUMNS, "failures")
            for query in checks.build_metric_queries(relations, tests)
        ]
    )


def record_results(warehouse: Warehouse, results: Sequence[Row]) -> Outcome:
    """Overwrite ``audit.data_tests`` with the results and record the overall outcome in the table's ``notes``."""
    failed_count = sum(row.failures > 0 for row in results)
    results_df = create_literal_dataframe(
        warehouse.spark,
        results,
        "test_kind string, relation string, column_name string, failures bigint",
    )
    table = warehouse.table("audit", "data_tests")
    table.replace(
        results_df.selectExpr("*", "if(failures = 0, 'pass', 'fail') AS status").hint(
            "rebalance"
        ),
        notes={
            "outcome": "fail" if failed_count else "pass",
            "tests": len(results),
            "failed_tests": failed_count,
        },
    )
    log.info("%d of %d data tests failed", failed_count, len(results))
    return Outcome(table.read(), len(results), failed_count)
