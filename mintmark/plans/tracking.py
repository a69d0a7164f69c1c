"""Manage a warehouse's tracked coins and currencies, and plan the next fetch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mintmark.execution import create_literal_dataframe
from mintmark.models.silver import get_closed_day_points
from mintmark.plans.relations import Relations
from mintmark.sources.schemas import COLUMNS, to_ddl
from mintmark.sources.tracking import plan_fetch_windows
from mintmark.storage.warehouse import BASE_TABLES, Warehouse

TRACKED_LISTS_TABLE = "tracked_lists"


def create_tracked_lists(
    spark: SparkSession, coins: Sequence[str], currencies: Sequence[str]
) -> DataFrame:
    """Create a tracked lists DataFrame from the given coins and currencies."""
    rows = [(1, "coins", ",".join(coins)), (2, "currencies", ",".join(currencies))]
    return create_literal_dataframe(spark, rows, to_ddl(COLUMNS[TRACKED_LISTS_TABLE]))


def replace_tracked_lists(warehouse: Warehouse, tracked_lists: DataFrame) -> None:
    """Overwrite the warehouse's tracked lists. Landed rows for removed entries are retained."""
    with warehouse.exclusive():
        warehouse.create_base_tables()
        warehouse.table(BASE_TABLES[TRACKED_LISTS_TABLE], TRACKED_LISTS_TABLE).replace(
            tracked_lists.select(*COLUMNS[TRACKED_LISTS_TABLE])
        )


def plan_next_fetch(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return a stored warehouse's fetch plan for a run on ``as_of``. No prior build is required."""
    return build_fetch_plan(Relations.of_warehouse(warehouse, as_of))


def build_fetch_plan(relations: Relations) -> DataFrame:
    """Return the fetch windows for all tracked coins and currencies; see ``plan_fetch_windows``."""
    tracked_lists = relations[TRACKED_LISTS_TABLE]
    as_of = relations.as_of
    points = get_closed_day_points(relations["br_coin_market_chart"], as_of)
    price_dates = points.selectExpr("coin_id AS entry", "price_date AS day")
    rate_dates = relations["stg_fx_rates"].selectExpr(
        "quote_currency AS entry", "rate_date AS day"
    )
    coin_windows = plan_fetch_windows(
        tracked_lists, "coins", relations["coin_market_chart_raw"], price_dates, as_of
    )
    return coin_windows.unionByName(
        plan_fetch_windows(
            tracked_lists, "currencies", relations["fx_rates_raw"], rate_dates, as_of
        )
    )
