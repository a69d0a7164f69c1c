"""Batch job entry points that run on an input folder.

Each job runs in a scratch warehouse initialized from the folder's tables, so the input folder is never modified.
"""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from mintmark.execution import (
    cached,
    run_concurrently,
    collect_to_dataframe,
    materialize,
)
from mintmark.models import bronze, silver
from mintmark.operators.basics import max_value_subquery, union_all
from mintmark.operators.versions import count_changes
from mintmark.plans import landing
from mintmark.plans.build import (
    build,
    build_and_test,
    build_with_quality_gates,
    create_scratch_warehouse,
)
from mintmark.plans.catalog import list_relations
from mintmark.plans.compaction import HISTORY_TABLE, compact_history
from mintmark.plans.daily import replace_portfolio, run_daily
from mintmark.plans.relations import PRICE_FACT, RATE_FACT, SNAPSHOT_FACT, Relations
from mintmark.plans.sql_names import publish_names
from mintmark.plans.tracking import (
    build_fetch_plan,
    plan_next_fetch,
    replace_tracked_lists,
)
from mintmark.settings import DEFAULT_AS_OF
from mintmark.sources.files import read_input
from mintmark.sources.responses import validate_responses
from mintmark.sources.schemas import LANDED_TABLES
from mintmark.storage.warehouse import Warehouse
from mintmark.storage.writes import Disposition

# Run date for ingesting the pending responses, and timestamps of the builds leading up to the default as-of date.
DEFAULT_RUN_DAY = date(2024, 3, 4)
DEFAULT_BUILD_TIMES = (
    datetime(2024, 2, 10, 12, tzinfo=UTC),
    datetime(2024, 2, 20, 12, tzinfo=UTC),
    datetime(2024, 3, 1, 12, tzinfo=UTC),
)


def daily_run(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the daily job on a warehouse built from the folder, and return the updated portfolio summary."""
    warehouse = _build_and_test(spark, folder)
    return run_daily(warehouse, as_of, _read_responses(spark, folder, *landing.FEEDS))[
        "mart_portfolio_summary"
    ]


def first_run(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Bootstrap an empty warehouse from API responses and the portfolio file, and return the lot valuations."""
    warehouse = create_scratch_warehouse(spark)
    holdings_lines = read_input(spark, folder, "holdings_csv_lines")
    responses = _read_responses(spark, folder, *landing.FEEDS)
    return run_daily(warehouse, as_of, responses, holdings_lines, full_refresh=True)[
        "mart_portfolio_value_daily"
    ]


def change_tracked_lists(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Replace the tracked lists, run the daily job on them, and return fact row counts and fetch plans per entry."""
    warehouse = _build_and_test(spark, folder)
    replace_tracked_lists(warehouse, read_input(spark, folder, "tracked_lists"))
    before = plan_next_fetch(warehouse, as_of).selectExpr(
        "kind", "entry", "catch_up_days AS catch_up_days_before"
    )
    gold = run_daily(
        warehouse,
        as_of,
        _read_responses(spark, folder, *landing.FEEDS),
        only_tracked=True,
    )
    join_keys = ["kind", "entry"]
    coin_key_exprs = ("'coins' AS kind", "coin_id AS entry")
    facts = (
        gold[PRICE_FACT]
        .selectExpr(*coin_key_exprs)
        .union(gold[RATE_FACT].selectExpr("'currencies'", "quote_currency"))
    )
    return (
        before.join(plan_next_fetch(warehouse, as_of), join_keys)
        .join(facts.groupBy(*join_keys).count(), join_keys, "full")
        .join(
            gold["dim_coin"].selectExpr(*coin_key_exprs, "is_active"), join_keys, "left"
        )
        .selectExpr(
            *join_keys,
            "window_days IS NOT NULL AS is_tracked",
            "coalesce(count, 0) AS fact_rows",
            "is_active",
            "catch_up_days_before",
            "last_date",
            "window_days",
            "catch_up_days",
        )
    )


def change_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Load the edited portfolio into a built warehouse, and compare the old and new summaries by day and currency."""
    warehouse = _build_and_test(spark, folder)
    join_keys = ["price_date", "currency_code"]
    before = Relations.of_warehouse(warehouse)["mart_portfolio_summary"].alias("before")
    replace_portfolio(warehouse, read_input(spark, folder, "holdings_csv_lines"))
    after = Relations.of_warehouse(warehouse)["mart_portfolio_summary"].alias("after")
    measures = (
        "coalesce({0}.holdings_count, 0) AS holdings_{0}",
        "{0}.total_value_local AS value_{0}",
        "{0}.total_unrealized_pnl_local AS pnl_{0}",
    )
    columns = [
        measure.format(alias) for measure in measures for alias in ("before", "after")
    ]
    return before.join(after, join_keys, "full").selectExpr(*join_keys, *columns)


def publish_sql_names(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Publish catalog views once, and return their row counts and latest date keys before and after a daily run."""
    warehouse = _build_and_test(spark, folder)
    view_names = publish_names(warehouse)

    def query_view_stats(name: str) -> DataFrame:
        max_date_expr = (
            "max(date_key)" if "date_key" in spark.table(name).columns else "int(NULL)"
        )
        return spark.sql(
            f"SELECT '{name}' AS sql_name, count(*) AS rows, {max_date_expr} AS last_date_key FROM {name}"
        )

    def collect_view_stats(alias: str) -> DataFrame:
        return collect_to_dataframe(
            run_concurrently(
                spark, [partial(query_view_stats, name) for name in view_names]
            )
        ).alias(alias)

    before = collect_view_stats("before")
    run_daily(warehouse, as_of, _read_responses(spark, folder, *landing.FEEDS))
    columns = [
        f"{alias}.{metric} AS {metric}_{alias}"
        for metric in ("rows", "last_date_key")
        for alias in ("before", "after")
    ]
    return before.join(collect_view_stats("after"), "sql_name").selectExpr(
        "sql_name", *columns
    )


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the whole warehouse, and list its relations with their row counts."""
    return list_relations(_build_and_test(spark, folder))


def warehouse_build_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse with quality gates, and report which relations passed, failed or were skipped."""
    return build_with_quality_gates(
        create_scratch_warehouse(spark, folder), DEFAULT_AS_OF, full_refresh=True
    )


def fct_coin_price_daily_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily price fact table after a series of incremental builds."""
    return _build_incrementally(create_scratch_warehouse(spark, folder), PRICE_FACT)[
        PRICE_FACT
    ]


def fct_coin_snapshot_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot fact table after a series of incremental builds."""
    return _build_incrementally(create_scratch_warehouse(spark, folder), SNAPSHOT_FACT)[
        SNAPSHOT_FACT
    ]


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh of the incremental fact tables, and count the rows the incremental builds missed per day."""
    keys_by_fact = {
        PRICE_FACT: silver.DAILY_PRICE_KEY,
        SNAPSHOT_FACT: silver.SNAPSHOT_KEY,
    }
    warehouse = create_scratch_warehouse(spark, folder)
    before = _build_incrementally(warehouse, *keys_by_fact)
    after = build(warehouse, DEFAULT_AS_OF, keys_by_fact, full_refresh=True)
    return union_all(
        count_changes(before[name], after[name], key, "date_key").selectExpr(
            f"'{name}' AS relation", "*"
        )
        for name, key in keys_by_fact.items()
    )


def ingest_market_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Append the pending market responses and return the landed snapshots."""
    return _land_and_read(spark, folder, "market_responses")


def ingest_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pending history responses and return the landed price history."""
    return _land_and_read(spark, folder, "chart_responses")


def ingest_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pending FX responses and return the landed exchange rates."""
    return _land_and_read(spark, folder, "fx_responses")


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all three feeds in one run, and return each landed table's initial, final and final trusted row counts."""
    warehouse = create_scratch_warehouse(spark, folder)
    before = _count_rows_per_load(warehouse, *LANDED_TABLES).selectExpr(
        "table_name", "count AS before"
    )
    landing.land(warehouse, _read_responses(spark, folder, *landing.FEEDS))
    after = _count_rows_per_load(warehouse, *LANDED_TABLES).selectExpr(
        "table_name", "count AS after", "trusted"
    )
    all_tables = spark.range(1).select(
        explode(lit(list(LANDED_TABLES))).alias("table_name")
    )
    counts = all_tables.unionByName(before, allowMissingColumns=True).unionByName(
        after, allowMissingColumns=True
    )
    return counts.groupBy("table_name").agg(
        expr("coalesce(sum(before), 0) AS rows_before"),
        expr("coalesce(sum(after), 0) AS rows_after"),
        expr("coalesce(sum(trusted), 0) AS trusted_rows_after"),
    )


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery: interrupt snapshot ingestion before its latest run commits, then rerun it.

    Returns each load's final stored row count and its trusted row counts at the interruption and after the rerun.
    """
    interrupted = create_scratch_warehouse(spark, folder)
    with landing.written(
        interrupted, _read_responses(spark, folder, "market_responses")
    ) as attempt:
        earlier_runs = attempt.loads.where(
            col("run_ts") < max_value_subquery(attempt.loads, "run_ts")
        )
        landing.commit_loads(interrupted.table("landed", "load_ledger"), earlier_runs)
    counts_at_stop = _count_rows_per_load(interrupted, "coins_markets_raw").selectExpr(
        "load_id", "trusted AS trusted_at_stop"
    )
    counts_at_stop = materialize(counts_at_stop, "trusted-at-stop")

    restarted = Warehouse(spark, interrupted.location)
    landing.land(restarted, _read_responses(spark, folder, "market_responses"))
    final_counts = _count_rows_per_load(restarted, "coins_markets_raw")
    return final_counts.join(counts_at_stop, "load_id", "left").selectExpr(
        "load_id",
        "count AS stored_rows",
        "coalesce(trusted_at_stop, 0) AS trusted_at_stop",
        "trusted AS trusted_at_end",
    )


def write_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    """Write one price history batch with each write disposition, and return daily statistics for each result."""
    feed = landing.FEEDS["chart_responses"]
    inputs = Relations.of_folder(spark, folder)
    batch = feed.rows(
        validate_responses(
            inputs["chart_responses"], feed.body, inputs["br_completed_loads"]
        )
    )

    def write_and_read(disposition: Disposition) -> DataFrame:
        warehouse = create_scratch_warehouse(spark, folder)
        landing.write_feed_rows(warehouse, feed, batch, disposition)
        return warehouse.read_base(feed.table).selectExpr(
            f"'{disposition}' AS disposition", "*"
        )

    with cached(batch):
        tables = run_concurrently(
            spark, [partial(write_and_read, disposition) for disposition in Disposition]
        )
    by_day = union_all(tables).groupBy("disposition", "price_date")
    return by_day.agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT coin_id, price_ts_ms) AS distinct_keys"),
        expr("max(_ingested_at) AS last_ingested_at"),
    )


def load_holdings_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the holdings table with the valid lines of the new portfolio file, and return it."""
    warehouse = create_scratch_warehouse(spark, folder)
    landing.load_holdings(warehouse, read_input(spark, folder, "holdings_csv_lines"))
    return warehouse.read_base("portfolio_holdings")


def compact_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the landed price history to one trusted row per coin and timestamp, and return it."""
    warehouse = create_scratch_warehouse(spark, folder)
    compact_history(warehouse)
    return warehouse.read_base(HISTORY_TABLE)


def fetch_window_plan(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the next fetch window and the required catch-up window, in days, per tracked coin and currency."""
    warehouse = Warehouse(spark, folder)
    is_warehouse = warehouse.table("landed", "load_ledger").exists
    return (
        plan_next_fetch(warehouse, as_of)
        if is_warehouse
        else build_fetch_plan(Relations.of_folder(spark, folder, as_of))
    )


def _read_responses(
    spark: SparkSession, folder: str, *feeds: str
) -> dict[str, DataFrame]:
    return {feed: read_input(spark, folder, feed) for feed in feeds}


def _land_and_read(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, folder)
    landing.land(warehouse, _read_responses(spark, folder, feed))
    return warehouse.read_base(landing.FEEDS[feed].table)


def _build_and_test(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, folder)
    build_and_test(warehouse, DEFAULT_AS_OF, full_refresh=True)
    return warehouse


def _build_incrementally(warehouse: Warehouse, *facts: str) -> Relations:
    """Build the fact tables once per build time, using only the loads completed by that time."""
    for build_time in DEFAULT_BUILD_TIMES:
        relations = build(warehouse, build_time.date(), facts, loads_until=build_time)
    return relations


def _count_rows_per_load(warehouse: Warehouse, *tables: str) -> DataFrame:
    """Return the current total (``count``) and ``trusted`` row counts per landed table and load."""
    load_ids = union_all(
        warehouse.read_base(name)
        .withColumnRenamed("load_id", "_load_id")
        .selectExpr(f"'{name}' AS table_name", "_load_id")
        for name in tables
    )
    loads = bronze.completed_loads(warehouse.read_base("load_ledger"))
    load_counts = bronze.with_trusted_flag(
        load_ids.groupBy("table_name", "_load_id").count(), loads
    )
    return load_counts.selectExpr(
        "table_name",
        "_load_id AS load_id",
        "count",
        "if(is_trusted, count, 0) AS trusted",
    )
