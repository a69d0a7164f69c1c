"""Entry points for running data tests and audits on an input folder or a built warehouse.

Only ``numeric_coercion_audit`` requires an input folder, because a warehouse does not retain the responses it landed.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mintmark.execution import collect_to_dataframe, create_literal_dataframe
from mintmark.operators.basics import union_all
from mintmark.plans.build import (
    build,
    resolve_output_warehouse,
    create_scratch_warehouse,
)
from mintmark.plans.landing import FEEDS
from mintmark.plans.relations import MODELS, Relations
from mintmark.quality import checks, landing_audits, model_audits, suite
from mintmark.settings import DEFAULT_AS_OF
from mintmark.sources.files import read_input
from mintmark.sources.responses import (
    MARKET_BODY,
    validate_responses,
    extract_snapshot_objects,
)
from mintmark.sources.schemas import COLUMNS, to_ddl
from mintmark.storage.warehouse import Warehouse

DEFAULT_CHECKED_AT = datetime(2024, 3, 2, 6, tzinfo=UTC)


def _get_or_build_star_schema(spark: SparkSession, folder: str) -> Warehouse:
    """Return the built warehouse in ``folder``, or build dimensions and facts from it in a scratch warehouse.

    Marts are not materialized in the scratch warehouse, so only their tested columns are computed.
    """
    warehouse = Warehouse(spark, folder)
    if not warehouse.last_built_as_of():
        warehouse = create_scratch_warehouse(spark, folder)
        star_schema_models = [
            name for name in MODELS if name.startswith(("dim_", "fct_"))
        ]
        build(warehouse, DEFAULT_AS_OF, star_schema_models, full_refresh=True)
    return warehouse


def _compute_test_metrics(
    relations: Relations, tests: Sequence[checks.DataTest], *columns: str
) -> DataFrame:
    return collect_to_dataframe(checks.build_metric_queries(relations, tests)).select(
        "relation", "column_name", *columns
    )


def data_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all declared data tests on the warehouse's relations and return the stored results."""
    return suite.run_data_tests(_get_or_build_star_schema(spark, folder)).results


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in every required column."""
    return _compute_test_metrics(
        Relations.of_warehouse(_get_or_build_star_schema(spark, folder)),
        suite.NOT_NULL_TESTS,
        "row_count",
        "failures",
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows for every declared foreign key."""
    relations = Relations.of_warehouse(_get_or_build_star_schema(spark, folder))
    metric_columns = ("rows_checked", "failures", "missing_values")
    return _compute_test_metrics(
        relations, suite.RELATIONSHIP_TESTS, "parent_relation", *metric_columns
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate values in every column declared unique. No fact tables are needed, so none are built."""
    return _compute_test_metrics(
        Relations.at(spark, folder),
        suite.UNIQUE_TESTS,
        "distinct_values",
        "failures",
        "failing_rows",
    )


def check_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys at the declared grain of every silver and gold model."""
    relations = Relations.of_warehouse(_get_or_build_star_schema(spark, folder))
    return collect_to_dataframe(
        [
            model_audits.count_grain_violations(name, relations[name])
            for name in model_audits.GRAINS
        ]
    )


def warehouse_date_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report date coverage and lag for purchases, prices, snapshots and FX rates."""
    relations = Relations.at(spark, folder)
    return model_audits.compute_date_coverage(
        {name: relations[name] for name in model_audits.DATE_COLUMNS}, relations.as_of
    )


def check_landed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate natural keys in each landed table, and how many have conflicting values."""
    relations = Relations.at(spark, folder)
    return union_all(
        landing_audits.count_duplicate_keys(name, relations[name])
        for name in landing_audits.NATURAL_KEYS
    )


def source_freshness(
    spark: SparkSession, folder: str, checked_at: datetime = DEFAULT_CHECKED_AT
) -> DataFrame:
    """Report the age of the latest landed and latest trusted market snapshots, so a failed run cannot hide stale data."""
    relations = Relations.at(spark, folder)
    return landing_audits.freshness(
        {name: relations[name] for name in landing_audits.MONITORED_RELATIONS},
        checked_at,
    )


def numeric_coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw formats of each numeric field in valid market responses."""
    relations = Relations.at(spark, folder)
    validated_responses = validate_responses(
        relations["market_responses"], MARKET_BODY, relations["br_completed_loads"]
    )
    return landing_audits.profile_numeric_fields(
        extract_snapshot_objects(validated_responses)
    )


def response_error_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List failed requests across all feeds, with their error codes and recommended actions."""
    warehouse = Warehouse(spark, folder)

    def read_responses(feed: str) -> DataFrame:
        if not warehouse.table("landed", "load_ledger").exists:
            return read_input(spark, folder, feed)
        quarantine = warehouse.table("quarantine", feed)
        return (
            quarantine.read()
            if quarantine.exists
            else create_literal_dataframe(spark, [], to_ddl(COLUMNS[feed]))
        )

    return landing_audits.find_failed_requests(
        {feed: read_responses(feed) for feed in FEEDS}
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the load ledger with the landed tables to find orphaned rows, empty loads and late commits."""
    relations = Relations.at(spark, folder)
    tables = (
        "load_ledger",
        "coins_markets_raw",
        "coin_market_chart_raw",
        "fx_rates_raw",
    )
    return landing_audits.reconcile_loads(*(relations[name] for name in tables))


def price_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find price points that a later run restated with a different value."""
    return landing_audits.find_restated_points(
        Relations.at(spark, folder)["br_coin_market_chart"]
    )


def rejected_price_rows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid price rows (see ``resolve_output_warehouse``) and reconcile landed row counts per coin."""
    relations = Relations.at(spark, folder)
    classified_prices = model_audits.classify_price_rows(
        relations["coin_market_chart_raw"],
        relations["br_completed_loads"],
        relations.as_of,
    )
    quarantine = resolve_output_warehouse(spark, folder, target).table(
        "quarantine", "invalid_price_rows"
    )
    quarantine.replace(model_audits.invalid_price_rows(classified_prices))
    return model_audits.reconcile_price_rows(classified_prices)


def price_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each coin's price history, where row offsets no longer match day offsets."""
    return model_audits.find_history_gaps(
        Relations.at(spark, folder)["stg_coin_prices_daily"]
    )


def unvalued_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """List lots missing from the valuation or the coin dimension, with the reason for each."""
    relations = Relations.at(spark, folder)
    return model_audits.find_unvalued_lots(
        relations["portfolio_holdings"],
        relations["stg_coin_prices_daily"],
        relations["dim_coin"],
    )


def fx_rate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report FX rate coverage of the price dates for each currency."""
    relations = Relations.at(spark, folder)
    inputs = (
        "stg_fx_rates",
        "stg_fx_rates_filled",
        "stg_coin_prices_daily",
        "portfolio_holdings",
    )
    return model_audits.compute_rate_coverage(*(relations[name] for name in inputs))


def snapshot_price_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the snapshot feed and the daily price history, by coin and date."""
    relations = Relations.at(spark, folder)
    return model_audits.find_feed_mismatches(
        relations["stg_coin_snapshots"], relations["stg_coin_prices_daily"]
    )
