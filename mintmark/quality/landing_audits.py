"""Audits of raw API responses and landed data, before any model transformations."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, unix_micros

from mintmark.execution import create_literal_dataframe
from mintmark.functions.json_bodies import extract_nested_integers
from mintmark.functions.money import parse_decimal
from mintmark.models import bronze, silver
from mintmark.operators.basics import union_all
from mintmark.sources.schemas import MARKET_DECIMALS

# A daily feed is stale after one day plus a two-hour grace period without new ingestion.
STALE_AFTER_HOURS = 26
MONITORED_RELATIONS = ("coins_markets_raw", "br_coins_markets")

# API error code for a history window that is too long, and the HTTP status for rate limiting.
WINDOW_TOO_LONG = 10012
RATE_LIMITED = 429

# Each landed table's natural key, and the value column that should match across duplicates of a key.
NATURAL_KEYS = {
    "coin_market_chart_raw": (("coin_id", "price_ts_ms"), "price_usd"),
    "coins_markets_raw": (("id", "_ingested_at"), "current_price"),
    "fx_rates_raw": (("rate_date", "base", "quote"), "rate"),
}


def freshness(relations: Mapping[str, DataFrame], checked_at: datetime) -> DataFrame:
    """Return the time since each relation's latest ingestion, with status ``warn`` if it is stale or empty."""
    latest_ingestion = union_all(
        df.selectExpr(f"'{name}' AS relation", "max(_ingested_at) AS max_loaded_at")
        for name, df in relations.items()
    )
    age_hours = (
        unix_micros(lit(checked_at)) - unix_micros("max_loaded_at")
    ) / 3_600_000_000
    with_age = latest_ingestion.withColumn("age_hours", age_hours)
    return with_age.selectExpr(
        "*", f"if(age_hours <= {STALE_AFTER_HOURS}, 'pass', 'warn') AS status"
    )


def find_failed_requests(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Return failed requests with the error codes found at any depth in the body and the recommended ``action``."""
    failed = union_all(
        df.where("http_status != 200").selectExpr(
            f"'{name}' AS source_table", "response_id", "load_id", "http_status", "body"
        )
        for name, df in responses.items()
    )
    return failed.withColumn(
        "error_codes", extract_nested_integers("body", "error_code")
    ).selectExpr(
        "* EXCEPT (body)",
        f"""CASE WHEN array_contains(error_codes, {WINDOW_TOO_LONG}) THEN 'narrow_window'
                 WHEN http_status = {RATE_LIMITED} THEN 'retry'
                 ELSE 'fail' END AS action""",
    )


def profile_numeric_fields(snapshots: DataFrame) -> DataFrame:
    """Count the missing, unparseable, whole and fractional values in each decimal field of the snapshots."""
    field_values = snapshots.unpivot([], list(MARKET_DECIMALS), "field_name", "text")
    classified = field_values.withColumn("number", parse_decimal("text")).selectExpr(
        "field_name",
        """CASE WHEN text IS NULL THEN 'missing' WHEN number IS NULL THEN 'rejected'
                WHEN number = floor(number) THEN 'whole' ELSE 'fractional' END AS form""",
    )
    all_fields = create_literal_dataframe(
        snapshots.sparkSession,
        [(name, "") for name in MARKET_DECIMALS],
        "field_name string, form string",
    )
    count_exprs = (
        expr(f"count_if(form = '{category}') AS {category}_values")
        for category in ("missing", "rejected", "whole", "fractional")
    )
    return classified.unionByName(all_fields).groupBy("field_name").agg(*count_exprs)


def reconcile_loads(
    ledger: DataFrame, snapshots: DataFrame, history: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return every load in the ledger or a landed table, with its ``state`` and its row count in each table."""
    landed_tables = {
        "snapshot_rows": snapshots,
        "price_rows": history,
        "rate_rows": rates,
    }
    load_metadata = union_all(
        df.selectExpr(
            "_load_id AS load_id", "_ingested_at", f"'{count_column}' AS counter"
        )
        for count_column, df in landed_tables.items()
    )
    load_stats = load_metadata.groupBy("load_id").agg(
        *(
            expr(f"count_if(counter = '{count_column}') AS {count_column}")
            for count_column in landed_tables
        ),
        expr("max(_ingested_at) AS last_ingested_at"),
    )
    return load_stats.join(ledger, "load_id", "full").selectExpr(
        "load_id",
        f"""CASE WHEN status IS NULL THEN 'unlisted'
                 WHEN status = {bronze.LOAD_STATUS_COMPLETED} THEN 'completed'
                 ELSE 'failed' END AS state""",
        *(
            f"coalesce({count_column}, 0) AS {count_column}"
            for count_column in landed_tables
        ),
        "last_ingested_at",
        "inserted_at AS ended_at",
    )


def count_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Return a one-row summary of a landed table's duplicate natural keys and how many have conflicting values."""
    key_columns, value_column = NATURAL_KEYS[table_name]
    key_stats = df.groupBy(*key_columns).agg(
        expr("count(*) AS copies"),
        expr(
            f"min({value_column}) != max({value_column}) OR count({value_column}) BETWEEN 1 AND count(*) - 1 AS conflicts"
        ),
    )
    return key_stats.selectExpr(
        f"'{table_name}' AS table_name",
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS distinct_keys",
        "count_if(copies > 1) AS repeated_keys",
        "count_if(conflicts) AS conflicting_keys",
        "coalesce(max(copies), 0) AS max_rows_per_key",
    )


def find_restated_points(history: DataFrame) -> DataFrame:
    """Return price points whose price changed between ingestion runs, with their first and last versions."""
    versions = (
        silver.price_points(history)
        .groupBy("coin_id", "price_ts_ms", "ingested_at")
        .agg(expr("max(price_usd) AS price_usd"))
    )
    points = versions.groupBy("coin_id", "price_ts_ms").agg(
        expr("count(*) AS versions"),
        expr("min_by(price_usd, ingested_at) AS first_price_usd"),
        expr("max_by(price_usd, ingested_at) AS last_price_usd"),
        expr("min(ingested_at) AS first_ingested_at"),
        expr("max(ingested_at) AS last_ingested_at"),
        expr("min(price_usd) != max(price_usd) AS is_restated"),
    )
    return points.where("is_restated").drop("is_restated")
