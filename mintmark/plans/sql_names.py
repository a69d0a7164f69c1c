"""Publish warehouse relations to the catalog under stable SQL names such as ``gold.dim_coin``.

Each table is exposed as a catalog view over its current files, and each commit repoints that view to the new version.
The bronze and silver views reference these names, so their definitions never need to change. With a shared metastore,
SQL users and BI tools see every build automatically, without depending on this package.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from mintmark.execution import run_concurrently
from mintmark.models import bronze, silver
from mintmark.plans.relations import MODELS, Relations
from mintmark.storage.warehouse import LAYERS, Warehouse


class NotAQueryError(ValueError):
    """Raised when a SQL statement is malformed or is not a read-only query."""


def publish_names(warehouse: Warehouse) -> list[str]:
    """Register a built warehouse's relations as ``layer.relation``, and return the models' qualified names.

    Replaces the views of any warehouse previously published to this catalog.
    """
    spark = warehouse.spark
    relations = Relations.of_warehouse(warehouse)
    run_concurrently(
        spark, [partial(warehouse.claim_database, layer) for layer in LAYERS]
    )
    warehouse.point_build_day()
    tables = [
        (layer, name)
        for layer in LAYERS
        for name, kind in warehouse.contents(layer).items()
        if kind == "TABLE"
    ]
    run_concurrently(
        spark,
        [
            partial(warehouse.point_name, *table, warehouse.table(*table))
            for table in tables
        ],
    )
    for name, model in MODELS.items():
        if model.kind == "VIEW":
            query = f"SELECT {', '.join(relations[name].columns)} FROM ({_build_view_sql(spark, name)})"
            spark.sql(f"CREATE OR REPLACE VIEW {model.layer}.{name} AS {query}")
    return [
        f"{spec.layer}.{name}"
        for name, spec in MODELS.items()
        if spec.kind == "VIEW" or (spec.layer, name) in tables
    ]


def run_query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a single SQL query against the warehouse's catalog views. Other statements are rejected before execution."""
    publish_names(warehouse)
    try:
        # Wrap the statement in parentheses so that anything other than a query fails to parse.
        return warehouse.spark.sql(f"(\n{statement.strip().rstrip(';')}\n)")
    except ParseException as error:
        raise NotAQueryError(
            f"Only a single query can be run. {error.getMessage()}"
        ) from None


def _build_view_sql(spark: SparkSession, name: str) -> str:
    source = MODELS[name].reads[0]
    deduplicate = partial(_build_dedup_sql, spark)
    match name:
        case "br_completed_loads":
            return f"SELECT *, inserted_at AS load_completed_at FROM landed.{source} WHERE status = {bronze.LOAD_STATUS_COMPLETED}"
        case "stg_coin_prices_daily":
            closed_days_sql = f"(SELECT * FROM bronze.{source} WHERE price_date < (SELECT as_of FROM settings.last_build))"
            return deduplicate(
                silver.VALID_POINTS.sql(closed_days_sql),
                silver.DAILY_PRICE_KEY,
                silver.DAILY_PRICE_DEDUP_ORDER,
            )
        case "stg_coin_snapshots":
            source_sql = silver.VALID_SNAPSHOTS.sql(f"bronze.{source}")
            return deduplicate(
                source_sql, silver.SNAPSHOT_KEY, silver.SNAPSHOT_DEDUP_ORDER
            )
        case "stg_fx_rates":
            source_sql = silver.WITH_IDENTITY_RATES.sql(
                silver.TYPED_RATES.sql(f"bronze.{source}")
            )
            return deduplicate(source_sql, silver.RATE_KEY, silver.RATE_DEDUP_ORDER)
    return f"SELECT * FROM landed.{source} SEMI JOIN bronze.br_completed_loads ON _load_id = load_id"


def _build_dedup_sql(
    spark: SparkSession, source_sql: str, key: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build the SQL equivalent of ``deduplicate_by_key``."""
    sort_columns = [
        *order_by,
        *(
            name
            for name in spark.sql(source_sql).columns
            if name not in (*key, *order_by)
        ),
    ]
    dedup_sql = f"SELECT {', '.join(key)}, max(struct({', '.join(sort_columns)})) AS winner FROM {source_sql} GROUP BY ALL"
    return f"SELECT *, winner.* FROM ({dedup_sql})"
