"""Streaming jobs that keep cleaned and derived tables up to date.

No watermark is used, because arbitrarily late rows are accepted. Each job keeps its state in its target table, along
with the ordering columns used for deduplication. Keeping the highest-ranked version gives the same table regardless
of arrival order, batch boundaries or replays.

Bind a job's static inputs with ``functools.partial``. Only rows of the completed ``loads`` are accepted, and each row
is checked once. If loads commit after their rows arrive, buffer the rows with ``landing.release_committed`` first.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date, try_multiply

from mintmark.execution import materialize
from mintmark.functions.dates import hour_of_millis
from mintmark.functions.money import QUANTITY, UNIT_PRICE, cast_factor
from mintmark.models import bronze, facts, portfolio, silver
from mintmark.operators.versions import deduplicate_by_key
from mintmark.plans.incremental import WARMUP_DAYS, get_last_price_dates
from mintmark.storage.table import Table
from mintmark.storage.warehouse import Warehouse
from mintmark.storage.writes import merge, upsert_by_key, find_merge_candidates
from mintmark.streaming.runner import LAYER

_POINT_KEY = ("coin_id", "price_ts_ms")
_BAR_KEY = ("coin_id", "hour_start")


def upsert_rates(
    warehouse: Warehouse, batch: DataFrame, _batch_id: int, *, loads: DataFrame
) -> None:
    """Upsert the latest valid version of each rate into ``live.stg_fx_rates``."""
    versions = silver.get_rate_versions(bronze.trusted(batch, loads))
    upsert_by_key(
        warehouse.table(LAYER, "stg_fx_rates"),
        versions,
        silver.RATE_KEY,
        silver.RATE_DEDUP_ORDER,
    )


def upsert_snapshot_fact(
    warehouse: Warehouse, batch: DataFrame, _batch_id: int, *, loads: DataFrame
) -> None:
    """Upsert each snapshot's preferred version into ``live.fct_coin_snapshot``, including late and retried loads."""
    versions = facts.with_dimension_keys(
        silver.get_snapshot_versions(bronze.trusted(batch, loads)), "snapshot_date"
    )
    table = warehouse.table(LAYER, "fct_coin_snapshot")
    partitioning = warehouse.filing(col("snapshot_date"))
    upsert_by_key(
        table, versions, silver.SNAPSHOT_KEY, silver.SNAPSHOT_DEDUP_ORDER, partitioning
    )


def upsert_price_fact(
    warehouse: Warehouse,
    batch: DataFrame,
    _batch_id: int,
    *,
    loads: DataFrame,
    as_of: date
) -> None:
    """Keep the prices and returns of ``live.fct_coin_price_daily`` right for all points read so far.

    A coin's returns are worked out again from its earliest day in the batch on, starting from its last stored price
    before that day. Only rows that come out different are merged: new and restated days, and the rows after them.

    The batch is first reduced to one price per day. A coin then has at most two rows a day, so one shuffle by coin
    serves to find its start, to choose between the new and the stored prices, and to work out the returns.
    """
    table = warehouse.table(LAYER, "fct_coin_price_daily")
    points = silver.get_closed_day_points(bronze.trusted(batch, loads), as_of)
    partitioning, row_counts = warehouse.filing(col("price_date")).fitted(points)
    prices = deduplicate_by_key(
        points, silver.DAILY_PRICE_KEY, silver.DAILY_PRICE_DEDUP_ORDER
    )
    versions = prices.selectExpr("*", "false AS is_stored", "NULL AS stored_previous")
    if table.exists and row_counts:
        start_dates = points.groupBy("coin_id").agg(expr("min(price_date) AS start"))
        stored = find_merge_candidates(
            _read_affected_partitions(table, start_dates),
            points.select("coin_id"),
            sum(row_counts.values()),
        )
        versions = versions.unionByName(
            stored.selectExpr(
                *points.columns,
                "true AS is_stored",
                "prev_price_usd AS stored_previous"
            )
        )
    candidates = (
        versions.selectExpr(
            "*",
            "min(if(is_stored, NULL, price_date)) OVER (PARTITION BY coin_id) AS start",
        )
        .where("start IS NOT NULL")
        .selectExpr(
            *versions.columns, "if(price_date < start, NULL, price_date) AS slot"
        )
    )
    deduplicated = deduplicate_by_key(
        candidates, ("coin_id", "slot"), ("price_date", *silver.DAILY_PRICE_DEDUP_ORDER)
    )
    changed = facts.with_returns(deduplicated).where(
        "slot IS NOT NULL AND NOT (is_stored AND stored_previous <=> prev_price_usd)"
    )
    updates = facts.with_dimension_keys(
        changed.drop("slot", "is_stored", "stored_previous"), "price_date"
    )
    merge(table, updates, silver.DAILY_PRICE_KEY, partitioning)


def _read_affected_partitions(fact: Table, start_dates: DataFrame) -> DataFrame:
    """Read the fact partitions that contain each coin's rows from ``start`` onward and its last row before that."""
    cutoff_date = start_dates.agg(F.min("start")).first()[0] - timedelta(
        days=WARMUP_DAYS
    )
    partitions = [
        name for name in fact.partitions if name >= cutoff_date.isoformat()[: len(name)]
    ]
    recent = fact.read(partitions).where(col("price_date") >= cutoff_date)
    first_dates = recent.groupBy("coin_id").agg(expr("min(price_date) AS first_day"))
    coins_with_prior_price = first_dates.join(start_dates, "coin_id").where(
        "first_day < start"
    )
    older = fact.read().where(col("price_date") < cutoff_date)
    return fact.read(
        [
            *partitions,
            *map(
                str,
                get_last_price_dates(
                    older,
                    start_dates.join(coins_with_prior_price, "coin_id", "left_anti"),
                ),
            ),
        ]
    )


def update_hourly_bars(
    warehouse: Warehouse, batch: DataFrame, _batch_id: int, *, loads: DataFrame
) -> None:
    """Recompute the bars in ``live.hourly_price_bars`` that contain a price point from the batch.

    A restated point can invalidate a high or low, so bars cannot be updated incrementally. They are recomputed from
    ``live.price_points``, which holds the current price of every point.
    """
    versions = silver.price_points(bronze.trusted(batch, loads)).select(
        *_POINT_KEY,
        "ingested_at",
        "price_usd",
        hour_of_millis("price_ts_ms").alias("hour_start")
    )
    partitioning = warehouse.filing(to_date("hour_start"))
    points_table = warehouse.table(LAYER, "price_points")
    upsert_by_key(
        points_table, versions, _POINT_KEY, ("ingested_at", "price_usd"), partitioning
    )
    partitioning, row_counts = partitioning.fitted(versions)
    keys = versions.select(*_BAR_KEY)
    stored = find_merge_candidates(
        points_table.read(row_counts), keys, sum(row_counts.values())
    )
    # Union in the batch's keys as marker rows with a null timestamp and price. They only flag the affected bars.
    marked = stored.unionByName(keys, allowMissingColumns=True).repartition(*_BAR_KEY)
    bars = marked.groupBy(*_BAR_KEY).agg(
        expr("min_by(price_usd, price_ts_ms) AS open_usd"),
        expr("max(price_usd) AS high_usd"),
        expr("min(price_usd) AS low_usd"),
        expr("max_by(price_usd, price_ts_ms) AS close_usd"),
        expr("count(price_usd) AS points"),
        expr("bool_or(price_usd IS NULL) AS is_touched"),
    )
    merge(
        warehouse.table(LAYER, "hourly_price_bars"),
        bars.where("is_touched").drop("is_touched"),
        _BAR_KEY,
        partitioning,
    )


def aggregate_daily_purchases(holdings: DataFrame) -> DataFrame:
    """Aggregate lots by coin and purchase date, materialized once for all batches of ``update_position_values``.

    Value is linear in quantity, so quotes only need to join to these totals, avoiding skew from coins with many lots.
    """
    grouped_lots = portfolio.lots(holdings).groupBy("coin_id", "acquired_date")
    totals = grouped_lots.agg(
        expr("count(*) AS lots"),
        F.sum(cast_factor("quantity", QUANTITY)).alias("quantity"),
    )
    return materialize(totals, "purchases")


def update_position_values(
    warehouse: Warehouse,
    batch: DataFrame,
    _batch_id: int,
    *,
    loads: DataFrame,
    purchases: DataFrame
) -> None:
    """Upsert each held coin's value at its latest quote into ``live.position_values``.

    The batch's highest-ranked quote per coin is valued and then compared with the stored one. A quote that predates a
    coin's first purchase matches no holdings and can be dropped, as no older quote would match any either. A batch
    that changes no values writes nothing.
    """
    versions = silver.get_snapshot_versions(bronze.trusted(batch, loads))
    dedup_order = ("snapshot_ts", *silver.SNAPSHOT_DEDUP_ORDER)
    quotes = deduplicate_by_key(
        versions.select("coin_id", *dedup_order), ["coin_id"], dedup_order
    )
    positions = quotes.join(purchases, "coin_id").where(
        "acquired_date <= to_date(snapshot_ts)"
    )
    values = positions.groupBy(*quotes.columns).agg(
        expr("sum(lots) AS lots"),
        try_multiply(F.sum("quantity"), cast_factor("price_usd", UNIT_PRICE)).alias(
            "value_usd"
        ),
    )
    upsert_by_key(
        warehouse.table(LAYER, "position_values"), values, ["coin_id"], dedup_order
    )
