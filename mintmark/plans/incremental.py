"""Incrementally update the two coin fact tables without rewriting, and mostly without scanning, their history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, when

from mintmark.models import facts, silver
from mintmark.operators.versions import deduplicate_by_key
from mintmark.plans.relations import MODELS, PRICE_FACT, SNAPSHOT_FACT, Relations
from mintmark.storage.table import Table
from mintmark.storage.writes import merge

LOOKBACK_DAYS = 7
# Nearly every coin has a previous price within this many days. Older dates are searched only for the remaining coins.
WARMUP_DAYS = 7


def update_price_fact(
    table: Table, relations: Relations, full_refresh: bool = False
) -> None:
    """Upsert rows starting ``LOOKBACK_DAYS`` before the latest stored date, or do a full load if the table is empty.

    Earlier dates are left unchanged, so older corrections and backfills require a full refresh.
    """
    partitioning = MODELS[PRICE_FACT].filing
    watermark = None if full_refresh else _get_high_watermark(table, "price_date")
    if watermark is None:
        table.replace(partitioning.label(relations.compute(PRICE_FACT)))
        return
    points = silver.get_closed_day_points(
        relations["br_coin_market_chart"], relations.as_of
    )
    merge(
        table,
        compute_price_fact_since(points, watermark - timedelta(days=LOOKBACK_DAYS)),
        silver.DAILY_PRICE_KEY,
        partitioning,
    )


def compute_price_fact_since(points: DataFrame, start: date) -> DataFrame:
    """Compute the price fact rows from ``start`` onward, exactly as a full build would.

    A coin's first row in the window needs its previous price, however old; without it that day's return would be
    permanently missing. Only dates that can contain such a price are read in full, and each coin's points on those
    dates are deduplicated as one group.
    """
    day = col("price_date")
    warmup_start = start - timedelta(days=WARMUP_DAYS)
    first_dates = (
        points.where(day >= warmup_start)
        .groupBy("coin_id")
        .agg(F.min(day).alias("price_date"))
    )
    older_dates = get_last_price_dates(
        points.where(day < warmup_start), first_dates.where(day >= start)
    )
    candidates = points.where((day >= warmup_start) | day.isin(older_dates)).withColumn(
        "window_day", when(day >= start, day)
    )
    prices = deduplicate_by_key(
        candidates,
        ("coin_id", "window_day"),
        ("price_date", *silver.DAILY_PRICE_DEDUP_ORDER),
    )
    return facts.price_fact(prices).where(day >= start)


def get_last_price_dates(prices: DataFrame, coins: DataFrame) -> list[date]:
    """Return the distinct latest price dates of ``coins``. ``prices`` is not scanned if ``coins`` is empty."""
    if coins.isEmpty():
        return []
    last_dates = (
        prices.groupBy("coin_id")
        .agg(expr("max(price_date) AS day"))
        .join(coins, "coin_id", "left_semi")
    )
    return last_dates.agg(collect_set("day")).first()[0]


def compute_recent_price_fact(relations: Relations, num_days: int) -> DataFrame:
    """Compute the price fact for the market's last ``num_days`` dates with prices, for queries that need only those."""
    points = silver.get_closed_day_points(
        relations["br_coin_market_chart"], relations.as_of
    )
    recent_dates = silver.priced_days(points).orderBy(desc("price_date")).take(num_days)
    return compute_price_fact_since(
        points, recent_dates[-1].price_date if recent_dates else relations.as_of
    )


def update_snapshot_fact(
    table: Table, relations: Relations, full_refresh: bool = False
) -> None:
    """Append snapshots newer than the table's high watermark, or than the Unix epoch if the table is empty.

    The watermark comes from the stored rows, so reruns are idempotent. A late-arriving load that completes after a
    newer snapshot was stored is missed until the next full refresh.
    """
    snapshots = MODELS[SNAPSHOT_FACT].filing.label(relations.compute(SNAPSHOT_FACT))
    if full_refresh:
        table.replace(snapshots)
        return
    watermark = _get_high_watermark(table, "unix_micros(snapshot_ts)") or 0
    table.append(snapshots.where(f"snapshot_ts > timestamp_micros({watermark})"))


def _get_high_watermark(table: Table, time_expr: str) -> date | int | None:
    """Return the maximum of ``time_expr`` in a table partitioned by that time, reading only the last partition."""
    last_partition = table.partitions[-1:]
    return (
        table.read(last_partition).selectExpr(f"max({time_expr})").first()[0]
        if last_partition
        else None
    )


INCREMENTAL_UPDATERS = {
    PRICE_FACT: update_price_fact,
    SNAPSHOT_FACT: update_snapshot_fact,
}
