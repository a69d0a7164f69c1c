"""Run the streaming jobs as backfills from an input folder.

Each query replays a stored table into a scratch warehouse and returns the job's target table. The job stops after
every batch and resumes from its checkpoint for the next, just as a scheduled job would.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mintmark.models.facts import PRICE_FACT_COLUMNS, SNAPSHOT_FACT_COLUMNS
from mintmark.plans.build import create_scratch_warehouse
from mintmark.plans.relations import Relations
from mintmark.settings import DEFAULT_AS_OF
from mintmark.sources.files import read_input
from mintmark.sources.schemas import COLUMNS
from mintmark.streaming import jobs, landing
from mintmark.streaming.replay import replay
from mintmark.streaming.runner import LAYER, Job, start


def stream_price_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the price history from a stream of responses, with one row per coin and timestamp."""
    landed = _backfill(
        spark, folder, "chart_responses", landing.land_history, "coin_market_chart_raw"
    )
    return landed.select(*COLUMNS["coin_market_chart_raw"])


def stream_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each exchange rate from a stream of restatements."""
    job = partial(jobs.upsert_rates, loads=_read_completed_loads(spark, folder))
    return _backfill(spark, folder, "fx_rates_raw", job, "stg_fx_rates")


def stream_snapshot_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshot fact table from a stream of raw snapshots."""
    job = partial(jobs.upsert_snapshot_fact, loads=_read_completed_loads(spark, folder))
    return _backfill(
        spark, folder, "coins_markets_raw", job, "fct_coin_snapshot"
    ).select(*SNAPSHOT_FACT_COLUMNS)


def stream_daily_price_fact(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the daily price fact table from a stream of price points, restatements and backfills."""
    job = partial(
        jobs.upsert_price_fact, loads=_read_completed_loads(spark, folder), as_of=as_of
    )
    return _backfill(
        spark, folder, "coin_market_chart_raw", job, "fct_coin_price_daily"
    ).select(*PRICE_FACT_COLUMNS)


def stream_hourly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly OHLC bars per coin from a stream of price points."""
    job = partial(jobs.update_hourly_bars, loads=_read_completed_loads(spark, folder))
    return _backfill(spark, folder, "coin_market_chart_raw", job, "hourly_price_bars")


def stream_position_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current USD value of each held coin from a stream of snapshots."""
    purchases = jobs.aggregate_daily_purchases(
        read_input(spark, folder, "portfolio_holdings")
    )
    job = partial(
        jobs.update_position_values,
        loads=_read_completed_loads(spark, folder),
        purchases=purchases,
    )
    values = _backfill(spark, folder, "coins_markets_raw", job, "position_values")
    return values.select("coin_id", "snapshot_ts", "price_usd", "lots", "value_usd")


def stream_load_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise, per load, the streamed price rows released after its commit arrived on the ledger stream."""
    warehouse = create_scratch_warehouse(spark)
    for history, ledger in replay(
        spark, folder, ["coin_market_chart_raw", "load_ledger"]
    ):
        combined_stream = landing.union_rows_and_commits(history, ledger)
        start(
            warehouse,
            "committed_price_rows",
            combined_stream,
            landing.release_committed,
        ).awaitTermination()
    return landing.summarise_released_loads(warehouse)


def _read_completed_loads(spark: SparkSession, folder: str) -> DataFrame:
    return Relations.of_folder(spark, folder)["br_completed_loads"]


def _backfill(
    spark: SparkSession, folder: str, source: str, job: Job, target: str
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    for (stream,) in replay(spark, folder, [source]):
        start(warehouse, target, stream, job).awaitTermination()
    return warehouse.table(LAYER, target).read()
