"""Streaming ingestion jobs that land responses as they arrive and release rows once their loads commit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mintmark.execution import cached, run_concurrently
from mintmark.functions.dates import day_of_millis
from mintmark.models import bronze
from mintmark.plans.landing import commit_loads, set_aside, get_usable_loads
from mintmark.sources import responses
from mintmark.sources.schemas import COLUMNS
from mintmark.storage.table import PARTITION
from mintmark.storage.warehouse import Warehouse
from mintmark.storage.writes import upsert_by_key
from mintmark.streaming.runner import LAYER

_HISTORY_COLUMNS = tuple(COLUMNS["coin_market_chart_raw"])
WAITING, RELEASED = "waiting", "released"


def land_history(warehouse: Warehouse, batch: DataFrame, _batch_id: int) -> None:
    """Upsert a batch of history responses into ``live.coin_market_chart_raw``, then commit it to ``live.load_ledger``.

    A stored row is only replaced by one from a newer response, regardless of arrival order. A load's responses may
    span many batches, so a response is not skipped just because its load is already in the ledger.
    """
    history = warehouse.table(LAYER, "coin_market_chart_raw")
    partitioning = warehouse.filing(day_of_millis("price_ts_ms"))
    validated = responses.validate_responses(batch, responses.CHART_BODY)
    with cached(validated):
        prices = responses.price_rows(validated)
        writes = [
            lambda: upsert_by_key(
                history,
                prices,
                responses.PRICE_KEY,
                responses.RESPONSE_DEDUP_ORDER,
                partitioning,
            ),
            lambda: set_aside(
                warehouse.table("quarantine", "streamed_chart_responses"), validated
            ),
        ]
        run_concurrently(warehouse.spark, writes)
        commit_loads(
            warehouse.table(LAYER, "load_ledger"),
            get_usable_loads({"chart_responses": validated}),
        )


def union_rows_and_commits(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union the streams of price rows and completed loads so that one checkpoint covers both."""
    return history.unionByName(bronze.completed_loads(ledger), allowMissingColumns=True)


def release_committed(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Buffer price rows from ``union_rows_and_commits`` until their load commits, then release them exactly once.

    A stream-stream join would keep every row in state indefinitely and send all rows of a load to one task. Here only
    pending rows are reprocessed. They share ``live.committed_price_rows`` with the released rows, so a single commit
    moves a row between partitions and records the batch as processed.
    """
    commits_table = warehouse.table(LAYER, "load_commits")
    prices_table = warehouse.table(LAYER, "committed_price_rows")
    if prices_table.notes.get("batch") == number:
        return
    new_commits = batch.where("load_id IS NOT NULL").select(
        "load_id", "load_completed_at"
    )
    upsert_by_key(commits_table, new_commits, ["load_id"], ["load_completed_at"])

    pending = batch.where("load_id IS NULL").select(*_HISTORY_COLUMNS)
    if prices_table.exists:
        pending = pending.unionByName(prices_table.read([WAITING]))
    classified = bronze.with_trusted_flag(pending, commits_table.read()).selectExpr(
        *_HISTORY_COLUMNS, f"if(is_trusted, '{RELEASED}', '{WAITING}') AS {PARTITION}"
    )
    prices_table.rewrite([WAITING], classified, notes={"batch": number})


def summarise_released_loads(warehouse: Warehouse) -> DataFrame:
    """Return the count and date range, per load, of the price rows that ``release_committed`` has released so far."""
    released = warehouse.table(LAYER, "committed_price_rows").read([RELEASED])
    load_stats = released.groupBy(expr("_load_id AS load_id")).agg(
        expr("count(*) AS released_rows"),
        expr("min(price_date) AS first_price_date"),
        expr("max(price_date) AS last_price_date"),
    )
    return warehouse.table(LAYER, "load_commits").read().join(load_stats, "load_id")
