"""Tests that batches too large to broadcast produce the same tables with minimal shuffling of stored rows."""

import pytest

from mintmark.models import bronze, facts, silver
from mintmark.operators import places
from mintmark.storage import writes
from mintmark.storage.warehouse import Warehouse
from mintmark.streaming import jobs
from mintmark.streaming.runner import LAYER
from tests.support import (
    day,
    make_df,
    instant,
    load,
    to_epoch_millis,
    price,
    collect_sorted_rows,
    get_shuffle_columns,
    without_broadcasts,
)

HISTORY_TABLE = "coin_market_chart_raw"
LATER_INGESTION = {"_ingested_at": "2024-02-20T02:00"}


@pytest.fixture
def large(spark, tmp_path, monkeypatch) -> Warehouse:
    """Return a warehouse that treats every batch as too large to broadcast."""
    monkeypatch.setattr(writes, "SMALL_BATCH_ROWS", 0)
    return Warehouse(without_broadcasts(spark), str(tmp_path))


@pytest.mark.parametrize(
    "pages", [places.BROADCAST_PAGES, 0], ids=["marks fit", "too many marks"]
)
def test_merge_shuffles_only_keys_when_row_markers_can_be_broadcast(
    large, monkeypatch, pages
):
    monkeypatch.setattr(places, "BROADCAST_PAGES", pages)
    table = large.table("landed", "t")
    shuffled_columns = set()
    keys_df = large.spark.range(70_000, numPartitions=2).selectExpr(
        "nullif(id, 0) AS id"
    )
    table.replace(keys_df.selectExpr("id", "'old' AS note"))

    def record_shuffle_columns(df):
        shuffled_columns.update(*get_shuffle_columns(df))
        return df

    table.upsert(
        keys_df.where("coalesce(id, 0) % 7 < 2").selectExpr("id", "'new' AS note"),
        ["id"],
        record_shuffle_columns,
    )
    assert collect_sorted_rows(table.read()) == [
        (n or None, "new" if n % 7 < 2 else "old") for n in range(70_000)
    ]
    assert ("note" in shuffled_columns) == (pages == 0)


def test_large_batch_recomputes_only_affected_bars(large):
    def make_tick(time_of_day: str, price_usd: int, **overrides) -> dict:
        return price(
            "a",
            "2024-02-01",
            price_usd,
            price_ts_ms=to_epoch_millis(f"2024-02-01T{time_of_day}"),
            **overrides,
        )

    loads_df = bronze.completed_loads(make_df(large.spark, "load_ledger", [load()]))
    batches = [
        [make_tick("10:00", 3), make_tick("10:30", 99)],
        [make_tick("11:00", 7)],
        [make_tick("10:30", 1, **LATER_INGESTION), make_tick("10:59", 2)],
    ]
    for batch_id, rows in enumerate(batches):
        jobs.update_hourly_bars(
            large, make_df(large.spark, HISTORY_TABLE, rows), batch_id, loads=loads_df
        )
    bars_df = large.table(LAYER, "hourly_price_bars").read()
    assert collect_sorted_rows(
        bars_df.selectExpr("*", "input_file_name() LIKE '%/data/3-%'")
    ) == [
        ("a", instant("2024-02-01T10:00"), 3, 3, 1, 2, 3, True),
        ("a", instant("2024-02-01T11:00"), 7, 7, 7, 7, 1, False),
    ]


def test_large_batch_shuffles_stored_prices_once(large, monkeypatch):
    shuffles_per_batch = []
    ingested_rows = []
    as_of = day("2024-03-01")

    def merge_spy(table, df, *args):
        shuffles_per_batch.append(get_shuffle_columns(df))
        writes.merge(table, df, *args)

    monkeypatch.setattr(jobs, "merge", merge_spy)
    loads_df = bronze.completed_loads(
        make_df(large.spark, "load_ledger", [load()])
    ).hint("broadcast")
    initial_batch = [
        price(coin, price_date, 4)
        for coin in "ab"
        for price_date in ("2023-10-30", "2023-10-31", "2024-02-10")
    ]
    for batch_id, rows in enumerate(
        [
            initial_batch,
            [price("a", "2023-12-24", 8)],
            [price("a", "2023-12-24", 5, **LATER_INGESTION)],
        ]
    ):
        ingested_rows += rows
        jobs.upsert_price_fact(
            large,
            make_df(large.spark, HISTORY_TABLE, rows),
            batch_id,
            loads=loads_df,
            as_of=as_of,
        )
        expected_df = facts.price_fact(
            silver.daily_prices(
                make_df(large.spark, HISTORY_TABLE, ingested_rows), as_of
            )
        )
        assert collect_sorted_rows(
            large.table(LAYER, "fct_coin_price_daily").read(), *expected_df.columns
        ) == collect_sorted_rows(expected_df)
    # Two shuffles per batch: one aggregates the batch, and only the other includes stored rows.
    assert [len(shuffles) for shuffles in shuffles_per_batch] == [2, 2, 2]
