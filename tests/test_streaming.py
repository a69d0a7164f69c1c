"""Tests that streaming jobs give the same results regardless of arrival order, restarts and batch replays."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mintmark.definitions import render_definition
from mintmark.execution import run_concurrently
from mintmark.models import bronze, facts, silver
from mintmark.storage.warehouse import Warehouse
from mintmark.streaming import jobs, landing, queries
from mintmark.streaming.replay import replay
from mintmark.streaming.runner import LAYER, read_file_stream, start
from tests import support
from tests.markets import make_valid_market
from tests.support import (
    make_arrow_table,
    day,
    make_df,
    instant,
    load,
    make_lot,
    to_epoch_millis,
    price,
    rate,
    make_response,
    collect_sorted_rows,
    make_snapshot,
)

AS_OF = day("2024-03-01")
HISTORY_TABLE = "coin_market_chart_raw"
LATER_INGESTION = {"_ingested_at": "2024-02-20T02:00"}


@pytest.fixture
def loads(spark):
    return bronze.completed_loads(
        make_df(spark, "load_ledger", [load("1"), load("2"), load("failed", status=1)])
    )


def live(warehouse, table_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(warehouse.table(LAYER, table_name).read(), *columns)


@pytest.mark.parametrize("grain", ["month", "day"])
def test_price_fact_matches_full_rebuild_after_each_batch(
    spark, tmp_path, loads, grain
):
    warehouse = Warehouse(spark, str(tmp_path), grain)
    initial = [
        price("a", "2023-10-31", 1),
        price("a", "2023-11-01", 2),
        price("a", "2024-02-10", 4),
    ]
    backfill = [
        price("A ", "2023-12-24", 8),
        price("a", "2024-02-10", 9, _load_id="failed", **LATER_INGESTION),
    ]
    restated = [
        price("a", "2023-12-24", 5, **LATER_INGESTION),
        price("a", "2024-03-01", 7),
    ]
    received_rows: list[dict] = []
    unaffected_partition_dirs = set()
    for batch_id, rows in enumerate([initial, backfill, restated, backfill]):
        received_rows += rows
        jobs.upsert_price_fact(
            warehouse,
            make_df(spark, HISTORY_TABLE, rows),
            batch_id,
            loads=loads,
            as_of=AS_OF,
        )
        expected_df = facts.price_fact(
            silver.daily_prices(
                bronze.trusted(make_df(spark, HISTORY_TABLE, received_rows), loads),
                AS_OF,
            )
        )
        assert live(
            warehouse, "fct_coin_price_daily", *facts.PRICE_FACT_COLUMNS
        ) == collect_sorted_rows(expected_df)
        unaffected_partition_dirs.update(
            warehouse.table(LAYER, "fct_coin_price_daily").folders(
                ["2023-10", "2023-11"]
            )
        )
    assert len(unaffected_partition_dirs) == 2


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "newest first"])
def test_hourly_bar_excludes_superseded_high_price(spark, warehouse, loads, direction):
    def make_tick(time_of_day: str, price_usd: int, **overrides) -> dict:
        return price(
            "a",
            "2024-02-01",
            price_usd,
            price_ts_ms=to_epoch_millis(f"2024-02-01T{time_of_day}"),
            **overrides,
        )

    batches = [
        [make_tick("10:00", 3), make_tick("10:30", 99), make_tick("11:00", 7)],
        [make_tick("10:30", 1, **LATER_INGESTION), make_tick("10:59:59.999", 2)],
    ]
    for batch_id, rows in enumerate(batches[::direction]):
        jobs.update_hourly_bars(
            warehouse, make_df(spark, HISTORY_TABLE, rows), batch_id, loads=loads
        )
    assert live(warehouse, "hourly_price_bars") == [
        ("a", instant("2024-02-01T10:00"), 3, 3, 1, 2, 3),
        ("a", instant("2024-02-01T11:00"), 7, 7, 7, 7, 1),
    ]


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "newest first"])
def test_position_values_use_latest_quote_regardless_of_arrival_order(
    spark, warehouse, loads, direction
):
    lots = [
        make_lot(1, "a", 2, "2024-02-02", 0),
        make_lot(2, "a", None, "2024-02-03", 0),
        make_lot(3, "a", 9, "2024-02-04", 0),
    ]
    purchases_df = jobs.aggregate_daily_purchases(
        make_df(spark, "portfolio_holdings", lots)
    )
    process_batch = partial(
        jobs.update_position_values, loads=loads, purchases=purchases_df
    )
    quotes = [
        make_snapshot("a", "2024-02-01", 50),
        make_snapshot("a", "2024-02-03", 40),
        make_snapshot("a", "2024-02-03", 5, _load_id="2"),
    ]
    for batch_id, quote in enumerate(quotes[::direction]):
        process_batch(warehouse, make_df(spark, "coins_markets_raw", [quote]), batch_id)
    assert live(warehouse, "position_values", "price_usd", "lots", "value_usd") == [
        (5, 2, 10)
    ]

    files_before = set(Path(warehouse.location).rglob("*"))
    process_batch(
        warehouse,
        make_df(
            spark,
            "coins_markets_raw",
            [make_snapshot("unheld", "2024-02-09", 1), quotes[1]],
        ),
        3,
    )
    assert set(Path(warehouse.location).rglob("*")) == files_before


def test_new_tick_recomputes_one_bar_without_rewriting_other_days(
    spark, warehouse, loads
):
    history = [
        price(coin_id, f"2024-02-0{n}", n) for coin_id in "ab" for n in (1, 2, 3)
    ]
    jobs.update_hourly_bars(
        warehouse, make_df(spark, HISTORY_TABLE, history), 0, loads=loads
    )
    tick = price("a", "2024-02-03", 9, price_ts_ms=to_epoch_millis("2024-02-03T00:10"))
    jobs.update_hourly_bars(
        warehouse, make_df(spark, HISTORY_TABLE, [tick]), 1, loads=loads
    )

    def collect_rewritten_rows(table_name: str) -> list[tuple]:
        rewritten_df = (
            warehouse.table(LAYER, table_name)
            .read()
            .where("input_file_name() LIKE '%/data/2-%'")
        )
        return collect_sorted_rows(
            rewritten_df.selectExpr("coin_id", "day(hour_start)")
        )

    assert collect_rewritten_rows("price_points") == [("a", 3)]
    assert collect_rewritten_rows("hourly_price_bars") == [("a", 3), ("b", 3)]
    assert live(warehouse, "hourly_price_bars", "points", "close_usd")[-1] == (2, 9)


def test_older_response_does_not_overwrite_newer_response(spark, warehouse):
    # The response bodies are synthetic, and one is deliberately truncated.
    batches = [
        [make_response(2, '{"prices":[[1,2]]}'), make_response(3, "{")],
        [make_response(1, '{"prices":[[1,9],[2,9]]}')],
    ]
    for batch_id, rows in enumerate([*batches, batches[0]]):
        landing.land_history(
            warehouse, make_df(spark, "chart_responses", rows), batch_id
        )
    assert live(warehouse, HISTORY_TABLE, "price_ts_ms", "price_usd") == [
        (1, 2),
        (2, 9),
    ]
    assert live(warehouse, "load_ledger", "load_id", "status") == [("9", 0)]
    assert collect_sorted_rows(
        warehouse.table("quarantine", "streamed_chart_responses").read(), "reason"
    ) == [("malformed_body",)]


def test_pending_rows_survive_restarts_and_are_released_exactly_once_on_replay(
    spark, warehouse, tmp_path
):
    source_dirs = {
        table_name: tmp_path / table_name
        for table_name in (HISTORY_TABLE, "load_ledger")
    }
    for source_dir in source_dirs.values():
        source_dir.mkdir()
    processed_batch_ids = []

    def write_source_file(table_name: str, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(table_name, rows),
            source_dirs[table_name] / f"{len(processed_batch_ids)}.parquet",
        )

    def process_batch(target_warehouse, batch_df, batch_id):
        landing.release_committed(target_warehouse, batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if processed_batch_ids == [0, 1]:
            raise OSError("lost before the checkpoint")

    def run_and_collect_released_counts() -> list[tuple]:
        stream_df = landing.union_rows_and_commits(
            *(
                read_file_stream(spark, str(path), table_name)
                for table_name, path in source_dirs.items()
            )
        )
        start(warehouse, "commits", stream_df, process_batch).awaitTermination()
        return collect_sorted_rows(
            landing.summarise_released_loads(warehouse), "load_id", "released_rows"
        )

    write_source_file(
        HISTORY_TABLE,
        *[price("a", "2024-02-01", None)] * 2,
        price("a", "2024-02-01", 1, _load_id="failed"),
    )
    write_source_file("load_ledger", load("2"), load("failed", status=1))
    assert run_and_collect_released_counts() == []

    write_source_file(HISTORY_TABLE, price("a", "2024-02-01", 1, _load_id="2"))
    write_source_file("load_ledger", load("1"))
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        run_and_collect_released_counts()
    assert run_and_collect_released_counts() == [("1", 2), ("2", 1)]
    assert processed_batch_ids == [0, 1, 1]


def test_file_stream_reads_late_file_with_old_modification_time(
    spark, warehouse, loads, tmp_path
):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for currency, modified_at in {
        "EUR": instant("2024-02-01"),
        "GBP": instant("2020-02-01"),
    }.items():
        pq.write_table(
            make_arrow_table("fx_rates_raw", [rate(currency, "2024-02-01", 2)]),
            source_dir / currency,
        )
        os.utime(
            source_dir / currency, (modified_at.timestamp(), modified_at.timestamp())
        )
        stream_df = read_file_stream(spark, str(source_dir), "fx_rates_raw")
        start(
            warehouse, "rates", stream_df, partial(jobs.upsert_rates, loads=loads)
        ).awaitTermination()
    assert live(warehouse, "stg_fx_rates", "quote_currency") == [
        ("EUR",),
        ("GBP",),
        ("USD",),
    ]


@pytest.mark.parametrize(
    ("files", "folders"),
    [(1, []), (6, []), (1, ["rate_date"])],
    ids=["one", "many", "by date"],
)
def test_replay_delivers_each_row_exactly_once_across_restarts(
    spark, warehouse, tmp_path, files, folders
):
    rates_df = make_df(
        spark,
        "fx_rates_raw",
        [rate("EUR", f"2024-02-0{1 + n // 10}", n // 2) for n in range(40)],
    )
    rates_df.repartition(files).write.partitionBy(*folders).parquet(
        str(tmp_path / "fx_rates_raw.parquet")
    )
    batches, streaming_queries = [], []
    for (stream_df,) in replay(spark, str(tmp_path), ["fx_rates_raw"]):
        streaming_queries.append(
            start(
                warehouse,
                "copy",
                stream_df,
                lambda _, batch_df, __: batches.append(collect_sorted_rows(batch_df)),
            )
        )
        streaming_queries[-1].awaitTermination()
    assert (len(batches), len(streaming_queries)) == (3, 3)
    assert sorted(row for batch in batches for row in batch) == collect_sorted_rows(
        rates_df
    )


def test_file_stream_reads_partition_columns_at_any_directory_depth(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "price_usd=5" / "inbox"
    batches = []
    history_df = make_df(
        spark,
        HISTORY_TABLE,
        [
            price("a +%/é", "2024-02-01", None),
            price("b", "2024-02-02", 2, _load_id=None),
        ],
    )
    history_df.write.partitionBy(
        "price_date", "coin_id", "_ingested_at", "_load_id"
    ).parquet(str(source_dir / "nested"))
    history_df.write.parquet(str(source_dir / "plain"))
    stream_df = read_file_stream(spark, str(source_dir), HISTORY_TABLE)
    start(
        warehouse,
        "copy",
        stream_df,
        lambda _, batch_df, __: batches.append(collect_sorted_rows(batch_df)),
    ).awaitTermination()
    assert batches == [collect_sorted_rows(history_df.union(history_df))]


def test_backfills_match_reference_sql_on_partitioned_tables(spark, tmp_path):
    partition_columns = {
        HISTORY_TABLE: "price_date",
        "coins_markets_raw": "id",
        "fx_rates_raw": "quote",
        "load_ledger": "status",
    }
    unpartitioned_dir = support.write_inputs(tmp_path / "plain", **make_valid_market())
    for table_name, column in (
        partition_columns
        | {"chart_responses": "coin_id", "portfolio_holdings": "coin_id"}
    ).items():
        make_df(spark, table_name, make_valid_market()[table_name]).write.partitionBy(
            column
        ).parquet(f"{tmp_path}/{table_name}.parquet")

    def assert_matches_reference(query_name: str) -> None:
        expected = support.run_sql(render_definition(query_name), unpartitioned_dir)
        assert expected.num_rows
        support.assert_same_rows(
            getattr(queries, query_name)(spark, str(tmp_path)).toArrow(), expected
        )

    run_concurrently(
        spark,
        [
            partial(assert_matches_reference, query_name)
            for query_name in dir(queries)
            if query_name.startswith("stream_")
        ],
    )
