"""Tests for landing: parsing of responses and files, and recovery from interrupted runs."""

import json
from decimal import Decimal

import pytest

from mintmark.models import bronze
from mintmark.plans import compaction, landing
from mintmark.sources import holdings_file, responses
from mintmark.sources.files import read_saved_responses
from mintmark.sources.schemas import LANDED_TABLES
from mintmark.storage.writes import Disposition
from tests.markets import make_valid_market
from tests.support import (
    make_df,
    instant,
    load,
    price,
    make_response,
    collect_sorted_rows,
    make_snapshot,
)


@pytest.fixture
def waiting(spark):
    return {
        feed: make_df(spark, feed, make_valid_market()[feed]) for feed in landing.FEEDS
    }


def fail(*_args, **_kwargs):
    raise OSError("disk full")


def collect_trusted_snapshots(warehouse) -> list[tuple]:
    loads_df = bronze.completed_loads(warehouse.read_base("load_ledger"))
    return collect_sorted_rows(
        bronze.trusted(warehouse.read_base("coins_markets_raw"), loads_df), "id"
    )


def test_price_rows_align_by_timestamp_without_mixing_responses(spark):
    older_body = {
        "prices": [[1, 1], [2, 1]],
        "market_caps": [[2, 10], [1, 10]],
        "total_volumes": None,
    }
    newer_body = {
        "prices": [[2, 5], None, [], [None, 9], [2.5, 9], [2, 6], [3, 7], [3]],
        "total_volumes": [[4, "8.5", 0]],
    }
    response_rows = [
        make_response(2, json.dumps(older_body)),
        make_response(1, json.dumps(newer_body), run_ts="2024-03-03T02:00"),
    ]
    prices_df = responses.price_rows(
        responses.validate_responses(
            make_df(spark, "chart_responses", response_rows), responses.CHART_BODY
        )
    )
    assert collect_sorted_rows(
        prices_df, "price_ts_ms", *responses.SERIES.values(), "_response_id"
    ) == [
        (1, 1, 10, None, 2),
        (2, 6, None, None, 1),
        (3, None, None, None, 1),
        (4, None, None, Decimal("8.5"), 1),
    ]


def test_nulls_only_invalid_fields_and_quarantines_unusable_responses(spark, warehouse):
    warehouse.table("landed", "load_ledger").replace(
        make_df(spark, "load_ledger", [load("done"), load("9", status=1)])
    )
    # Synthetic response bodies, intentionally malformed.
    items_json = '[{"market_cap_rank":{"a":[1]},"id":"a","ath":"n/a","atl":0.1},{"market_cap_rank":2147483648,"id":"b"},{}]'
    response_rows = [
        make_response(1, items_json),
        make_response(2, "[]", load_id="empty"),
        make_response(3, items_json, http_status=429, load_id="refused"),
        make_response(4, items_json, load_id="done"),
        make_response(5, None),
        make_response(6, '{"id":"a"}'),
        make_response(7, '[{"id":"a"},null]'),
    ]
    (report,) = landing.land(
        warehouse,
        {"market_responses": make_df(spark, "market_responses", response_rows)},
    ).values()

    assert collect_sorted_rows(
        warehouse.read_base("coins_markets_raw"), "id", "market_cap_rank", "ath", "atl"
    ) == [
        (None, None, None, None),
        ("a", None, None, Decimal("0.1")),
        ("b", None, None, None),
    ]
    assert (report.usable, report.unreadable_numbers) == (2, 1)
    assert collect_sorted_rows(
        warehouse.table("quarantine", "market_responses").read(),
        "response_id",
        "reason",
    ) == [
        (3, "request_failed"),
        (4, "load_already_completed"),
        (5, "no_body"),
        (6, "malformed_body"),
        (7, "malformed_body"),
    ]
    assert collect_sorted_rows(
        warehouse.read_base("load_ledger"), "load_id", "status"
    ) == [("9", 0), ("done", 0), ("empty", 0)]


def test_repeated_landing_leaves_landed_tables_unchanged(warehouse, waiting):
    landing.land(warehouse, waiting)
    versions = [warehouse.table("landed", name).version for name in LANDED_TABLES]
    landing.land(warehouse, waiting)
    assert [
        warehouse.table("landed", name).version for name in LANDED_TABLES
    ] == versions
    quarantined_df = warehouse.table("quarantine", "fx_responses").read()
    assert collect_sorted_rows(quarantined_df, "reason", "body") == [
        (responses.ALREADY_COMPLETED, None)
    ]


def test_failed_write_commits_no_load_and_retry_adds_no_duplicates(
    warehouse, waiting, monkeypatch
):
    original_write = landing.write
    with monkeypatch.context() as patch:
        patch.setattr(
            landing,
            "write",
            lambda table, *args: (fail if "fx_" in table.path else original_write)(
                table, *args
            ),
        )
        with pytest.raises(OSError, match="disk full"):
            landing.land(warehouse, waiting)
    assert [warehouse.read_base(name).count() for name in LANDED_TABLES] == [1, 1, 0, 0]
    assert collect_trusted_snapshots(warehouse) == []

    landing.land(warehouse, waiting)
    assert [warehouse.read_base(name).count() for name in LANDED_TABLES] == [1, 1, 1, 1]


def test_restart_keeps_uncommitted_rows_and_lands_new_responses(spark, warehouse):
    uncommitted_row = make_snapshot("left over", "2024-03-02T02:00", 1, _load_id="9")
    warehouse.table("landed", "coins_markets_raw").replace(
        make_df(spark, "coins_markets_raw", [uncommitted_row])
    )
    first = make_response(1, '[{"id":"a"},{"id":"a"}]')
    second = make_response(2, '[{"id":"a"}]')
    with landing.written(
        warehouse, {"market_responses": make_df(spark, "market_responses", [first])}
    ):
        assert collect_trusted_snapshots(warehouse) == []
    landing.land(
        warehouse,
        {"market_responses": make_df(spark, "market_responses", [first, second])},
    )
    assert collect_trusted_snapshots(warehouse) == [
        ("a",),
        ("a",),
        ("a",),
        ("left over",),
    ]


def test_skipped_feeds_stay_pending_and_snapshot_merge_is_rejected(warehouse, waiting):
    assert (
        landing.land(warehouse, waiting, dict.fromkeys(waiting, Disposition.SKIP)) == {}
    )
    with pytest.raises(ValueError, match="no key"):
        landing.land(warehouse, waiting, {"market_responses": Disposition.MERGE})
    assert [warehouse.table("landed", name).folders() for name in LANDED_TABLES] == [
        []
    ] * 4


def test_saved_json_files_can_be_landed(spark, warehouse, tmp_path):
    responses_dir = tmp_path / "saved"
    responses_dir.mkdir()
    for coin in ("a+b", "c d"):
        (responses_dir / f"{coin}.json").write_text('{\n "prices": [[1, 2.5]]\n}')
    responses_df = read_saved_responses(
        spark, str(responses_dir), "chart_responses", "9", instant("2024-03-02")
    )
    landing.land(warehouse, {"chart_responses": responses_df})
    assert collect_sorted_rows(
        warehouse.read_base(compaction.HISTORY_TABLE), "coin_id", "price_usd"
    ) == [("a+b", 2.5), ("c d", 2.5)]


def test_holdings_lines_are_accepted_or_rejected_with_reason(spark):
    # Synthetic CSV lines, most of them intentionally invalid.
    expected_reasons = {
        '" 1 ","a,b",-1e2,,0.5': None,
        " +2 , B , 3 , 2024-02-29 , 4": None,
        "2,b,half,,4": "bad_quantity",
        "3,a,1,,1": "repeated_holding_id",
        "03,b,1,,1": "repeated_holding_id",
        "4,a,1,": "wrong_field_count",
        "4,a,1,,1,": "wrong_field_count",
        "  ": "wrong_field_count",
        "5.0,a,1,,1": "bad_holding_id",
        "9223372036854775808,a,1,,1": "bad_holding_id",
        "6, ,1,,1": "missing_coin_id",
        "7,a,1,2023-02-29,1": "bad_acquired_date",
        '8,a,1,,"1,250.00"': "bad_cost_basis",
    }
    lines = [
        {"line_no": n, "line_text": text}
        for n, text in enumerate([holdings_file.HEADER, None, "", *expected_reasons])
    ]
    validated_df = holdings_file.validate_lines(
        make_df(spark, "holdings_csv_lines", lines)
    )
    assert (
        dict(collect_sorted_rows(validated_df, "line_text", "reason"))
        == expected_reasons
    )
    assert collect_sorted_rows(
        validated_df.where("reason IS NULL"), *holdings_file.FIELDS[:3]
    ) == [(1, "a,b", -100), (2, "B", 3)]


def test_interrupted_compaction_loses_no_data_and_retries_are_idempotent(
    spark, warehouse, monkeypatch
):
    rows = [
        price("a", "2024-01-01", 1),
        price("a", "2024-01-01", 2),
        price("a", "2024-01-01", 3, _load_id="failed"),
    ]
    warehouse.table("landed", compaction.HISTORY_TABLE).replace(
        make_df(spark, compaction.HISTORY_TABLE, rows)
    )
    warehouse.table("landed", "load_ledger").replace(
        make_df(spark, "load_ledger", [load()])
    )
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "write", fail)
        with pytest.raises(OSError, match="disk full"):
            compaction.compact_history(warehouse)
    assert warehouse.read_base(compaction.HISTORY_TABLE).count() == 3

    for _ in range(2):
        compaction.compact_history(warehouse)
        assert collect_sorted_rows(
            warehouse.read_base(compaction.HISTORY_TABLE), "price_usd"
        ) == [(2,)]
        assert collect_sorted_rows(
            warehouse.table("quarantine", "unfinished_price_rows").read(), "price_usd"
        ) == [(3,)]


def test_skips_string_encoded_data_points(spark):
    # Synthetic response body with data points intentionally encoded as JSON strings.
    body = r'{"prices":["[1,2]", "\u005b2,2]", [3,"4"]]}'
    validated_df = responses.validate_responses(
        make_df(spark, "chart_responses", [make_response(1, body)]),
        responses.CHART_BODY,
    )
    assert collect_sorted_rows(
        responses.price_rows(validated_df), "price_ts_ms", "price_usd"
    ) == [(3, 4)]


def test_trims_only_spaces_from_holdings_fields(spark):
    lines = ["1,\tabc,1,,1", "\t2,abc,1,,1", ' 3 ,  "a, ""b""" , 1, ,1']
    lines_df = make_df(
        spark,
        "holdings_csv_lines",
        [{"line_no": n, "line_text": text} for n, text in enumerate(lines)],
    )
    assert collect_sorted_rows(
        holdings_file.validate_lines(lines_df), "line_no", "coin_id", "reason"
    ) == [(0, "\tabc", None), (1, "abc", "bad_holding_id"), (2, 'a, "b"', None)]
