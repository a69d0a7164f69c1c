"""Tests for incremental builds, quality gates and the daily job."""

import re
from collections import Counter

import pytest

from mintmark.plans import daily, queries
from mintmark.plans.build import (
    build,
    build_with_quality_gates,
    create_scratch_warehouse,
)
from mintmark.plans.relations import MODELS, PRICE_FACT, SNAPSHOT_FACT
from mintmark.quality.queries import check_grains
from mintmark.storage.warehouse import WarehouseBusyError
from tests.markets import make_valid_market
from tests.support import (
    day,
    make_df,
    instant,
    load,
    make_lot,
    price,
    rate,
    make_response,
    collect_sorted_rows,
    make_snapshot,
    write_inputs,
)

AS_OF = day("2024-03-01")
IMMEDIATE_RETRY = daily.RetryPolicy(attempts=2, pause_seconds=0)


@pytest.fixture
def tidy_but(spark, tmp_path):
    """Return a factory for a warehouse seeded with valid market data and optional table overrides."""
    return lambda **overrides: create_scratch_warehouse(
        spark, write_inputs(tmp_path / "inputs", **(make_valid_market() | overrides))
    )


def test_incremental_builds_match_full_build_without_rewriting_old_dates(tidy_but):
    history = [price("daily", f"2024-02-{n:02}", n) for n in range(1, 30)]
    warehouse = tidy_but(
        coin_market_chart_raw=[
            *history,
            price("rare", "2023-06-01", 4),
            price("rare", "2024-02-20", 5),
        ]
    )
    historical_files = set()
    for as_of in ("2024-02-12", "2024-02-13", "2024-02-13", "2024-03-01"):
        relations = build(warehouse, day(as_of), [PRICE_FACT])
        assert collect_sorted_rows(relations[PRICE_FACT]) == collect_sorted_rows(
            relations.compute(PRICE_FACT)
        )
        historical_df = relations[PRICE_FACT].where("price_date < '2024-02-04'")
        historical_files |= set(
            collect_sorted_rows(
                historical_df.selectExpr("coin_id", "input_file_name()")
            )
        )
    # The first incremental build splits the last month's file; later builds do not rewrite these older dates.
    assert sorted(coin for coin, _ in historical_files) == ["daily", "daily", "rare"]


def test_date_filter_prunes_to_one_monthly_partition(tidy_but, capsys):
    history = [
        price("a", price_date, 1)
        for price_date in ("2024-01-28", "2024-02-27", "2024-02-28")
    ]
    relations = build(tidy_but(coin_market_chart_raw=history), AS_OF)
    for name, model in MODELS.items():
        if model.dated_by:
            relations[name].where(f"{model.dated_by} = DATE '2024-02-28'").explain()
            assert re.search(
                r"PartitionFilters: \[[^]]*filed_under#\d+ = 2024-02-01",
                capsys.readouterr().out,
            )


def test_previous_price_uses_restatement_outside_lookback_window(tidy_but):
    restated = price("a", "2023-06-01", 8, _load_id="2", _ingested_at="2024-02-20")
    warehouse = tidy_but(
        load_ledger=[load("1"), load("2", at="2024-02-20")],
        coin_market_chart_raw=[
            restated,
            *(
                price("a", price_date, 4)
                for price_date in ("2023-05-01", "2023-06-01", "2024-02-10")
            ),
        ],
    )
    build(warehouse, AS_OF, [PRICE_FACT], loads_until=instant("2024-02-19"))
    incremental_df = build(warehouse, AS_OF, [PRICE_FACT])[PRICE_FACT]
    assert collect_sorted_rows(
        incremental_df, "date_key", "price_usd", "prev_price_usd"
    )[1:] == [(20230601, 4, 4), (20240210, 4, 8)]


def test_snapshot_at_unix_epoch_requires_full_refresh(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        load_ledger=[load()],
        coins_markets_raw=[make_snapshot("a", "1970-01-01", 1)],
    )
    assert collect_sorted_rows(
        queries.warehouse_full_refresh(spark, input_dir), "rows_before", "rows_added"
    ) == [(0, 1)]


def test_grain_check_detects_duplicate_fact_row(spark, tidy_but):
    warehouse = tidy_but()
    fact_df = build(warehouse, AS_OF)[PRICE_FACT]
    warehouse.table("gold", PRICE_FACT).append(fact_df.limit(1))
    violations_df = check_grains(spark, warehouse.location).where("repeated_keys > 0")
    assert collect_sorted_rows(
        violations_df, "relation", "row_count", "repeated_keys"
    ) == [(PRICE_FACT, 7, 1)]


def test_late_data_lookback_is_one_week_for_prices_and_zero_for_snapshots_until_full_refresh(
    tidy_but,
):
    late_metadata = {"_load_id": "2", "_ingested_at": "2024-02-11T02:00"}
    warehouse = tidy_but(
        load_ledger=[load("1"), load("2", at="2024-02-20")],
        coin_market_chart_raw=[
            *(price("a", f"2024-02-{n}", 1) for n in ("02", "03", "10")),
            *(price("a", f"2024-02-{n}", 2, **late_metadata) for n in ("02", "03")),
        ],
        coins_markets_raw=[
            make_snapshot("a", "2024-02-10", 1),
            *(
                make_snapshot("b", snapshot_ts, 1, _load_id="2")
                for snapshot_ts in ("2024-02-10", "2024-02-10T00:00:00.000001")
            ),
        ],
    )
    facts = [PRICE_FACT, SNAPSHOT_FACT]
    build(warehouse, AS_OF, facts, loads_until=instant("2024-02-19"))

    incremental = build(warehouse, AS_OF, facts)
    assert collect_sorted_rows(
        incremental[PRICE_FACT], "date_key", "price_usd", "prev_price_usd"
    )[:2] == [(20240202, 1, None), (20240203, 2, 2)]
    assert collect_sorted_rows(incremental[SNAPSHOT_FACT], "coin_id") == [
        ("a",),
        ("b",),
    ]

    refreshed = build(warehouse, AS_OF, facts, full_refresh=True)
    assert collect_sorted_rows(refreshed[PRICE_FACT], "date_key", "price_usd")[0] == (
        20240202,
        2,
    )
    assert collect_sorted_rows(refreshed[SNAPSHOT_FACT], "coin_id") == [
        ("a",),
        ("b",),
        ("b",),
    ]


def test_build_rejects_unknown_relation(warehouse):
    with pytest.raises(ValueError, match="dim_coins"):
        build(warehouse, AS_OF, ["dim_coins"])


@pytest.mark.parametrize(
    ("tables", "failed", "skipped"),
    [
        pytest.param({}, {}, "", id="all pass"),
        pytest.param(
            {
                "coins_markets_raw": [make_snapshot(None, "2024-02-29", 1)],
                "portfolio_holdings": [make_lot(1, None, 1, None, 1)] * 2,
            },
            {"br_coins_markets": 1, "portfolio_holdings": 2},
            "stg_coin_snapshots dim_coin fct_coin_snapshot mart_portfolio_value_daily mart_portfolio_summary "
            "mart_coin_performance",
            id="a test against a skipped parent does not count",
        ),
        pytest.param(
            {"fx_rates_raw": [rate("EUR", "2024-02-27", "1e6")]},
            {"mart_portfolio_value_daily": 1},
            "mart_portfolio_summary",
            id="a roll-up is skipped with what it summarises",
        ),
    ],
)
def test_quality_gates_skip_only_models_downstream_of_failure(
    tidy_but, tables, failed, skipped
):
    warehouse = tidy_but(**tables)
    gate_results = {
        row.relation: row
        for row in build_with_quality_gates(warehouse, AS_OF).collect()
    }
    expected = dict.fromkeys(MODELS, ("passed", 0)) | dict.fromkeys(
        skipped.split(), ("skipped", None)
    )
    expected |= {name: ("failed", count) for name, count in failed.items()}
    assert {
        name: (row.status, row.failed_tests) for name, row in gate_results.items()
    } == expected
    assert {name for name, row in gate_results.items() if row.row_count is None} == set(
        skipped.split()
    )
    assert gate_results[PRICE_FACT].row_count == 6
    built_models = {
        name
        for layer in ("bronze", "silver", "gold")
        for name in warehouse.contents(layer)
    }
    assert built_models == MODELS.keys() - skipped.split()
    assert warehouse.table("audit", "data_tests").notes["outcome"] == (
        "fail" if failed else "pass"
    )


class FakeStages:
    """Fake daily job stages that count calls and fail a configurable number of times."""

    def __init__(self, monkeypatch):
        self.calls, self.failures = Counter(), Counter()
        monkeypatch.setattr(daily, "land", lambda *_: self._call("land"))
        monkeypatch.setattr(daily, "build_and_test", self._build)

    def _build(self, warehouse, as_of, _full_refresh):
        self._call("build")
        warehouse.record_build(as_of)

    def _call(self, stage: str):
        self.calls[stage] += 1
        if self.calls[stage] <= self.failures[stage]:
            raise OSError(f"{stage} failed")


@pytest.fixture
def stages(monkeypatch) -> FakeStages:
    return FakeStages(monkeypatch)


def test_build_is_skipped_when_ingestion_fails(warehouse, stages):
    stages.failures["land"] = 2
    with pytest.raises(OSError, match="land failed"):
        daily.run_daily(warehouse, AS_OF, {}, retry=IMMEDIATE_RETRY)
    assert stages.calls == {"land": 2}


def test_failed_stage_retries_and_resumes_without_rerunning_completed_stages(
    warehouse, stages
):
    stages.failures["build"] = 3
    with pytest.raises(OSError, match="build failed"):
        daily.run_daily(warehouse, AS_OF, {}, retry=IMMEDIATE_RETRY)
    daily.run_daily(warehouse, AS_OF, {}, retry=IMMEDIATE_RETRY)
    assert stages.calls == {"land": 1, "build": 4}

    daily.run_daily(warehouse, AS_OF, {}, retry=IMMEDIATE_RETRY)
    assert stages.calls == {"land": 2, "build": 5}


def test_resumed_run_ingests_inputs_changed_since_failure(spark, warehouse, stages):
    def run_job(quantity: int, *response_ids: int) -> None:
        lines_df = make_df(
            spark,
            "holdings_csv_lines",
            [{"line_no": 1, "line_text": f"1,a,{quantity},,5"}],
        )
        responses_df = make_df(
            spark,
            "fx_responses",
            [make_response(response_id, "[]") for response_id in response_ids],
        )
        daily.run_daily(
            warehouse,
            AS_OF,
            {"fx_responses": responses_df},
            lines_df,
            retry=IMMEDIATE_RETRY,
        )

    stages.failures["build"] = 4
    for _ in range(2):
        with pytest.raises(OSError, match="build failed"):
            run_job(1, 1)
    assert stages.calls["land"] == 1
    run_job(999, 1, 2)
    assert (
        stages.calls["land"],
        collect_sorted_rows(warehouse.read_base("portfolio_holdings"), "quantity"),
    ) == (2, [(999,)])


def test_concurrent_run_is_rejected(warehouse, stages):
    with warehouse.exclusive(), pytest.raises(WarehouseBusyError):
        daily.run_daily(warehouse, AS_OF, {})
    assert not stages.calls
