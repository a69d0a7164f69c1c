"""Tests for physical plan properties that matter at scale but go unnoticed on small inputs."""

import re

import pytest

from mintmark.analytics import market
from mintmark.models.dimensions import coin_versions
from mintmark.plans.relations import MODELS, Relations
from mintmark.quality import checks, suite
from mintmark.reports import queries as reports
from mintmark.reports.portfolio import executive_summary, trajectory
from mintmark.sources import responses


@pytest.fixture(scope="module")
def relations(spark, sample_folder) -> Relations:
    """Return the sample relations, planned as if no table were small enough to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Relations.of_folder(session, sample_folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_models_avoid_cross_joins_python_udfs_global_windows_and_unbounded_broadcasts(
    relations, plan_of
):
    bounded_broadcast_pattern = re.compile(
        r" AS (_slices|below_bucket|is_filled_rate)#"
    )
    for df in [
        *(relations[name] for name in MODELS),
        executive_summary(relations),
        trajectory(relations),
    ]:
        plan = plan_of(df)
        assert not re.search(
            r"NestedLoop|Cartesian|Python|windowspecdefinition\(\w+#\d+L? (ASC|DESC)",
            plan,
        )
        assert all(
            map(
                bounded_broadcast_pattern.search,
                re.findall(r"- BroadcastExchange .*\n(.*)", plan),
            )
        )


def test_daily_prices_push_down_filters_and_aggregate_before_shuffle(
    relations, plan_of
):
    plan = plan_of(relations["stg_coin_prices_daily"])
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(price_usd.*LessThan\(price_date,2024-03-01\)",
        plan,
    )
    assert "partial_max" in plan


@pytest.mark.parametrize("name", ["stg_coin_prices_daily", "stg_coin_snapshots"])
def test_price_query_prunes_unused_measure_columns(relations, plan_of, name):
    assert "market_cap" not in plan_of(relations[name].select("coin_id", "price_usd"))


@pytest.mark.parametrize("name", ["dim_date", "stg_fx_rates_filled"])
def test_calendar_does_not_depend_on_daily_price_deduplication(
    relations, plan_of, name
):
    assert "coin_id" not in plan_of(relations[name])


def test_market_dominance_applies_top_n_limit_before_shuffle(relations, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(market.compute_market_dominance(relations["stg_coin_prices_daily"])),
    )


def test_coin_versions_scans_snapshots_once(relations, plan_of):
    assert (
        plan_of(coin_versions(relations["stg_coin_snapshots"])).count(
            "coins_markets_raw.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("feed", "shape", "to_rows"),
    [
        ("market_responses", responses.MARKET_BODY, responses.snapshot_rows),
        ("chart_responses", responses.CHART_BODY, responses.price_rows),
        ("fx_responses", responses.FX_BODY, responses.rate_rows),
    ],
)
def test_response_body_is_validated_once_and_parsed_once(
    relations, plan_of, feed, shape, to_rows
):
    plan = plan_of(to_rows(responses.validate_responses(relations[feed], shape)))
    assert re.findall(r"from_json\(StructField\((\w+)", plan) == ["seal", "list"]


def test_data_tests_share_one_scan_per_relation(relations, plan_of):
    assert len(checks.build_metric_queries(relations, suite.DATA_TESTS)) == len(MODELS)
    (query,) = checks.build_metric_queries(
        relations,
        [test for test in suite.DATA_TESTS if test.relation == "br_coins_markets"],
    )
    assert plan_of(query).count("coins_markets_raw.parquet") == 1


def test_executive_summary_scans_only_two_price_dates(
    relations, sample_folder, plan_of
):
    plan = plan_of(reports.portfolio_executive_summary(relations.spark, sample_folder))
    price_scans = re.findall(r"FileScan parquet \[coin_id#\d+,price_ts_ms.*", plan)
    assert price_scans and all(
        re.search(r"In\(price_date, \[[\d-]+,[\d-]+\]", scan) for scan in price_scans
    )
