"""Test analytics with no reference SQL: approximations against error bounds and models against held-out data."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from mintmark.analytics import forecasts, queries, segments
from mintmark.execution import create_literal_dataframe
from mintmark.functions import growth
from mintmark.plans.relations import PRICE_FACT, Relations
from tests.markets import awkward_market
from tests.support import (
    day,
    load,
    make_lot,
    price,
    collect_sorted_rows,
    make_snapshot,
    write_inputs,
)

DAYS = [day("2024-02-29") - timedelta(days=days_ago) for days_ago in range(89, -1, -1)]


def generate_random_walks(num_coins: int, seed: int) -> dict[str, dict]:
    """Generate prices by coin and date. Volatility varies, and some series start late, end early or have gaps."""
    rng = np.random.default_rng(seed)
    walks = {}
    for coin_index in range(num_coins):
        prices = 100 * np.exp(
            np.cumsum(rng.normal(scale=rng.uniform(0.005, 0.08), size=len(DAYS)))
        )
        start, end = rng.choice([0, 0, 40]), rng.choice([90, 90, 45])
        walks[f"coin-{coin_index}"] = {
            DAYS[n]: round(prices[n], 6)
            for n in range(start, end)
            if rng.random() > 0.03
        }
    return walks


def make_price_history(walks: dict[str, dict]) -> list[dict]:
    return [
        price(coin, price_date, usd, market_cap_usd=round(usd * 3 ** (coin_index % 17)))
        for coin_index, (coin, walk) in enumerate(walks.items())
        for price_date, usd in walk.items()
    ]


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write an input folder with 300 regular coins, one pegged coin and one whose price rounds to zero."""
    walks = generate_random_walks(300, seed=1) | {
        "pegged": dict.fromkeys(DAYS, 1),
        "dust": dict.fromkeys(DAYS, 1e-9),
    }
    return write_inputs(
        tmp_path_factory.mktemp("market"),
        load_ledger=[load()],
        coin_market_chart_raw=make_price_history(walks),
    )


@pytest.fixture(scope="module")
def fact(spark, market):
    return Relations.of_folder(spark, market)[PRICE_FACT]


@pytest.fixture(scope="module")
def returns(fact) -> list[tuple]:
    return collect_sorted_rows(
        fact.selectExpr("coin_id", "price_date", "double(daily_return_pct)")
    )


def assert_rank_within(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    sorted_values, count = sorted(values), len(values)
    min_rank = math.floor((quantile - rank_error) * count)
    max_rank = math.ceil((quantile + rank_error) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def test_approx_market_overview_is_within_error_bounds(spark, market, returns):
    estimates = collect_sorted_rows(queries.approx_market_overview(spark, market))
    assert [row[0] for row in estimates] == DAYS
    for as_of, coin_count, trailing_coin_count, count, median in estimates:
        daily_returns = [
            return_pct for _, price_date, return_pct in returns if price_date == as_of
        ]
        non_null_returns = [
            return_pct for return_pct in daily_returns if return_pct is not None
        ]
        assert coin_count == pytest.approx(len(daily_returns), rel=0.05, abs=2)
        trailing_coins = {
            coin
            for coin, price_date, _ in returns
            if 0 <= (as_of - price_date).days < 30
        }
        assert trailing_coin_count == pytest.approx(
            len(trailing_coins), rel=0.05, abs=2
        )
        assert (count, median is None) == (len(non_null_returns), not non_null_returns)
        if non_null_returns:
            assert_rank_within(median, non_null_returns, 0.5, 0.01)


def test_approx_return_quantiles_are_within_error_bounds(spark, market, returns):
    returns_by_period = defaultdict(list)
    for _, price_date, return_pct in returns:
        if return_pct is not None:
            returns_by_period[f"{price_date:%Y-%m}"].append(return_pct)
            returns_by_period["all"].append(return_pct)
    estimates = collect_sorted_rows(queries.approx_return_quantiles(spark, market))
    assert [row[:2] for row in estimates] == [
        (name, p)
        for name in sorted(returns_by_period)
        for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for period, percentile, count, estimate in estimates:
        assert count == len(returns_by_period[period])
        assert_rank_within(estimate, returns_by_period[period], percentile / 100, 0.001)


def test_daily_growth_solves_irr_equation_for_extreme_inputs(spark, tmp_path):
    purchases = {
        "plain": [(1, 100, 30), (1, 100, 30), (2, 150, 400), (1, 90, 1)],
        "even": [(1, 100, 5), (1, 100, 50)],
        "soared": [("1e19", "1e-18", 1), ("1e19", "1e-18", 9000)],
        "crashed": [("1e-18", "1e19", 1), ("1e-18", "1e19", 9000)],
        "lopsided": [("1e9", "1e10", 1), (1, "1e-9", 3000)],
    }
    excluded_lots = [
        make_lot(0, "plain", -1, DAYS[0], 1),
        make_lot(0, "plain", 1, DAYS[0], 0),
        make_lot(0, "plain", 1, DAYS[-1], 1),
    ]
    holdings = [
        make_lot(0, coin.upper(), quantity, DAYS[-1] - timedelta(days=days_held), cost)
        for coin, lots in purchases.items()
        for quantity, cost, days_held in lots
    ]
    history = [price(coin, DAYS[-1], 100) for coin in purchases]
    folder = write_inputs(
        tmp_path,
        load_ledger=[load()],
        coin_market_chart_raw=history,
        portfolio_holdings=holdings + excluded_lots,
    )
    results = {
        row.coin_id: row
        for row in queries.money_weighted_return(spark, folder).collect()
    }
    assert results.keys() == purchases.keys()
    for coin, lots in purchases.items():
        market_value = sum(float(quantity) * 100 for quantity, _, _ in lots)
        compounded_cost = sum(
            float(cost) * results[coin].daily_growth ** days_held
            for _, cost, days_held in lots
        )
        assert (
            results[coin].lots,
            results[coin].value_usd,
            compounded_cost,
        ) == pytest.approx((len(lots), market_value, market_value), rel=1e-9, abs=0)
    assert results["even"].daily_growth == 1


def test_volatility_backtest_matches_ols_and_beats_mean_baseline(
    warehouse, fact, returns
):
    split_date = day("2024-02-01")
    returns_by_coin = defaultdict(list)
    for coin, price_date, return_pct in returns:
        returns_by_coin[coin].append(
            (price_date, np.nan if return_pct is None else return_pct)
        )
    training, held_out_by_key = [], {}
    for coin, rows in returns_by_coin.items():
        daily_returns = np.array([return_pct for _, return_pct in rows])
        for n in range(6, len(rows) - 7):
            if not np.isnan(daily_returns[n - 6 : n + 8]).any():
                windows = (
                    daily_returns[n - 6 : n + 1],
                    daily_returns[max(n - 29, 0) : n + 1],
                    daily_returns[n + 1 : n + 8],
                )
                example = [
                    1,
                    *(np.log1p(np.nanstd(window, ddof=1)) for window in windows),
                ]
                if rows[n + 7][0] < split_date:
                    training.append(example)
                if rows[n][0] >= split_date:
                    held_out_by_key[coin, rows[n][0]] = example
    training = np.array(training)
    held_out = np.array([held_out_by_key[key] for key in sorted(held_out_by_key)])
    weights = np.linalg.lstsq(training[:, :3], training[:, 3])[0]

    predictions = collect_sorted_rows(
        forecasts.backtest_volatility(warehouse, fact, split_date)
    )
    assert [row[:2] for row in predictions] == sorted(held_out_by_key)
    np.testing.assert_allclose(
        np.log1p([float(row[2]) for row in predictions]), held_out[:, 3], atol=1e-6
    )
    np.testing.assert_allclose(
        np.log1p([row[3] for row in predictions]),
        (held_out[:, :3] @ weights).clip(0),
        atol=1e-6,
    )
    msle = (
        warehouse.table("models", "volatility_error")
        .read()
        .first()
        .mean_squared_log_error
    )
    assert msle < held_out[:, 3].var() / 2


def assert_tight_and_stable(assignments: list[tuple]) -> None:
    features = np.array(
        [
            (float(return_pct), math.log1p(volatility), math.log(market_cap))
            for _, return_pct, volatility, market_cap, _ in assignments
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[-1] for row in assignments]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.7 * (features**2).sum()
    )


@pytest.mark.parametrize("seed", range(3))
def test_segments_converge_for_pegged_coins_with_extreme_outlier(spark, seed):
    rng = np.random.default_rng(seed)
    pegged_rows = [
        (str(n), rng.normal(0, 0.1), rng.uniform(0.01, 0.1), rng.uniform(1e9, 2e9))
        for n in range(150)
    ]
    schema = "coin_id string, return_30d_pct double, volatility_30d_pct double, market_cap_usd double"
    profiles_df = create_literal_dataframe(
        spark, [*pegged_rows, ("tenfold", 900.0, 160.0, 1e4)], schema
    )
    assert_tight_and_stable(
        collect_sorted_rows(
            segments.assign_segments(profiles_df, segments.fit_segments(profiles_df))
        )
    )


def test_segments_are_compact_stable_and_reproducible_from_saved_model(warehouse, fact):
    assignments = collect_sorted_rows(segments.segment_coins(warehouse, fact))
    assert_tight_and_stable(assignments)
    model_df = warehouse.table("models", "risk_segments").read()
    assert (
        collect_sorted_rows(
            segments.assign_segments(segments.risk_profiles(fact), model_df)
        )
        == assignments
    )


def test_flags_injected_anomalies_but_not_legitimate_price_moves(spark, tmp_path):
    walks = generate_random_walks(100, seed=2)
    rng = np.random.default_rng(3)
    original_prices = {}
    for coin, walk in list(walks.items())[:60]:
        price_date = list(walk)[rng.choice([0, -1, rng.integers(len(walk))])]
        original_prices[coin, price_date] = walk[price_date]
        walk[price_date] = round(
            walk[price_date] * rng.choice([0.01, 0.1, 10, 1000]), 9
        )
    walks["repriced"] = {
        price_date: 1 if price_date < DAYS[50] else 10 for price_date in DAYS
    }
    walks["squeezed"] = dict.fromkeys(DAYS, 1) | {DAYS[70]: 10}
    walks["spiked"] = dict.fromkeys(DAYS, 1) | {DAYS[70]: 3}
    walks["newborn"] = {DAYS[-2]: 1, DAYS[-1]: 10}
    snapshots = [make_snapshot("squeezed", str(DAYS[70]), "9.5")]
    folder = write_inputs(
        tmp_path,
        load_ledger=[load()],
        coin_market_chart_raw=make_price_history(walks),
        coins_markets_raw=snapshots,
    )

    anomalies = {
        (row.coin_id, row.price_date): row
        for row in queries.price_anomaly_detection(spark, folder).collect()
    }
    assert {key: row.finding for key, row in anomalies.items()} == dict.fromkeys(
        original_prices, "slipped_decimal"
    ) | {("spiked", DAYS[70]): "spike"}
    assert {
        key: anomalies[key].suggested_price_usd for key in original_prices
    } == pytest.approx(original_prices)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_market_overview,
        queries.approx_return_quantiles,
        queries.money_weighted_return,
        queries.volatility_forecast,
        queries.coin_risk_segments,
        queries.price_anomaly_detection,
    ],
)
def test_edge_cases_return_finite_values_and_empty_input_returns_no_rows(
    spark, tmp_path, query
):
    rows = collect_sorted_rows(
        query(spark, write_inputs(tmp_path / "awkward", **awkward_market()))
    )
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert collect_sorted_rows(query(spark, write_inputs(tmp_path / "empty"))) == []


def test_daily_growth_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(growth, "_MOST_STEPS", 1)
    payments_df = spark.sql(
        "SELECT array(struct(1D cost, 1 days), struct(1D cost, 2 days)) payments, 6D value"
    )
    with pytest.raises(PySparkException, match="has not settled"):
        payments_df.select(growth.daily_growth("payments", "value")).collect()
