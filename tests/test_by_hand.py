"""Test queries against hand-calculated values, using 32 days of synthetic market data ending on 2024-02-29.

``seesaw`` alternates between 100 and 200, giving returns of +100% and -50%. ``mirror`` does the opposite, ``flat``
stays at 1 with three times the market cap of ``seesaw``, and ``gappy`` has only four prices.
"""

from datetime import timedelta
from decimal import Decimal

import pytest

from mintmark.analytics import queries as analytics
from mintmark.execution import create_literal_dataframe
from mintmark.models import queries as models
from mintmark.plans import queries as plans
from mintmark.plans.relations import Relations
from mintmark.quality import queries as quality
from mintmark.reports import market
from mintmark.reports import queries as reports
from tests.support import (
    day,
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

DAYS = [day("2024-01-29") + timedelta(days=offset) for offset in range(32)]
GAPPY = {"2024-01-29": 10, "2024-02-05": 20, "2024-02-20": 5, "2024-02-25": 15}
# Sample standard deviations: 75 x sqrt(30 / 29) for 15 pairs of +100 and -50; sqrt(19375) for +100, -75 and +200.
SEESAW_VOLATILITY = Decimal("76.282144")
GAPPY_VOLATILITY = Decimal("139.194109")


def feb(day_of_month: int):
    return day(f"2024-02-{day_of_month:02}")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    history = [
        price("gappy", price_date, price_usd) for price_date, price_usd in GAPPY.items()
    ]
    for offset, price_date in enumerate(DAYS):
        history += [
            price(
                "seesaw",
                price_date,
                (100, 200)[offset % 2],
                market_cap_usd=1000,
                total_volume_usd=1,
            ),
            price("mirror", price_date, (200, 100)[offset % 2]),
            price("flat", price_date, 1, market_cap_usd=3000),
        ]
    history += [
        price("gappy", feb(5), 19, _ingested_at="2024-01-01"),
        price("gappy", feb(6), 7, _load_id="failed"),
        price("gappy", feb(7), None),
        *[price(" GAPPY", feb(8), 0)] * 3,
        price("gappy", "2024-03-01", 99),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("by-hand"),
        load_ledger=[load(), load("failed", status=1), load("empty")],
        coin_market_chart_raw=history,
        coins_markets_raw=[
            make_snapshot("seesaw", "2024-02-29T01:00", 500),
            make_snapshot("seesaw", "2024-02-29T02:00", 210),
            make_snapshot("flat", "2024-02-29T02:00", "1.051"),
            make_snapshot("unpriced", "2024-02-29T02:00", 3),
        ],
        fx_rates_raw=[
            rate("EUR", feb(2), "0.5"),
            rate("EUR", feb(27), "0.75"),
            rate("EUR", feb(28), 9, _load_id="x"),
        ],
        portfolio_holdings=[
            make_lot(1, "seesaw", 2, feb(10), 100),
            make_lot(2, "gappy", 1, "2024-01-01", 1),
            make_lot(3, "gappy", 1, feb(26), 1),
            make_lot(4, "mirror", 1, feb(1), 1),
            make_lot(5, "unpriced", 1, feb(1), 1),
            make_lot(6, "flat", None, feb(9), 1),
        ],
        tracked_lists=[
            {"list_id": 1, "kind": "coins", "entries": " SEESAW,,gappy,new"},
            {"list_id": 2, "kind": "currencies", "entries": "eur,jpy"},
        ],
        market_responses=[
            make_response(
                1,
                '[{"ath":1}, {"ath":2.0}, {"ath":"2.5"}, {"ath":"many"}, {"ath":null}, {}]',
            )
        ],
    )


@pytest.fixture
def rows(spark, folder):
    """Return a helper that collects a query's filtered, sorted rows, with doubles rounded to nine decimal places."""

    def run_query(query, condition: str = "true", *columns: str) -> list[tuple]:
        result_rows = collect_sorted_rows(
            query(spark, folder).where(condition), *columns
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        ]

    return run_query


def test_coin_performance(rows):
    return_columns = (
        "return_1d_pct",
        "return_7d_pct",
        "return_30d_pct",
        "return_90d_pct",
    )
    columns = (
        "coin_id",
        "latest_price_local",
        *return_columns,
        "volatility_30d_pct",
        "days_of_history",
    )
    assert rows(models.mart_coin_performance, "currency_code = 'EUR'", *columns) == [
        ("flat", 0.75, 0, 0, 0, None, 0, 32),
        ("gappy", 11.25, 200, None, None, None, GAPPY_VOLATILITY, 4),
        ("mirror", 75, -50, -50, 0, None, SEESAW_VOLATILITY, 32),
        ("seesaw", 150, 100, 100, 0, None, SEESAW_VOLATILITY, 32),
    ]


def test_ranking_reports_days_since_first_price_for_coins_without_snapshots(rows):
    assert rows(
        reports.coin_return_ranking, "true", "symbol", "days_since_first_price"
    ) == [(None, 32), (None, 32), ("FLAT", 32), ("SEESAW", 32)]


@pytest.fixture
def performers(spark) -> Relations:
    """Return relations for coins with a volatility of 10 and 30-day returns at the tier boundaries."""
    returns = {
        "a": "20",
        "b": "19.999999",
        "c": "5",
        "d": "5",
        "e": "4.999999",
        "f": "0",
        "g": "-0.000001",
    }
    mart_df = create_literal_dataframe(
        spark, list(returns.items()), "coin_id string, gain string"
    ).selectExpr(
        "coin_id",
        "coin_id AS symbol",
        "coin_id AS coin_name",
        "explode(array('USD', 'IDR')) AS currency_code",
        "CAST(gain AS decimal(18,6)) AS return_30d_pct",
        "CAST(10 AS decimal(18,6)) AS volatility_30d_pct",
        "1.005 AS latest_price_local",
        "if(coin_id = 'a', 89, 90) AS days_of_history",
    )
    return Relations(spark, {"mart_coin_performance": mart_df}.get, feb(29))


def test_momentum_tiers_use_unrounded_ratio(performers):
    tiers = collect_sorted_rows(
        market.momentum_tiers(performers),
        "coin_id",
        "return_to_risk_ratio_30d",
        "risk_adjusted_tier",
    )
    assert [ratio for _, ratio, _ in tiers] == [2, 2, 0.5, 0.5, 0.5, 0, 0]
    assert [tier.split()[0] for *_, tier in tiers] == [
        "Strong",
        *["Moderate"] * 3,
        *["Neutral"] * 2,
        "Underperformer",
    ]


def test_best_returns_requires_90_days_of_history_and_breaks_ties_by_lowest_id(
    performers,
):
    top_coins = market.best_returns(performers, count=2).collect()
    assert [(row.coin_id, row.price_idr) for row in top_coins] == [
        ("b", Decimal("1.01")),
        ("c", Decimal("1.01")),
    ]


def test_rolling_performance(rows):
    # Four returns of +100 and three of -50 have a sample variance of 45000 / 7.
    assert rows(
        analytics.rolling_coin_performance,
        "coin_id = 'seesaw' AND price_date = '2024-02-05'",
    ) == [
        (
            "seesaw",
            feb(5),
            100,
            None,
            None,
            Decimal("80.178373"),
            round(1100 / 7, 9),
            150,
        )
    ]


def test_calendar_returns(rows):
    actual = rows(
        analytics.calendar_trailing_returns,
        "coin_id = 'gappy'",
        "horizon_days",
        "base_date",
        "return_pct",
    )
    assert actual == [(7, feb(5), -25), (30, None, None), (90, None, None)]


def test_drawdowns(rows):
    assert rows(analytics.coin_max_drawdown, "coin_id != 'mirror'") == [
        ("flat", 0, None, None, None, 0),
        ("gappy", -75, feb(5), feb(20), None, -25),
        ("seesaw", -50, *DAYS[1:4], 0),
    ]


def test_monthly_ohlc_bars(rows):
    assert rows(analytics.monthly_coin_returns, "coin_id = 'seesaw'") == [
        ("seesaw", "SEESAW", 2024, 1, 3, 100, 200, 100, 100, 3, None, None),
        ("seesaw", "SEESAW", 2024, 2, 29, 200, 200, 100, 200, 29, 8, 100),
    ]


def test_market_dominance_and_market_cap_index(rows):
    assert rows(analytics.market_dominance, "price_date = '2024-02-05'") == [
        (feb(5), 1, "flat", 3000, 75, 75),
        (feb(5), 2, "seesaw", 1000, 25, 100),
    ]
    assert rows(analytics.market_cap_index)[:3] == [
        (DAYS[0], 0, None, 100),
        (DAYS[1], 2, 25, 125),
        (DAYS[2], 2, -12.5, 109.375),
    ]


def test_market_betas_and_leader_correlations(rows):
    assert rows(analytics.coin_market_beta) == [
        ("flat", 31, 0, 0, None),
        ("mirror", 31, 50, -4, 1),
        ("seesaw", 31, 0, 4, 1),
    ]
    assert rows(analytics.leader_correlations) == [
        ("flat", "seesaw", 31, None),
        ("mirror", "flat", 31, None),
        ("mirror", "seesaw", 31, -1),
        ("seesaw", "flat", 31, None),
    ]


def test_tracked_snapshots_and_fetch_windows(rows):
    assert rows(
        analytics.tracked_snapshots_local,
        "true",
        "currency_code",
        "rate_date",
        "price_local",
    ) == [("EUR", feb(27), 157.5), ("EUR", feb(27), 375), *[("JPY", None, None)] * 2]
    assert rows(plans.fetch_window_plan) == [
        ("coins", "gappy", 2, feb(25), 5),
        ("coins", "new", 2, None, 365),
        ("coins", "seesaw", 2, feb(29), 2),
        ("currencies", "EUR", 7, feb(27), 7),
        ("currencies", "JPY", 7, None, 365),
    ]


def test_pnl_is_attributed_to_price_and_fx(rows):
    assert rows(analytics.pnl_fx_attribution) == [
        ("seesaw", "EUR", 1, 50, 300, 150, 100),
        ("seesaw", "USD", 1, 100, 400, 300, 0),
    ]


def test_trend_forecast_extrapolates_exponential_growth(spark, tmp_path):
    history = [price("a", feb(n), 2 ** (n - 15)) for n in range(15, 30) if n != 20]
    history += [price("too short", feb(n), 1) for n in range(17, 30)]
    input_dir = write_inputs(
        tmp_path, load_ledger=[load()], coin_market_chart_raw=history
    )
    forecasts = [
        row[2:]
        for row in collect_sorted_rows(analytics.price_trend_forecast(spark, input_dir))
    ]
    assert forecasts == [pytest.approx((14, 2, 2**power)) for power in range(15, 22)]


def test_landed_key_load_and_numeric_coercion_audits(rows):
    assert rows(quality.check_landed_keys) == [
        ("coin_market_chart_raw", 107, 104, 2, 1, 3),
        ("coins_markets_raw", 4, 4, 0, 0, 1),
        ("fx_rates_raw", 3, 3, 0, 0, 1),
    ]
    assert [row[:5] for row in rows(quality.load_audit)] == [
        ("1", "completed", 4, 106, 2),
        ("empty", "completed", 0, 0, 0),
        ("failed", "failed", 0, 1, 0),
        ("x", "unlisted", 0, 0, 1),
    ]
    assert rows(quality.numeric_coercion_audit, "field_name IN ('ath', 'atl')") == [
        ("ath", 2, 1, 2, 1),
        ("atl", 6, 0, 0, 0),
    ]


def test_restated_rejected_and_missing_prices(rows):
    assert [row[2:] for row in rows(quality.price_restatements)] == [
        (2, 19, 20, instant("2024-01-01"), instant("2024-01-31T02:00"))
    ]
    assert rows(quality.rejected_price_rows, "coin_id = 'gappy'") == [
        ("gappy", 11, 1, 1, 3, 1, 1, 4)
    ]
    assert rows(quality.price_history_gaps) == [
        ("gappy", DAYS[1], feb(4), 6),
        ("gappy", feb(6), feb(19), 14),
        ("gappy", feb(21), feb(24), 4),
    ]


def test_unvalued_holdings_and_fx_rate_coverage(rows):
    assert rows(quality.unvalued_holdings, "true", "holding_id", "reason") == [
        (2, "stale_price"),
        (3, "acquired_after_last_price"),
        (4, "not_in_dimension"),
        (5, "no_prices"),
        (6, "missing_field"),
    ]
    assert rows(quality.fx_rate_coverage) == [
        (code, 2, 26, 4, 24, 2) for code in ("EUR", "USD")
    ]


def test_price_reconciliation_allows_five_percent_tolerance(rows):
    assert rows(
        quality.snapshot_price_reconciliation, "true", "coin_id", "finding"
    ) == [
        ("flat", "mismatch"),
        ("mirror", "no_snapshot"),
        ("unpriced", "no_daily_price"),
    ]
