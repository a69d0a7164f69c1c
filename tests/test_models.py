"""Tests of models and reports against hand-calculated values, for edge cases the reference SQL cannot cover."""

from decimal import Decimal

import pytest

from mintmark.analytics.holdings import daily_allocation
from mintmark.plans.relations import MODELS, PRICE_FACT, RATE_FACT, Relations
from mintmark.reports import market, portfolio
from tests.markets import make_valid_market
from tests.support import (
    day,
    make_lot,
    price,
    rate,
    collect_sorted_rows,
    make_snapshot,
    write_inputs,
)


@pytest.fixture
def tidy_but(spark, tmp_path):
    """Return a factory that builds relations from the valid market dataset, with optional table overrides."""
    return lambda **overrides: Relations.of_folder(
        spark, write_inputs(tmp_path, **(make_valid_market() | overrides))
    )


def test_models_are_topologically_ordered_and_marts_read_only_gold():
    for position, (name, model) in enumerate(MODELS.items()):
        assert set(model.inputs) <= set(list(MODELS)[:position])
        assert not name.startswith("mart_") or {
            MODELS[source].layer for source in model.reads
        } == {"gold"}


def test_executive_summary_for_single_lot(tidy_but):
    assert collect_sorted_rows(portfolio.executive_summary(tidy_but())) == [
        (day("2024-02-29"), "EUR", "Euro", 1, 30, 5, 25, 500, 50, True),
        (day("2024-02-29"), "USD", "US Dollar", 1, 60, 10, 50, 500, 50, True),
    ]


def test_ignores_fx_rates_from_dates_without_prices(tidy_but):
    relations = tidy_but(
        coin_market_chart_raw=[price("a", f"2024-02-0{n}", 1) for n in (1, 2, 4)],
        fx_rates_raw=[
            rate("EUR", "2024-01-31", 7),
            rate("EUR", "2024-02-02", 2),
            rate("EUR", "2024-02-03", 3),
        ],
    )
    eur_rates_df = relations["stg_fx_rates_filled"].where("quote_currency = 'EUR'")
    expected = [(day("2024-02-02"), 2, False), (day("2024-02-04"), 2, True)]
    assert (
        collect_sorted_rows(eur_rates_df, "rate_date", "rate_to_usd", "is_filled")
        == expected
    )


def test_dim_date_ends_one_year_after_leap_day_and_uses_iso_weeks(tidy_but):
    days = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            tidy_but()["dim_date"], "date_key", "day_of_week", "day_name", "iso_week"
        )
    }
    assert (min(days), max(days), len(days)) == (20240227, 20250228, 368)
    assert (days[20241229], days[20241230]) == ((0, "Sunday", 52), (1, "Monday", 1))


def test_local_currency_totals_sum_rounded_lot_values(tidy_but):
    relations = tidy_but(
        portfolio_holdings=[make_lot(1, "a", "0.00000002", "2024-02-29", 0)] * 3
    )
    totals = collect_sorted_rows(
        relations["mart_portfolio_summary"],
        "holdings_count",
        "total_value_usd",
        "total_value_local",
    )
    assert totals == [
        (1, Decimal("0.0000018"), Decimal("0.0000015")),
        (1, Decimal("0.0000018"), Decimal("0.000003")),
    ]


def test_decimal_overflow_yields_null_without_dropping_rows(tidy_but):
    relations = tidy_but(
        coin_market_chart_raw=[
            price(coin, "2024-02-27", "9e11", market_cap_usd="9e19") for coin in "ab"
        ],
        portfolio_holdings=[
            *(make_lot(n, "a", "9e11", "2024-02-01", "9e19") for n in (1, 2)),
            make_lot(3, "a", 0, "2024-02-02", 1),
        ],
    )
    lots_df = relations["mart_portfolio_value_daily"].where(
        "currency_code = 'USD' AND holding_id = 1"
    )
    assert collect_sorted_rows(
        lots_df, "position_value_usd", "position_value_local", "unrealized_pnl_usd"
    ) == [(81 * 10**22, None, None)]
    summary = collect_sorted_rows(
        relations["mart_portfolio_summary"],
        "holdings_count",
        "total_value_usd",
        "total_cost_basis_usd",
    )
    assert summary == [(3, None, None)] * 2
    assert (
        collect_sorted_rows(
            relations["mart_market_overview"], "tracked_coins", "total_market_cap_usd"
        )
        == [(2, None)] * 2
    )
    allocation_df = daily_allocation(
        relations["portfolio_holdings"], relations[PRICE_FACT], relations[RATE_FACT]
    )
    assert collect_sorted_rows(allocation_df) == [
        (day("2024-02-27"), "a", 3, None, None, None)
    ]


def test_moving_averages_are_exact_for_large_portfolio_values(tidy_but):
    prices = {"2024-02-27": "100000000000", "2024-02-28": "100000000000.000001"}
    relations = tidy_but(
        coin_market_chart_raw=[
            price("a", price_date, price_usd)
            for price_date, price_usd in prices.items()
        ],
        portfolio_holdings=[make_lot(1, "a", "100000010000", "2024-02-01", 1)],
    )
    averages = collect_sorted_rows(portfolio.trajectory(relations), "ma_7d_usd")
    assert averages == [
        (Decimal("10000001000000000000000"),),
        (Decimal("10000001000000000050000.01"),),
    ]


def test_portfolio_reports_use_latest_valuation_date_when_prices_are_stale(tidy_but):
    relations = tidy_but(
        coin_market_chart_raw=[
            price("b", "2024-02-27", 1),
            price("a", "2024-02-28", 7),
            price("b", "2024-02-29", 1),
        ]
    )
    assert collect_sorted_rows(
        portfolio.allocation(relations), "position_value_usd", "allocation_pct"
    ) == [(14, 100)]
    assert (
        collect_sorted_rows(portfolio.executive_summary(relations), "as_of_date")
        == [(day("2024-02-28"),)] * 2
    )


def test_reports_have_expected_sort_order(tidy_but):
    ranks = {"a": 1000, "b": None, "c": 999, "d": 1}
    relations = tidy_but(
        coin_market_chart_raw=[
            price(coin, price_date, 1, market_cap_usd=ord(coin))
            for coin in ranks
            for price_date in ("2024-02-27", "2024-02-28")
        ],
        coins_markets_raw=[
            make_snapshot(
                coin, "2024-02-28", 1, market_cap_rank=rank, market_cap=ord(coin)
            )
            for coin, rank in ranks.items()
        ],
        portfolio_holdings=[
            make_lot(n, "a", quantity, "2024-02-01", 1)
            for n, quantity in enumerate([None, "1.001", "1.002"])
        ],
    )

    def collect_first_column(report) -> list:
        return [row[0] for row in report(relations).collect()]

    assert (
        collect_first_column(market.performance_table)
        == collect_first_column(market.liquidity)
        == ["d", "c", "b", "a"]
    )
    assert collect_first_column(market.coin_list) == ["d", "c", "a", "b"]
    assert collect_first_column(portfolio.allocation) == [2, 1, 0]
    assert collect_first_column(portfolio.currency_exposure) == ["USD", "EUR"]
    assert (
        collect_first_column(portfolio.trajectory)
        == collect_first_column(market.breadth)
        == [day("2024-02-28"), day("2024-02-27")]
    )
