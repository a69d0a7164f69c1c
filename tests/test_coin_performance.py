"""Test that coin performance uses the price history but only the latest market cap and volume."""

from mintmark.execution import materialize
from mintmark.models import facts, market, silver
from tests.support import day, make_df, price, collect_sorted_rows, get_shuffle_columns


def test_price_history_shuffle_excludes_market_cap_and_volume(spark):
    history = [
        price("a", "2024-02-01", 1, market_cap_usd=9, total_volume_usd=9),
        price("a", "2024-02-02", 2, total_volume_usd=3),
        price(None, "2024-02-01", 4, market_cap_usd=5),
    ]
    daily_df = silver.daily_prices(
        make_df(spark, "coin_market_chart_raw", history), day("2024-03-01")
    )
    latest_df = market.latest_performance(
        materialize(facts.price_fact(daily_df), "prices")
    )
    assert [
        columns for columns in get_shuffle_columns(latest_df) if "price_date" in columns
    ] == [{"coin_id", "price_date", "price_usd", "daily_return_pct"}]
    assert collect_sorted_rows(
        latest_df, "coin_id", "latest_price_usd", "market_cap_usd", "total_volume_usd"
    ) == [
        (None, 4, 5, None),
        ("a", 2, None, 3),
    ]
