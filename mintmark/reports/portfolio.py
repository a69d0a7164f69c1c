"""Portfolio reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr, try_sum

from mintmark.functions.money import percent_of, round_for_display
from mintmark.models.portfolio import latest_positions
from mintmark.operators.joins import join_lookup
from mintmark.operators.versions import deduplicate_by_key
from mintmark.plans.relations import PRICE_FACT, RATE_FACT, Relations
from mintmark.settings import BASE_CURRENCY


def _get_latest_totals(gold: Relations) -> DataFrame:
    """Return the latest summary row per currency. Rates are forward-filled indefinitely, so all rows share one date."""
    return deduplicate_by_key(
        gold["mart_portfolio_summary"], ["currency_code"], ["price_date"]
    )


def current_value(gold: Relations) -> DataFrame:
    """Report the portfolio's latest value and unrealized P&L in each currency."""
    return (
        _get_latest_totals(gold)
        .select(
            "currency_code",
            round_for_display("total_value_local").alias("value"),
            round_for_display("total_unrealized_pnl_pct").alias("pnl_pct"),
            "holdings_count",
        )
        .orderBy("currency_code")
    )


def executive_summary(gold: Relations) -> DataFrame:
    """Report the portfolio's latest value, cost basis, unrealized P&L and daily change in each currency."""
    return (
        _get_latest_totals(gold)
        .select(
            expr("price_date AS as_of_date"),
            "currency_code",
            "currency_name",
            "holdings_count",
            round_for_display("total_value_local").alias("portfolio_value"),
            round_for_display("total_cost_basis_local").alias("cost_basis"),
            round_for_display("total_unrealized_pnl_local").alias("unrealized_pnl"),
            round_for_display("total_unrealized_pnl_pct").alias("unrealized_pnl_pct"),
            round_for_display("day_over_day_change_pct").alias(
                "day_over_day_change_pct"
            ),
            expr("has_filled_rate AS fx_rate_forward_filled"),
        )
        .orderBy("currency_code")
    )


def currency_exposure(gold: Relations) -> DataFrame:
    """Report the portfolio's latest value and the FX rate used for each currency, base currency first."""
    totals_with_rates = (
        _get_latest_totals(gold)
        .join(
            gold[RATE_FACT].select("date_key", "currency_key", "rate_to_usd"),
            ["date_key", "currency_key"],
        )
        .join(gold["dim_currency"].select("currency_key", "is_base"), "currency_key")
    )
    return totals_with_rates.select(
        "currency_code",
        "currency_name",
        "is_base",
        round_for_display("rate_to_usd", 6).alias("fx_rate_to_usd"),
        round_for_display("total_value_local").alias("portfolio_value_local"),
        round_for_display("total_cost_basis_local").alias("cost_basis_local"),
        round_for_display("total_unrealized_pnl_local").alias("unrealized_pnl_local"),
        round_for_display("total_unrealized_pnl_pct").alias("unrealized_pnl_pct"),
        expr("has_filled_rate AS is_rate_carried_forward"),
    ).orderBy(desc("is_base"), "currency_code")


def allocation(gold: Relations) -> DataFrame:
    """Report each lot's latest USD value, unrealized P&L and portfolio weight, largest first."""
    positions = latest_positions(
        gold["portfolio_holdings"], gold[PRICE_FACT], gold[RATE_FACT]
    )
    coin_lookup = gold["dim_coin"].selectExpr("coin_id", "symbol", "name AS coin_name")
    enriched_positions = join_lookup(positions, coin_lookup, "coin_id").withColumn(
        "total", positions.agg(try_sum("position_value_usd")).scalar()
    )
    amount_columns = (
        "price_usd",
        "position_value_usd",
        "cost_basis_usd",
        "unrealized_pnl_usd",
        "unrealized_pnl_pct",
    )
    return enriched_positions.orderBy(desc_nulls_last("position_value_usd")).select(
        "holding_id",
        "symbol",
        "coin_name",
        round_for_display("quantity", 4).alias("quantity_held"),
        "acquired_date",
        *(round_for_display(name).alias(name) for name in amount_columns),
        percent_of("position_value_usd", "total").alias("allocation_pct"),
    )


def trajectory(gold: Relations) -> DataFrame:
    """Report the portfolio's daily USD value with moving averages, running peak and drawdown, newest first."""

    def trailing_window_sql(window_size: int | None) -> str:
        preceding_rows = window_size - 1 if window_size else "UNBOUNDED"
        return f"OVER (PARTITION BY currency_code ORDER BY price_date ROWS {preceding_rows} PRECEDING)"

    def moving_average_sql(window_size: int) -> str:
        # Minimize the divisor's precision: a wider decimal leaves fewer integer digits in Spark's result type.
        count_sql = f"CAST(count(total_value_usd) {trailing_window_sql(window_size)} AS decimal({len(str(window_size))},0))"
        return f"try_divide(try_sum(total_value_usd) {trailing_window_sql(window_size)}, {count_sql})"

    daily_totals = gold["mart_portfolio_summary"].where(
        f"currency_code = '{BASE_CURRENCY}'"
    )
    rolling_metrics = daily_totals.selectExpr(
        "*",
        f"{moving_average_sql(7)} AS week",
        f"{moving_average_sql(30)} AS month",
        f"max(total_value_usd) {trailing_window_sql(None)} AS peak",
    )
    return rolling_metrics.select(
        "price_date",
        round_for_display("total_value_usd").alias("portfolio_value_usd"),
        round_for_display("total_cost_basis_usd").alias("cost_basis_usd"),
        round_for_display("total_unrealized_pnl_usd").alias("unrealized_pnl_usd"),
        round_for_display("total_unrealized_pnl_pct").alias("unrealized_pnl_pct"),
        round_for_display("day_over_day_change_pct").alias("dod_return_pct"),
        round_for_display("week").alias("ma_7d_usd"),
        round_for_display("month").alias("ma_30d_usd"),
        round_for_display("peak").alias("all_time_high_usd"),
        percent_of("try_subtract(total_value_usd, peak)", "peak").alias("drawdown_pct"),
    ).orderBy(desc("price_date"))
