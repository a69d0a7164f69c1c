"""Portfolio analytics by coin: allocation, P&L attribution and money-weighted returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, when

from mintmark.functions.growth import daily_growth
from mintmark.models import portfolio
from mintmark.operators.basics import distinct_dates_subquery
from mintmark.operators.joins import forward_fill
from mintmark.settings import BASE_CURRENCY


def daily_allocation(
    holdings: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute each held coin's USD value, cost and portfolio weight on every valuation date."""
    valuation_dates = rates.where(f"quote_currency = '{BASE_CURRENCY}'").selectExpr(
        "rate_date AS price_date"
    )
    positions = portfolio.coin_positions(holdings, prices)
    daily_totals = positions.groupBy("price_date").agg(
        expr("coalesce(double(try_sum(value_usd)), sum(double(value_usd))) AS total")
    )
    # Safe to broadcast: the totals have one row per day, regardless of the number of coins and lots.
    with_total = positions.join(
        broadcast(daily_totals.join(valuation_dates, "price_date")), "price_date"
    )
    return with_total.selectExpr(
        *positions.columns,
        "try_divide(double(value_usd), total) * 100 AS allocation_pct",
    )


def profit_attribution(
    holdings: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Decompose the latest P&L per coin and currency into price and FX effects since purchase.

    Lots bought on the same day share FX rates, so they are pre-aggregated before the join fans out by currency. Lots
    with no value, no cost or no rate on or before the purchase date are excluded.
    """
    value = "double(position_value_usd)"
    cost = "double(cost_basis_usd)"
    purchases = (
        portfolio.latest_positions(holdings, prices, rates)
        .dropna(subset=["position_value_usd", "cost_basis_usd"])
        .groupBy("coin_id", "acquired_date", "price_date")
        .agg(
            expr("count(*) AS lots"),
            expr(f"sum({value}) AS value"),
            expr(f"sum({cost}) AS cost"),
            expr(
                f"sum(coalesce(double(unrealized_pnl_usd), {value} - {cost})) AS profit"
            ),
        )
    )
    daily_rates = rates.selectExpr(
        "rate_date", "quote_currency AS currency_code", "rate_to_usd"
    )
    purchase_dates = distinct_dates_subquery(holdings, "acquired_date")
    purchase_rates = forward_fill(
        daily_rates, "currency_code", "rate_date", purchase_dates, "acquired_date"
    )
    return (
        purchases.join(
            purchase_rates.selectExpr(
                "acquired_date", "currency_code", "rate_to_usd AS paid_at"
            ),
            "acquired_date",
        )
        .join(
            daily_rates.toDF("price_date", "currency_code", "valued_at"),
            ["price_date", "currency_code"],
        )
        .groupBy("coin_id", "currency_code")
        .agg(
            expr("sum(lots) AS lots"),
            expr("sum(cost * paid_at) AS cost_local"),
            expr("sum(value * valued_at) AS value_local"),
            expr("sum(profit * paid_at) AS price_effect"),
            expr("sum(value * try_subtract(valued_at, paid_at)) AS fx_effect"),
        )
    )


def money_weighted_growth(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Solve for the constant ``daily_growth`` factor that compounds each coin's lot costs to their latest value.

    Lots are pre-aggregated by purchase date, so each coin's equation has at most one term per calendar day.
    """
    valid_lots = portfolio.lots(holdings).where("quantity > 0 AND cost_basis_usd > 0")
    purchases = valid_lots.groupBy("coin_id", "acquired_date").agg(
        expr("count(*) AS lots"),
        expr("sum(double(quantity)) AS quantity"),
        expr("sum(double(cost_basis_usd)) AS cost"),
    )
    latest_prices = prices.groupBy("coin_id").agg(
        expr("max(price_date) AS as_of_date"),
        expr("double(max_by(price_usd, price_date)) AS price"),
    )
    cash_flows = (
        purchases.join(latest_prices, "coin_id")
        .where("acquired_date < as_of_date")
        .groupBy("coin_id", "as_of_date")
        .agg(
            expr("sum(lots) AS lots"),
            expr("sum(cost) AS cost_usd"),
            expr("sum(quantity * price) AS value_usd"),
            expr(
                "collect_list(struct(cost, datediff(as_of_date, acquired_date) AS days)) AS payments"
            ),
        )
    )
    growth_factor = when(expr("value_usd = cost_usd"), 1.0).otherwise(
        daily_growth("payments", "value_usd")
    )
    return cash_flows.withColumn("daily_growth", growth_factor).drop("payments")
