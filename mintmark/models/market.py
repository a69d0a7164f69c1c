"""Gold market marts: latest performance per coin and daily market-wide aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by

from mintmark.functions.keys import surrogate_key
from mintmark.functions.money import PERCENT, pct_change, to_local
from mintmark.models.facts import COIN_DATE_WINDOW, reporting_rates
from mintmark.operators.basics import max_value_subquery
from mintmark.operators.joins import explode_variants
from mintmark.operators.median import compute_daily_median

RETURN_HORIZONS = (7, 30, 90)
VOLATILITY_ROWS = 30


def latest_performance(prices: DataFrame) -> DataFrame:
    """Return the latest price fact row for each coin, with trailing returns and volatility.

    Horizons are measured in rows, so date gaps extend the lookback period. Only the latest values are needed, so rows
    are ranked by descending date and aggregated instead of computing rolling statistics for every day. The latest
    market cap and volume are aggregated separately, map-side, which keeps those columns out of the window's shuffle.
    """
    ranked = prices.selectExpr(
        "*", f"row_number() OVER ({COIN_DATE_WINDOW} DESC) - 1 AS rows_back"
    )

    def value_at_lag(column: str, lag: int) -> str:
        return f"max({column}) FILTER (WHERE rows_back = {lag})"

    volatility_expr = (
        f"stddev_samp(daily_return_pct) FILTER (WHERE rows_back < {VOLATILITY_ROWS})"
    )
    latest_metrics = prices.groupBy(expr("coin_id AS coin")).agg(
        *(
            max_by(name, "price_date").alias(name)
            for name in ("market_cap_usd", "total_volume_usd")
        )
    )
    trailing_metrics = ranked.groupBy("coin_id").agg(
        expr("max(price_date) AS as_of_date"),
        expr(f"{value_at_lag('price_usd', 0)} AS latest_price_usd"),
        expr(f"{value_at_lag('daily_return_pct', 0)} AS return_1d_pct"),
        *(
            pct_change(
                value_at_lag("price_usd", 0), value_at_lag("price_usd", horizon)
            ).alias(f"return_{horizon}d_pct")
            for horizon in RETURN_HORIZONS
        ),
        expr(f"try_cast({volatility_expr} AS {PERCENT}) AS volatility_30d_pct"),
        expr("count(*) AS days_of_history"),
    )
    return trailing_metrics.join(latest_metrics, expr("coin_id <=> coin")).drop("coin")


def coin_performance(
    prices: DataFrame,
    snapshots: DataFrame,
    rates: DataFrame,
    coins: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Return each coin's latest price, trailing returns, volatility and market cap rank in every currency.

    All coins are converted at the exchange rates of the latest market-wide price date, even if their own last price
    is older.
    """
    ranks = snapshots.groupBy("coin_id").agg(
        expr("max_by(market_cap_rank, snapshot_ts) AS market_cap_rank")
    )
    coin_attributes = coins.selectExpr(
        "coin_id", "symbol", "name AS coin_name", "is_active"
    )
    latest_rates = (
        reporting_rates(rates, currencies)
        .where(col("price_date") == max_value_subquery(prices, "price_date"))
        .select("currency_key", "currency_code", "currency_name", "rate_to_usd")
    )
    coin_metrics = (
        latest_performance(prices)
        .join(ranks, "coin_id", "left")
        .join(coin_attributes, "coin_id", "left")
    )
    return explode_variants(coin_metrics, latest_rates).select(
        surrogate_key("coin_id").alias("coin_key"),
        "currency_key",
        "coin_id",
        "symbol",
        "coin_name",
        "is_active",
        "as_of_date",
        "currency_code",
        "currency_name",
        "latest_price_usd",
        to_local("latest_price_usd").alias("latest_price_local"),
        "market_cap_usd",
        "market_cap_rank",
        to_local("market_cap_usd").alias("market_cap_local"),
        "total_volume_usd",
        "return_1d_pct",
        *(f"return_{horizon}d_pct" for horizon in RETURN_HORIZONS),
        "volatility_30d_pct",
        "days_of_history",
        "rate_to_usd",
    )


def market_overview(
    prices: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Aggregate market metrics by day and currency: totals, mean and median return, breadth, top gainer and loser.

    Ties for top gainer and top loser are broken by the lowest ``coin_id``.
    """
    return_filter = "FILTER (WHERE daily_return_pct IS NOT NULL)"
    daily_stats = prices.groupBy("price_date").agg(
        expr("count(*) AS tracked_coins"),
        expr("try_sum(market_cap_usd) AS total_market_cap_usd"),
        expr("try_sum(total_volume_usd) AS total_volume_usd"),
        expr("try_divide(sum(daily_return_pct), count(daily_return_pct)) AS mean"),
        expr("count_if(daily_return_pct > 0) AS advancing_coins"),
        expr("count_if(daily_return_pct < 0) AS declining_coins"),
        expr(
            f"min(struct(-daily_return_pct, coin_id, daily_return_pct)) {return_filter} AS gainer"
        ),
        expr(f"min(struct(daily_return_pct, coin_id)) {return_filter} AS loser"),
    )
    with_median = daily_stats.join(
        compute_daily_median(prices, "price_date", "daily_return_pct"),
        "price_date",
        "left",
    )
    return with_median.join(reporting_rates(rates, currencies), "price_date").select(
        "date_key",
        "price_date",
        "currency_key",
        "currency_code",
        "currency_name",
        "tracked_coins",
        "total_market_cap_usd",
        to_local("total_market_cap_usd").alias("total_market_cap_local"),
        "total_volume_usd",
        to_local("total_volume_usd").alias("total_volume_local"),
        expr("double(mean) AS avg_daily_return_pct"),
        expr("double(median) AS median_daily_return_pct"),
        "advancing_coins",
        "declining_coins",
        expr("gainer.coin_id AS top_gainer_coin_id"),
        expr("gainer.daily_return_pct AS top_gainer_return_pct"),
        expr("loser.coin_id AS top_loser_coin_id"),
        expr("loser.daily_return_pct AS top_loser_return_pct"),
        "rate_to_usd",
        "is_filled_rate",
    )
