"""Per-coin time series analytics. Each coin has one row per day, so the date range bounds window partition sizes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mintmark.functions.money import PERCENT, to_rounded_double, pct_change
from mintmark.models.facts import COIN_DATE_WINDOW
from mintmark.models.market import RETURN_HORIZONS, VOLATILITY_ROWS
from mintmark.operators.series import fading_mean

# EWMA decay factor: the weight of the previous day's variance. This is the standard value for daily returns.
VARIANCE_DECAY = 0.94


def trailing_window_sql(num_rows: int) -> str:
    """Return an OVER clause for a coin's trailing ``num_rows`` rows, including the current row."""
    return f"OVER ({COIN_DATE_WINDOW} ROWS {num_rows - 1} PRECEDING)"


def rolling_performance(price_fact: DataFrame) -> DataFrame:
    """Compute trailing returns, volatility and moving averages per coin and day. Windows count rows, not days."""
    rolling_metrics = price_fact.withColumn(
        "level", to_rounded_double("price_usd")
    ).selectExpr(
        "coin_id",
        "price_date",
        "level",
        *(
            f"lag(level, {horizon}) OVER ({COIN_DATE_WINDOW}) AS back_{horizon}"
            for horizon in RETURN_HORIZONS
        ),
        f"stddev_samp(double(daily_return_pct)) {trailing_window_sql(VOLATILITY_ROWS)} AS volatility",
        f"avg(double(price_usd)) {trailing_window_sql(7)} AS ma_7d_usd",
        f"avg(double(price_usd)) {trailing_window_sql(30)} AS ma_30d_usd",
    )
    return rolling_metrics.select(
        "coin_id",
        "price_date",
        *(
            pct_change(col("level"), col(f"back_{horizon}")).alias(
                f"return_{horizon}d_pct"
            )
            for horizon in RETURN_HORIZONS
        ),
        expr(f"try_cast(volatility AS {PERCENT}) AS volatility_30d_pct"),
        "ma_7d_usd",
        "ma_30d_usd",
    )


def calendar_returns(prices: DataFrame) -> DataFrame:
    """Compute each coin's latest return per calendar-day horizon, from the last price on or before its start."""
    prices_with_age = prices.selectExpr(
        "*", "datediff(max(price_date) OVER (PARTITION BY coin_id), price_date) AS age"
    )
    as_of_prices = prices_with_age.groupBy("coin_id").agg(
        *(
            expr(
                f"max(struct(price_date, price_usd)) FILTER (WHERE age >= {days}) AS back_{days}"
            )
            for days in (0, *RETURN_HORIZONS)
        )
    )
    stack_args = ", ".join(f"{days}, back_{days}" for days in RETURN_HORIZONS)
    base_prices = as_of_prices.selectExpr(
        "coin_id",
        "back_0.*",
        f"stack({len(RETURN_HORIZONS)}, {stack_args}) AS (horizon_days, base)",
    )
    return base_prices.selectExpr(
        "coin_id",
        "horizon_days",
        "price_date AS as_of_date",
        "price_usd",
        "base.price_date AS base_date",
        "base.price_usd AS base_price_usd",
    ).withColumn("return_pct", pct_change("price_usd", "base_price_usd"))


def max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates.

    Drawdowns are ranked by their decimal price-to-peak ratio so that equal drawdowns from different peaks tie. Ties
    are broken by the earliest date.
    """
    running_peak = f"max(struct(price_usd, -unix_date(price_date) AS earliness, price_date)) OVER ({COIN_DATE_WINDOW})"
    drawdown_struct = "struct(try_divide(price_usd, peak.price_usd) AS ratio, price_date, peak, drawdown_pct)"
    drawdowns = (
        prices.selectExpr(
            "coin_id", "price_date", "price_usd", f"{running_peak} AS peak"
        )
        .selectExpr(
            "*",
            "double(try_subtract(price_usd, peak.price_usd)) / double(peak.price_usd) * 100 AS drawdown_pct",
        )
        .selectExpr(
            "*",
            f"min(if(drawdown_pct < 0, {drawdown_struct}, NULL)) OVER (PARTITION BY coin_id) AS trough",
        )
    )
    is_recovered = (
        "price_date > trough.price_date AND price_usd >= trough.peak.price_usd"
    )
    return drawdowns.groupBy("coin_id").agg(
        expr("min(drawdown_pct) AS max_drawdown_pct"),
        expr("min(trough.peak.price_date) AS peak_date"),
        expr("min(trough.price_date) AS trough_date"),
        expr(f"min(price_date) FILTER (WHERE {is_recovered}) AS recovery_date"),
        expr("max_by(drawdown_pct, price_date) AS current_drawdown_pct"),
    )


def monthly_ohlcv_bars(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Compute OHLCV bars and month-over-month returns per coin and calendar month."""
    monthly_bars = (
        prices.repartition("coin_id")
        .groupBy(
            "coin_id",
            expr("year(price_date) AS year"),
            expr("month(price_date) AS month"),
        )
        .agg(
            expr("count(*) AS priced_days"),
            expr("min_by(price_usd, price_date) AS open_usd"),
            expr("max(price_usd) AS high_usd"),
            expr("min(price_usd) AS low_usd"),
            expr("max_by(price_usd, price_date) AS close_usd"),
            expr("try_sum(total_volume_usd) AS volume_usd"),
            expr(
                "try_sum(total_volume_usd) FILTER (WHERE weekday(price_date) >= 5) AS weekend_volume_usd"
            ),
        )
    )
    previous_month_window = "PARTITION BY coin_id ORDER BY year * 12 + month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    with_previous_close = monthly_bars.selectExpr(
        "*", f"max(close_usd) OVER ({previous_month_window}) AS previous_close"
    )
    return with_previous_close.join(
        coins.select("coin_id", "symbol"), "coin_id", "left"
    ).select(
        "coin_id",
        "symbol",
        *monthly_bars.columns[1:],
        pct_change("close_usd", "previous_close").alias("monthly_return_pct"),
    )


def compute_ewma_volatility(
    price_fact: DataFrame, decay: float = VARIANCE_DECAY
) -> DataFrame:
    """Compute volatility for each coin and day with a return, using the EWMA of all its squared returns to date."""
    squared_returns = price_fact.where("daily_return_pct IS NOT NULL").selectExpr(
        "coin_id", "price_date", "pow(daily_return_pct, 2) AS square"
    )
    variances = fading_mean(squared_returns, "coin_id", "price_date", "square", decay)
    return variances.selectExpr(
        "coin_id", "price_date", "sqrt(fading_mean) AS ewma_volatility_pct"
    )
