"""Price and volatility forecasts, fitted by least squares from aggregate statistics."""

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, expr, greatest, least, lit

from mintmark.analytics.coins import trailing_window_sql
from mintmark.execution import create_literal_dataframe, materialize
from mintmark.functions.money import PERCENT
from mintmark.functions.statistics import slope
from mintmark.models.facts import COIN_DATE_WINDOW
from mintmark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TREND_DAYS = 30
MIN_TREND_OBSERVATIONS = 14
DAYS_PER_WEEK = 7

# Feature name -> trailing window size in rows. Each feature is ln(1 + s), where s is the standard deviation of returns.
VOLATILITY_FEATURES = {"last_week": 7, "last_month": 30}
# Upper bound for predictions; all stored percentages are below this value.
MAX_PCT = 1e12


def forecast_price_trends(prices: DataFrame, as_of: date) -> DataFrame:
    """Fit a linear trend to each coin's last 30 days of log prices and forecast the week starting on ``as_of``."""
    recent_prices = prices.where(
        f"price_date >= date_sub(DATE '{as_of}', {TREND_DAYS}) AND price_date < DATE '{as_of}'"
    )
    log_prices = recent_prices.selectExpr(
        "coin_id",
        f"datediff(price_date, DATE '{as_of}') AS day",
        "ln(price_usd) AS log_price",
    )
    trends = log_prices.groupBy("coin_id").agg(
        expr("count(*) AS observations"),
        expr("avg(day) AS mean_day"),
        expr("avg(log_price) AS mean_log_price"),
        slope("day", "log_price").alias("slope"),
    )
    forecast_days = trends.where(
        f"observations >= {MIN_TREND_OBSERVATIONS}"
    ).selectExpr("*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS day")
    return forecast_days.selectExpr(
        "coin_id",
        f"date_add(DATE '{as_of}', day) AS forecast_date",
        "observations",
        "exp(slope) AS daily_growth",
        "exp(mean_log_price + slope * (day - mean_day)) AS forecast_price_usd",
    )


def volatility_examples(price_fact: DataFrame) -> DataFrame:
    """Build point-in-time volatility features for each coin and day with a full trailing week of returns.

    If the following week's returns are also complete, the label ``actual_pct`` is their standard deviation and
    ``known_on`` is the date it becomes available.
    """
    next_week_window = f"OVER ({COIN_DATE_WINDOW} ROWS BETWEEN 1 FOLLOWING AND {DAYS_PER_WEEK} FOLLOWING)"
    returns = price_fact.selectExpr(
        "coin_id", "price_date", "double(daily_return_pct) AS r"
    )
    examples = returns.selectExpr(
        "coin_id",
        "price_date",
        *(
            f"log1p(stddev_samp(r) {trailing_window_sql(num_rows)}) AS {name}"
            for name, num_rows in VOLATILITY_FEATURES.items()
        ),
        f"count(r) {trailing_window_sql(DAYS_PER_WEEK)} AS returns_behind",
        f"if(count(r) {next_week_window} = {DAYS_PER_WEEK}, try_cast(stddev_samp(r) {next_week_window} AS {PERCENT}), NULL) AS actual_pct",
        f"lead(price_date, {DAYS_PER_WEEK}) OVER ({COIN_DATE_WINDOW}) AS known_on",
    )
    return examples.where(f"returns_behind = {DAYS_PER_WEEK}").drop("returns_behind")


def fit_volatility(examples: DataFrame) -> DataFrame:
    """Regress ln(1 + ``actual_pct``) on the features and return the intercept and weights as a single-row model.

    Means and covariances are aggregated in one pass; only the small system of normal equations is solved on the driver.
    Constant or collinear features get the minimum-norm solution, and empty input produces an all-zero model.
    """
    variables = [*VOLATILITY_FEATURES, "log1p(actual_pct)"]
    means = ", ".join(f"coalesce(avg({x}), 0)" for x in variables)
    covariances = ", ".join(
        f"coalesce(covar_pop({x}, {y}), 0)"
        for x in VOLATILITY_FEATURES
        for y in variables
    )
    moments = examples.selectExpr(
        "count(*) AS n", f"array({means}) AS means", f"array({covariances}) AS cov"
    ).first()
    normal_equations = np.reshape(
        moments.cov, (len(VOLATILITY_FEATURES), len(variables))
    ).round(14)
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0]
    intercept = moments.means[-1] - weights @ moments.means[:-1]
    schema = ", ".join(f"{name} double" for name in ("intercept", *VOLATILITY_FEATURES))
    return create_literal_dataframe(
        examples.sparkSession,
        [(intercept, *weights, moments.n)],
        f"{schema}, training_examples bigint",
    )


def predict_volatility(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_pct``, next week's volatility as predicted by a fitted or stored model."""
    coefficients = model.first()
    log_prediction = sum(
        (col(name) * coefficients[name] for name in VOLATILITY_FEATURES),
        lit(coefficients.intercept),
    )
    return examples.withColumn(
        "predicted_pct", least(greatest(expm1(log_prediction), lit(0.0)), lit(MAX_PCT))
    )


def backtest_volatility(
    warehouse: Warehouse, price_fact: DataFrame, split_date: date
) -> DataFrame:
    """Train on labels available before ``split_date``, then score days on or after it with the stored model.

    The model and its test error are written to the warehouse's ``models`` layer.
    """
    examples = materialize(
        volatility_examples(price_fact).where("actual_pct IS NOT NULL"),
        "volatility-examples",
    )
    model_table = warehouse.table("models", "volatility")
    error_table = warehouse.table("models", "volatility_error")
    model_table.replace(
        fit_volatility(examples.where(f"known_on < DATE '{split_date}'"))
    )
    predictions = predict_volatility(
        examples.where(f"price_date >= DATE '{split_date}'"), model_table.read()
    )
    squared_log_error = "pow(log1p(predicted_pct) - log1p(actual_pct), 2)"
    error_table.replace(
        predictions.selectExpr(
            "count(*) AS examples",
            f"avg({squared_log_error}) AS mean_squared_log_error",
        )
    )
    log.info(
        "Error of the volatility model from %s on: %s",
        split_date,
        error_table.read().first(),
    )
    return predictions.select("coin_id", "price_date", "actual_pct", "predicted_pct")
