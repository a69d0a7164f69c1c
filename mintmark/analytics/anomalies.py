"""Flag likely errors in daily prices, such as misplaced decimal points, before they affect valuations."""

import math

from pyspark.sql import DataFrame

from mintmark.models.facts import COIN_DATE_WINDOW
from mintmark.quality.model_audits import get_closing_snapshots

NEIGHBOUR_WINDOW_ROWS = 3
MIN_REFERENCE_PRICES = 3

# A coin's typical daily move is estimated from its history and shrunk towards a prior, weighted as a few
# pseudo-observations, to stabilise short histories. The floor avoids flagging small fluctuations in pegged coins.
PRIOR_DAILY_MOVE = 0.05
PRIOR_OBSERVATIONS = 5
MIN_DAILY_MOVE = 0.02
# Converts the median absolute move to a standard deviation, assuming normally distributed moves.
MAD_TO_SIGMA = 1.4826

# Flag a price that deviates from its expected value by more than this many typical moves or by more than a factor of 5.
ANOMALY_SCORE_THRESHOLD = 8
EXTREME_LOG_DEVIATION = math.log(5)
# An anomaly is a decimal shift if it is within this log tolerance of 10x, 100x, 0.1x, etc. the expected price.
DECIMAL_SHIFT_TOLERANCE = math.log(1.5)


def detect_price_anomalies(prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return daily prices that deviate from their expected value by far more than the coin's typical move.

    Prices confirmed by the independent snapshot feed are never flagged. A ``slipped_decimal`` finding includes the
    likely correct price as ``suggested_price_usd``; other anomalies are classified as ``spike`` or ``dip``. Price
    levels, moves and deviations are computed in log space.
    """
    with_snapshots = prices.join(
        get_closing_snapshots(snapshots.where("price_usd > 0")),
        ["coin_id", "price_date"],
        "left",
    )
    log_prices = with_snapshots.selectExpr(
        "*", "ln(price_usd) AS level", "ln(snapshot_price_usd) AS snapshot_level"
    )
    deviations = _with_expected_log_price(_with_typical_move(log_prices)).selectExpr(
        "*", "level - expected AS excess"
    )

    is_outlier = f"abs(excess) > least({ANOMALY_SCORE_THRESHOLD} * typical_move, {EXTREME_LOG_DEVIATION})"
    is_confirmed = "abs(level - snapshot_level) < abs(excess) / 2"
    anomalies = deviations.where(f"{is_outlier} AND ({is_confirmed}) IS NOT TRUE")

    is_decimal_shift = (
        f"places != 0 AND abs(excess - places * ln(10)) < {DECIMAL_SHIFT_TOLERANCE}"
    )
    return anomalies.selectExpr("*", "round(excess / ln(10)) AS places").selectExpr(
        "coin_id",
        "price_date",
        "price_usd",
        "snapshot_price_usd",
        "exp(expected) AS expected_price_usd",
        "expm1(typical_move) * 100 AS typical_move_pct",
        "excess / typical_move AS score",
        f"CASE WHEN {is_decimal_shift} THEN 'slipped_decimal' WHEN excess > 0 THEN 'spike' ELSE 'dip' END AS finding",
        f"if({is_decimal_shift}, price_usd / pow(10, places), NULL) AS suggested_price_usd",
    )


def _with_typical_move(log_prices: DataFrame) -> DataFrame:
    """Add each coin's ``typical_move``, estimated from its median absolute log return for robustness to outliers."""
    coin_window = "OVER (PARTITION BY coin_id)"
    moves = log_prices.selectExpr(
        "*", f"abs(level - lag(level) OVER ({COIN_DATE_WINDOW})) AS move"
    )
    move_stats = moves.selectExpr(
        "*",
        f"coalesce({MAD_TO_SIGMA} * median(move) {coin_window}, 0) AS seen",
        f"count(move) {coin_window} AS n",
    )
    smoothed_move = f"(seen * n + {PRIOR_DAILY_MOVE * PRIOR_OBSERVATIONS}) / (n + {PRIOR_OBSERVATIONS})"
    return move_stats.selectExpr(
        *log_prices.columns,
        f"greatest({smoothed_move}, {MIN_DAILY_MOVE}) AS typical_move",
    )


def _with_expected_log_price(log_prices: DataFrame) -> DataFrame:
    """Add ``expected``, the median log price of the current row, its neighbouring rows and that day's snapshot.

    The median is robust to one or two outliers but tracks a sustained level shift. The result is null when there are
    too few reference prices.
    """
    centred_window = f"OVER ({COIN_DATE_WINDOW} ROWS BETWEEN {NEIGHBOUR_WINDOW_ROWS} PRECEDING AND {NEIGHBOUR_WINDOW_ROWS} FOLLOWING)"
    reference_prices = f"sort_array(array_compact(array_append(collect_list(level) {centred_window}, snapshot_level)))"
    median = "(witnesses[int((size(witnesses) - 1) DIV 2)] + witnesses[int(size(witnesses) DIV 2)]) / 2"
    with_references = log_prices.selectExpr("*", f"{reference_prices} AS witnesses")
    return with_references.selectExpr(
        *log_prices.columns,
        f"if(size(witnesses) >= {MIN_REFERENCE_PRICES}, {median}, NULL) AS expected",
    )
