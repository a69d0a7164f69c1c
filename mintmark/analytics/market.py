"""Market-wide analytics: concentration, a market index, betas, correlations and sketch-based estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, desc, expr

from mintmark.functions.statistics import correlation, slope
from mintmark.models.facts import COIN_DATE_WINDOW
from mintmark.operators.basics import filter_to_latest

TOP_N_COINS = 10
MIN_OVERLAP_DAYS = 30
INDEX_BASE_LEVEL = 100

TRAILING_DAYS = 30
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Sketch sizes: 2^14 HyperLogLog registers give about 0.8% error, and quantile rank error is at most 1 / accuracy.
HLL_PRECISION_BITS = 14
MEDIAN_ACCURACY = 1_000
QUANTILE_ACCURACY = 10_000


def _select_daily_returns(price_fact: DataFrame) -> DataFrame:
    return price_fact.where("daily_return_pct IS NOT NULL").selectExpr(
        "coin_id", "price_date", "double(daily_return_pct) AS return_pct"
    )


def compute_market_dominance(prices: DataFrame, top_n: int = TOP_N_COINS) -> DataFrame:
    """Return each day's ``top_n`` coins by market cap and their share of that day's total.

    Spark applies the rank filter in each task before the shuffle, so a full day's rows are never sent to one partition.
    """
    market_caps = prices.where("market_cap_usd > 0").select(
        "price_date", "coin_id", "market_cap_usd"
    )
    daily_totals = market_caps.groupBy("price_date").agg(
        expr("sum(double(market_cap_usd)) AS total")
    )
    rank_window = "OVER (PARTITION BY price_date ORDER BY market_cap_usd DESC, coin_id)"
    top_coins = market_caps.selectExpr(
        "*", f"row_number() {rank_window} AS cap_rank"
    ).where(f"cap_rank <= {top_n}")
    return top_coins.join(daily_totals, "price_date").selectExpr(
        "price_date",
        "cap_rank",
        "coin_id",
        "market_cap_usd",
        "double(market_cap_usd) / total * 100 AS dominance_pct",
        f"sum(double(market_cap_usd)) {rank_window} / total * 100 AS cumulative_pct",
    )


def index_returns(price_fact: DataFrame) -> DataFrame:
    """Compute daily mean returns weighted by the previous calendar day's market caps, with the count of ``members``."""
    with_previous_cap = price_fact.selectExpr(
        "price_date",
        "daily_return_pct",
        f"lag(price_date) OVER ({COIN_DATE_WINDOW}) AS previous_date",
        f"lag(market_cap_usd) OVER ({COIN_DATE_WINDOW}) AS previous_cap",
    )
    is_constituent = "daily_return_pct IS NOT NULL AND datediff(price_date, previous_date) = 1 AND previous_cap > 0"
    with_weights = with_previous_cap.selectExpr(
        "*", f"if({is_constituent}, double(previous_cap), NULL) AS weight"
    )
    return with_weights.groupBy("price_date").agg(
        expr("count(weight) AS members"),
        expr(
            "sum(weight * double(daily_return_pct)) / sum(weight) AS index_return_pct"
        ),
    )


def cap_weighted_index(price_fact: DataFrame) -> DataFrame:
    """Compound daily ``index_returns`` into an index level. The unpartitioned window has only one row per day."""
    growth_factor = "1 + index_return_pct / 100"
    cumulative_window = "OVER (ORDER BY price_date)"
    index_level = f"if(min({growth_factor}) {cumulative_window} <= 0, 0, {INDEX_BASE_LEVEL} * exp(coalesce(sum(ln({growth_factor})) {cumulative_window}, 0)))"
    return index_returns(price_fact).selectExpr("*", f"{index_level} AS index_level")


def market_betas(price_fact: DataFrame) -> DataFrame:
    """Fit a least squares regression of daily returns on index returns for each coin with enough history."""
    market_returns = (
        index_returns(price_fact)
        .where("index_return_pct IS NOT NULL")
        .select("price_date", "index_return_pct")
    )
    # Safe to broadcast: the index has one row per day, regardless of the number of coins.
    paired_returns = _select_daily_returns(price_fact).join(
        broadcast(market_returns), "price_date"
    )
    beta = slope("index_return_pct", "return_pct")
    regressions = paired_returns.groupBy("coin_id").agg(
        expr("count(*) AS observations"),
        (avg("return_pct") - beta * avg("index_return_pct")).alias("alpha"),
        beta.alias("beta"),
        F.pow(correlation("index_return_pct", "return_pct"), 2).alias("r_squared"),
    )
    return regressions.where(f"observations >= {MIN_OVERLAP_DAYS} AND beta IS NOT NULL")


def correlations_with_top_coins(
    price_fact: DataFrame, top_n: int = TOP_N_COINS
) -> DataFrame:
    """Correlate each coin's daily returns with those of each of the latest day's ``top_n`` coins by market cap."""
    ranked_coins = (
        filter_to_latest(price_fact, "price_date")
        .where("market_cap_usd > 0")
        .orderBy(desc("market_cap_usd"), "coin_id")
    )
    returns = _select_daily_returns(price_fact)
    # Safe to broadcast: at most ``top_n`` coins, and therefore at most ``top_n`` returns per day.
    top_coins = broadcast(ranked_coins.select("coin_id").limit(top_n))
    top_coin_returns = broadcast(
        returns.join(top_coins, "coin_id", "left_semi").toDF(
            "leader_id", "price_date", "leader_pct"
        )
    )
    pairs = (
        returns.join(top_coin_returns, "price_date")
        .where("coin_id != leader_id")
        .groupBy("coin_id", "leader_id")
    )
    correlations = pairs.agg(
        expr("count(*) AS common_days"),
        correlation("return_pct", "leader_pct").alias("correlation"),
    )
    return correlations.where(f"common_days >= {MIN_OVERLAP_DAYS}")


def approx_daily_overview(price_fact: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct coin counts, and each day's median return.

    Each day is sketched once. Trailing counts merge 30 small HyperLogLog sketches instead of rescanning the data.
    """
    daily_sketches = price_fact.groupBy("price_date").agg(
        expr(f"hll_sketch_agg(xxhash64(coin_id), {HLL_PRECISION_BITS}) AS coins"),
        expr("count(daily_return_pct) AS return_count"),
        expr(
            f"percentile_approx(double(daily_return_pct), 0.5, {MEDIAN_ACCURACY}) AS median_return_pct"
        ),
    )
    trailing_sketches = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {TRAILING_DAYS - 1})) AS age"
    )
    return (
        trailing_sketches.groupBy(expr("date_add(price_date, age) AS price_date"))
        .agg(
            expr(
                "max(hll_sketch_estimate(coins)) FILTER (WHERE age = 0) AS tracked_coins"
            ),
            expr("hll_sketch_estimate(hll_union_agg(coins)) AS coins_30d"),
            expr("max(return_count) FILTER (WHERE age = 0) AS return_count"),
            expr("max(median_return_pct) FILTER (WHERE age = 0) AS median_return_pct"),
        )
        .where("tracked_coins IS NOT NULL")
    )


def estimate_return_quantiles(price_fact: DataFrame) -> DataFrame:
    """Estimate percentiles of daily returns across all coins, per month and over the full history (``all``)."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    returns_with_month = _select_daily_returns(price_fact).selectExpr(
        "trunc(price_date, 'month') AS month", "return_pct"
    )
    quantiles = returns_with_month.rollup("month").agg(
        expr("count(*) AS return_count"),
        expr(
            f"percentile_approx(return_pct, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles"
        ),
    )
    return quantiles.selectExpr(
        "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period",
        "return_count",
        f"explode(map_from_arrays(array{PERCENTILES}, quantiles)) AS (percentile, return_pct)",
    ).select("period", "percentile", "return_count", "return_pct")
