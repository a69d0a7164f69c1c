"""Audits for data that the models silently exclude: dropped rows, missing dates and unvalued lots."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mintmark.functions.keys import coin_slug
from mintmark.models import bronze, dimensions, portfolio, silver
from mintmark.models.facts import COIN_DATE_WINDOW
from mintmark.operators.basics import max_value_subquery, union_all
from mintmark.operators.joins import explode_variants, join_lookup

# Reasons a landed price row is dropped during cleaning, in precedence order. Open-day rows are provisional, not invalid.
INVALID_REASONS = ("untrusted", "null_price", "non_positive")
DROP_REASONS = (*INVALID_REASONS, "open_day")

# The unique key of each relation. Duplicate keys silently inflate every downstream total.
GRAINS = {
    "stg_coin_prices_daily": ("coin_id", "price_date"),
    "stg_coin_snapshots": ("coin_id", "snapshot_ts"),
    "stg_fx_rates": ("rate_date", "base_currency", "quote_currency"),
    "stg_fx_rates_filled": ("rate_date", "quote_currency"),
    "dim_coin": ("coin_id",),
    "dim_currency": ("currency_code",),
    "dim_date": ("date_key",),
    "fct_coin_price_daily": ("coin_id", "price_date"),
    "fct_coin_snapshot": ("coin_id", "snapshot_ts"),
    "fct_fx_rate_daily": ("rate_date", "quote_currency"),
    "mart_portfolio_value_daily": ("holding_id", "price_date", "currency_code"),
    "mart_portfolio_summary": ("price_date", "currency_code"),
    "mart_coin_performance": ("coin_id", "currency_code"),
    "mart_market_overview": ("price_date", "currency_code"),
}
DAYS_PER_BUCKET = 16

# The date column of each relation that portfolio valuation depends on.
DATE_COLUMNS = {
    "portfolio_holdings": "acquired_date",
    "fct_coin_price_daily": "price_date",
    "fct_coin_snapshot": "snapshot_date",
    "fct_fx_rate_daily": "rate_date",
}

# Snapshot and daily prices match if they differ by at most the daily price divided by this value.
PRICE_TOLERANCE_DIVISOR = 20


def classify_price_rows(history: DataFrame, loads: DataFrame, as_of: date) -> DataFrame:
    """Tag each landed price row with its drop ``reason``, or null if it proceeds to deduplication."""
    return bronze.with_trusted_flag(history, loads).selectExpr(
        *history.columns,
        f"""CASE WHEN NOT is_trusted THEN 'untrusted'
                 WHEN price_usd IS NULL THEN 'null_price'
                 WHEN price_usd <= 0 THEN 'non_positive'
                 WHEN price_date >= DATE '{as_of}' THEN 'open_day' END AS reason""",
    )


def invalid_price_rows(classified_prices: DataFrame) -> DataFrame:
    """Return the classified price rows that should be quarantined."""
    return classified_prices.where(col("reason").isin(*INVALID_REASONS))


def reconcile_price_rows(classified_prices: DataFrame) -> DataFrame:
    """Count each coin's landed rows by outcome: dropped (per reason), superseded or kept."""
    kept_count_sql = "count(DISTINCT if(reason IS NULL, price_date, NULL))"
    return classified_prices.groupBy(coin_slug("coin_id").alias("coin_id")).agg(
        expr("count(*) AS landed_rows"),
        *(
            expr(f"count_if(reason = '{reason}') AS {reason}_rows")
            for reason in DROP_REASONS
        ),
        expr(f"count_if(reason IS NULL) - {kept_count_sql} AS superseded_rows"),
        expr(f"{kept_count_sql} AS kept_rows"),
    )


def find_history_gaps(prices: DataFrame) -> DataFrame:
    """Return each range of missing dates within a coin's price history."""
    lagged_dates = prices.selectExpr(
        "coin_id",
        "price_date",
        f"lag(price_date) OVER ({COIN_DATE_WINDOW}) AS previous",
    )
    return lagged_dates.selectExpr(
        "coin_id",
        "date_add(previous, 1) AS gap_start",
        "date_sub(price_date, 1) AS gap_end",
        "datediff(price_date, previous) - 1 AS missing_days",
    ).where("missing_days > 0")


def find_unvalued_lots(
    holdings: DataFrame, prices: DataFrame, coins: DataFrame
) -> DataFrame:
    """Return lots missing from the latest valuation or the coin dimension, with the first matching ``reason``."""
    last_price_dates = dimensions.price_date_ranges(prices).select(
        "coin_id", "last_price_date"
    )
    coin_lookup = last_price_dates.join(
        coins.select("coin_id", "coin_key"), "coin_id", "left"
    )
    normalized_lots = holdings.withColumn("coin_id", coin_slug("coin_id"))
    enriched_lots = join_lookup(normalized_lots, coin_lookup, "coin_id").withColumn(
        "last_market_day", max_value_subquery(prices, "price_date")
    )
    return enriched_lots.selectExpr(
        "holding_id",
        "coin_id",
        "acquired_date",
        "last_price_date",
        """CASE WHEN coin_id IS NULL OR quantity IS NULL OR acquired_date IS NULL THEN 'missing_field'
                WHEN last_price_date IS NULL THEN 'no_prices'
                WHEN acquired_date > last_price_date THEN 'acquired_after_last_price'
                WHEN last_price_date < last_market_day THEN 'stale_price'
                WHEN coin_key IS NULL THEN 'not_in_dimension' END AS reason""",
    ).where("reason IS NOT NULL")


def compute_rate_coverage(
    rates: DataFrame, filled_rates: DataFrame, prices: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Per currency, count price dates with a published, forward-filled or missing rate, and lot-days with no rate."""
    daily_lot_counts = (
        portfolio.coin_positions(holdings, prices)
        .groupBy("price_date")
        .agg(expr("sum(lots) AS lots"))
    )
    price_dates = silver.priced_days(prices).join(
        daily_lot_counts, "price_date", "left"
    )
    currencies = silver.filter_usd_rates(rates).select("quote_currency").distinct()
    last_published_sql = "max(if(is_filled, NULL, rate_date)) OVER (PARTITION BY quote_currency ORDER BY rate_date)"
    rate_coverage = filled_rates.selectExpr(
        "quote_currency",
        "rate_date AS price_date",
        "is_filled",
        f"datediff(rate_date, {last_published_sql}) AS carry_days",
    )
    metrics = {
        "published_days": "count_if(NOT is_filled)",
        "filled_days": "count_if(is_filled)",
        "uncovered_days": "count(price_date) - count(is_filled)",
        "longest_carry_days": "max(carry_days)",
        "lost_lot_days": "coalesce(sum(lots) FILTER (WHERE is_filled IS NULL), 0)",
    }
    return (
        explode_variants(price_dates, currencies)
        .unionByName(currencies, allowMissingColumns=True)
        .join(rate_coverage, ["quote_currency", "price_date"], "left")
        .groupBy("quote_currency")
        .agg(*(expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items()))
    )


def count_grain_violations(name: str, df: DataFrame) -> DataFrame:
    """Return one row with the relation's ``grain``, row count and number of duplicate keys.

    Keys are almost all unique, so grouping by the full key would shuffle the whole relation. For daily grains,
    consecutive dates are instead bucketed into one row with a counter per date.
    """
    group_keys = list(GRAINS[name])
    count_exprs = ["count(*)"]
    if "price_date" in group_keys:
        group_keys[group_keys.index("price_date")] = (
            f"floor(unix_date(price_date) / {DAYS_PER_BUCKET})"
        )
        offset_sql = f"pmod(unix_date(price_date), {DAYS_PER_BUCKET})"
        count_exprs = [
            f"count_if(coalesce({offset_sql}, 0) = {offset})"
            for offset in range(DAYS_PER_BUCKET)
        ]
    key_counts = df.groupBy(*map(expr, group_keys)).agg(
        expr(f"array({', '.join(count_exprs)}) AS counts")
    )
    return key_counts.selectExpr("explode(counts) AS count").selectExpr(
        f"'{name}' AS relation",
        f"'{', '.join(GRAINS[name])}' AS grain",
        "coalesce(sum(count), 0) AS row_count",
        "count_if(count > 1) AS repeated_keys",
    )


def compute_date_coverage(relations: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Compute date coverage and lag behind ``as_of`` for each ``DATE_COLUMNS`` relation that has dates.

    Check this first when a report is empty: purchase, price and rate dates must overlap.
    """
    distinct_dates = union_all(
        df.selectExpr(f"{DATE_COLUMNS[name]} AS day")
        .dropna()
        .distinct()
        .selectExpr(f"'{name}' AS relation", "day")
        for name, df in relations.items()
    )
    return distinct_dates.groupBy("relation").agg(
        expr("min(day) AS first_date"),
        expr("max(day) AS last_date"),
        expr("count(*) AS days_present"),
        expr("datediff(max(day), min(day)) + 1 - count(*) AS days_absent"),
        expr(f"datediff(DATE '{as_of}', max(day)) AS days_behind"),
    )


def get_closing_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot price per coin and ``price_date`` as ``snapshot_price_usd``."""
    daily_groups = snapshots.groupBy("coin_id", expr("snapshot_date AS price_date"))
    return daily_groups.agg(
        expr("max_by(price_usd, snapshot_ts) AS snapshot_price_usd")
    )


def find_feed_mismatches(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Find missing or mismatched snapshot and daily prices per coin, on dates covered by both feeds."""
    snapshot_dates = snapshots.selectExpr("snapshot_date AS price_date").distinct()
    closing_prices = get_closing_snapshots(snapshots).join(
        silver.priced_days(prices), "price_date", "left_semi"
    )
    daily_prices = prices.selectExpr(
        "coin_id", "price_date", "price_usd AS daily_price_usd"
    )
    joined_prices = closing_prices.join(
        daily_prices.join(snapshot_dates, "price_date", "left_semi"),
        ["coin_id", "price_date"],
        "full",
    )
    abs_diff_sql = "abs(try_subtract(snapshot_price_usd, daily_price_usd))"
    return joined_prices.selectExpr(
        "*",
        f"""CASE WHEN snapshot_price_usd IS NULL THEN 'no_snapshot'
                 WHEN daily_price_usd IS NULL THEN 'no_daily_price'
                 WHEN try_multiply({abs_diff_sql}, {PRICE_TOLERANCE_DIVISOR}) <= daily_price_usd THEN NULL
                 ELSE 'mismatch' END AS finding""",
    ).where("finding IS NOT NULL")
