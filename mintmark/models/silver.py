"""Silver layer: clean, cast and deduplicate rows from completed loads.

Each relation is built in two steps: select the valid rows, then deduplicate by key. The streaming jobs and published
SQL views share the same validation and deduplication order, so they produce the same rows as a batch build.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col

from mintmark.functions.dates import parse_date_sql, parse_timestamp_sql
from mintmark.functions.keys import normalize_code_sql, normalize_coin_id_sql
from mintmark.functions.money import STORAGE_DECIMAL
from mintmark.operators.basics import distinct_dates_subquery
from mintmark.operators.joins import forward_fill
from mintmark.operators.versions import deduplicate_by_key
from mintmark.settings import BASE_CURRENCY

# For each key, keep the row that sorts highest by the dedup order; the remaining columns break ties in column order.
DAILY_PRICE_KEY = ("coin_id", "price_date")
DAILY_PRICE_DEDUP_ORDER = ("ingested_at", "price_ts_ms", "price_usd")

SNAPSHOT_KEY = ("coin_id", "snapshot_ts", "snapshot_date")
SNAPSHOT_DEDUP_ORDER = ("_load_id", "symbol", "name", "price_usd")

RATE_KEY = ("rate_date", "base_currency", "quote_currency")
RATE_DEDUP_ORDER = ("ingested_at", "rate_to_usd")

# Maps each numeric snapshot column to its raw source field.
SNAPSHOT_MEASURES = {
    "price_usd": "current_price",
    "market_cap_usd": "market_cap",
    "fully_diluted_valuation_usd": "fully_diluted_valuation",
    "total_volume_usd": "total_volume",
    "high_24h_usd": "high_24h",
    "low_24h_usd": "low_24h",
    "price_change_24h_usd": "price_change_24h",
    "price_change_percentage_24h": "price_change_percentage_24h",
    "price_change_percentage_7d": "price_change_percentage_7d_in_currency",
    "price_change_percentage_30d": "price_change_percentage_30d_in_currency",
    "market_cap_change_24h_usd": "market_cap_change_24h",
    "market_cap_change_percentage_24h": "market_cap_change_percentage_24h",
    "circulating_supply": "circulating_supply",
    "total_supply": "total_supply",
    "max_supply": "max_supply",
    "ath_usd": "ath",
    "ath_change_percentage": "ath_change_percentage",
    "atl_usd": "atl",
    "atl_change_percentage": "atl_change_percentage",
    "market_cap_rank": "market_cap_rank",
}


class SqlProjection(NamedTuple):
    """A SQL filter and select list that can be applied to a DataFrame or rendered as a subquery."""

    condition: str
    columns: tuple[str, ...]

    def of(self, df: DataFrame) -> DataFrame:
        return df.where(self.condition).selectExpr(*self.columns)

    def sql(self, source: str) -> str:
        return (
            f"(SELECT {', '.join(self.columns)} FROM {source} WHERE {self.condition})"
        )


VALID_POINTS = SqlProjection(
    "price_usd > 0",
    (
        f"{normalize_coin_id_sql('coin_id')} AS coin_id",
        "price_date",
        "price_ts_ms",
        "price_usd",
        "market_cap_usd",
        "total_volume_usd",
        "_ingested_at AS ingested_at",
    ),
)
VALID_SNAPSHOTS = SqlProjection(
    "id IS NOT NULL AND current_price IS NOT NULL",
    (
        f"{normalize_coin_id_sql('id')} AS coin_id",
        f"{normalize_code_sql('symbol')} AS symbol",
        "trim(name) AS name",
        "_ingested_at AS snapshot_ts",
        "to_date(_ingested_at) AS snapshot_date",
        *(f"{field} AS {name}" for name, field in SNAPSHOT_MEASURES.items()),
        f"{parse_timestamp_sql('ath_date')} AS ath_date",
        f"{parse_timestamp_sql('atl_date')} AS atl_date",
        f"{parse_timestamp_sql('last_updated')} AS source_last_updated",
        "_load_id",
    ),
)
TYPED_RATES = SqlProjection(
    "rate > 0",
    (
        f"{parse_date_sql('rate_date')} AS rate_date",
        f"{normalize_code_sql('base')} AS base_currency",
        f"{normalize_code_sql('quote')} AS quote",
        "rate",
        "_ingested_at",
    ),
)
WITH_IDENTITY_RATES = SqlProjection(
    "rate_date IS NOT NULL AND quote != base_currency",
    (
        "rate_date",
        "base_currency",
        f"stack(2, quote, rate, base_currency, CAST(1 AS {STORAGE_DECIMAL})) AS (quote_currency, rate_to_usd)",
        "_ingested_at AS ingested_at",
    ),
)


def price_points(history: DataFrame) -> DataFrame:
    """Return all price points with a positive price, with normalised coin IDs and without deduplication."""
    return VALID_POINTS.of(history)


def get_closed_day_points(history: DataFrame, as_of: date) -> DataFrame:
    """Return price points dated before ``as_of``, which is excluded because that trading day is still open."""
    return price_points(history).where(f"price_date < DATE '{as_of}'")


def daily_prices(history: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate valid prices per coin and closed day, keeping the latest by ingestion time, then price timestamp."""
    return deduplicate_by_key(
        get_closed_day_points(history, as_of), DAILY_PRICE_KEY, DAILY_PRICE_DEDUP_ORDER
    )


def priced_days(prices: DataFrame) -> DataFrame:
    """Return the trading calendar: each distinct ``price_date`` on which any coin has a price."""
    return prices.select("price_date").distinct()


def get_snapshot_versions(markets: DataFrame) -> DataFrame:
    """Return all snapshot versions that have a coin ID and a price, including their ``_load_id``.

    Snapshots are identified by ingestion timestamp because the source's ``last_updated`` can be weeks stale.
    """
    return VALID_SNAPSHOTS.of(markets)


def snapshots(markets: DataFrame) -> DataFrame:
    """Deduplicate snapshots per coin and timestamp, keeping the row from the latest load."""
    return deduplicate_by_key(
        get_snapshot_versions(markets), SNAPSHOT_KEY, SNAPSHOT_DEDUP_ORDER
    ).drop("_load_id")


def get_latest_snapshots(markets: DataFrame) -> DataFrame:
    """Return the latest row of ``snapshots`` for each coin. Each task shuffles only one row per coin."""
    dedup_order = ("snapshot_ts", *SNAPSHOT_DEDUP_ORDER)
    return deduplicate_by_key(
        get_snapshot_versions(markets), ["coin_id"], dedup_order
    ).drop("_load_id")


def get_rate_versions(raw_rates: DataFrame) -> DataFrame:
    """Return all valid rate versions, each with an additional identity rate row for its base currency.

    The identity rate lets the base currency be reported like any other. Source rates that quote a currency against
    itself are dropped so they cannot override the identity rate.
    """
    return WITH_IDENTITY_RATES.of(TYPED_RATES.of(raw_rates))


def rates(raw_rates: DataFrame) -> DataFrame:
    """Return the latest version of each published rate, plus one identity rate per day and base currency."""
    return deduplicate_by_key(get_rate_versions(raw_rates), RATE_KEY, RATE_DEDUP_ORDER)


def filter_usd_rates(published_rates: DataFrame) -> DataFrame:
    """Return the published rates that convert from the warehouse's base currency."""
    return published_rates.where(f"base_currency = '{BASE_CURRENCY}'").select(
        "rate_date", "quote_currency", "rate_to_usd"
    )


def filled_rates(prices: DataFrame, published_rates: DataFrame) -> DataFrame:
    """Forward-fill each currency's USD rate to every price date since its first rate, covering weekends and holidays.

    Only rates published on a price date are used. ``is_filled`` flags rates carried forward from an earlier date.
    """
    calendar = distinct_dates_subquery(prices, "price_date")
    is_price_date = array_contains(calendar, col("rate_date"))
    usd_rates = (
        filter_usd_rates(published_rates)
        .where(is_price_date)
        .withColumnRenamed("rate_date", "since")
    )
    return forward_fill(
        usd_rates, "quote_currency", "since", calendar, "rate_date"
    ).selectExpr(
        "rate_date",
        f"'{BASE_CURRENCY}' AS base_currency",
        "quote_currency",
        "rate_to_usd",
        "since < rate_date AS is_filled",
    )
