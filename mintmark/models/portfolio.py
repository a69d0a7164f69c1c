"""Gold portfolio marts: daily valuations per lot and daily portfolio totals."""

import uuid
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    try_multiply,
    try_subtract,
    try_sum,
)

from mintmark.functions.keys import coin_slug
from mintmark.functions.money import (
    AMOUNT,
    QUANTITY,
    RATE,
    UNIT_PRICE,
    cast_factor,
    pct_change,
    position_value,
    to_local,
)
from mintmark.models.facts import COIN_DATE_WINDOW, reporting_rates
from mintmark.operators.joins import explode_variants, join_lookup, salted_join
from mintmark.storage.expansion import Expansion
from mintmark.storage.table import PARTITION
from mintmark.storage.writes import Filing

_CONVERTED_AMOUNTS = ("price", "position_value", "cost_basis")

# Maximum valuation rows a task holds in memory (about 50 MB), regardless of the number of currencies.
VALUATIONS_AT_ONCE = 250_000


def lots(holdings: DataFrame) -> DataFrame:
    """Return holdings that have a coin ID and purchase date, with the ID normalised. Duplicates are kept."""
    valid_holdings = holdings.where("coin_id IS NOT NULL AND acquired_date IS NOT NULL")
    return valid_holdings.withColumn("coin_id", coin_slug("coin_id"))


def positions(lots_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the USD value and unrealised P&L of each lot for every ``price_date`` on or after its purchase."""
    return _with_usd_valuation(salted_join(lots_df, prices, "coin_id"))


def _with_usd_valuation(priced_lots: DataFrame) -> DataFrame:
    active_lots = priced_lots.where("price_date >= acquired_date")
    return active_lots.withColumn(
        "position_value_usd", position_value("quantity", "price_usd")
    ).withColumns(
        {
            "unrealized_pnl_usd": try_subtract("position_value_usd", "cost_basis_usd"),
            "unrealized_pnl_pct": pct_change("position_value_usd", "cost_basis_usd"),
        }
    )


def coin_positions(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ``lots`` count, ``value_usd`` and ``cost_basis_usd`` per held coin and price date.

    The result exactly matches aggregating ``positions``. Value is linear in quantity, so it can be computed from
    running totals of purchases without joining lots to dates.
    """
    purchases = (
        lots(holdings)
        .groupBy("coin_id", expr("acquired_date AS price_date"))
        .agg(
            expr("count(*) AS bought"),
            try_sum(cast_factor("quantity", QUANTITY)).alias("quantity"),
            expr("try_sum(cost_basis_usd) AS paid"),
            expr(
                "count(cost_basis_usd) > 0 AND try_sum(cost_basis_usd) IS NULL AS overflowed"
            ),
        )
    )
    timeline = prices.select("coin_id", "price_date", "price_usd").unionByName(
        purchases, allowMissingColumns=True
    )
    running_window = f"OVER ({COIN_DATE_WINDOW})"
    running_totals = timeline.selectExpr(
        "price_date",
        "coin_id",
        "price_usd",
        f"sum(bought) {running_window} AS lots",
        f"try_sum(quantity) {running_window} AS quantity_held",
        f"if(bool_or(overflowed) {running_window}, NULL, try_sum(paid) {running_window}) AS cost_basis_usd",
    )
    value = try_multiply("quantity_held", cast_factor("price_usd", UNIT_PRICE)).alias(
        "value_usd"
    )
    return running_totals.where("price_usd IS NOT NULL AND lots > 0").select(
        "price_date", "coin_id", "lots", value, "cost_basis_usd"
    )


def value_daily(
    holdings: DataFrame,
    prices: DataFrame,
    rates: DataFrame,
    coins: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Value each lot on every day it was held, in every currency that has a rate for that day."""
    return _convert_to_reporting_currencies(
        _monthly_positions(holdings, prices, rates, coins), rates, currencies
    ).drop(PARTITION)


def filed_value_daily(
    holdings: DataFrame,
    prices: DataFrame,
    rates: DataFrame,
    coins: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Return ``value_daily`` with its month partition column, ordered by month within each task.

    Codegen decodes a column at its first use. After the join that would be once per currency, which is expensive for
    wide decimals. The ``dropna`` removes no rows, since each has a coin, but forces decoding before the join.
    """
    decoded_positions = _monthly_positions(holdings, prices, rates, coins).dropna(
        how="all"
    )
    return _convert_to_reporting_currencies(decoded_positions, rates, currencies)


def expanding_value_daily(
    holdings: DataFrame,
    prices: DataFrame,
    rates: DataFrame,
    coins: DataFrame,
    currencies: DataFrame,
) -> Expansion:
    """Return ``filed_value_daily`` as USD positions that the write tasks expand to every currency using Arrow."""
    rates_table = (
        _daily_rates(rates, currencies)
        .where("price_date IS NOT NULL")
        .toArrow()
        .sort_by("price_date")
    )
    max_currencies = max(
        rates_table["price_date"].value_counts().field("counts").to_pylist(), default=1
    )
    chunk_size = max(VALUATIONS_AT_ONCE // max_currencies, 1)
    broadcast_rates = rates.sparkSession.sparkContext.broadcast(rates_table)

    def take_rows(
        table: pa.Table | pa.RecordBatch, indices: np.ndarray
    ) -> dict[str, pa.Array]:
        """Take rows by index, dictionary-encoding strings so Parquet can write repeats without re-encoding them."""
        encoded = (
            c.dictionary_encode() if c.type in (pa.string(), pa.large_string()) else c
            for c in table.columns
        )
        return {
            name: column.take(indices)
            for name, column in zip(table.column_names, encoded)
        }

    def expand_currencies(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        daily_rates = broadcast_rates.value.filter(
            pc.is_in(broadcast_rates.value["price_date"], batch["price_date"])
        )
        rate_days = daily_rates["price_date"].cast(pa.int32()).to_numpy()
        for start in range(0, batch.num_rows, chunk_size):
            usd_chunk = batch.slice(start, chunk_size)
            days = usd_chunk["price_date"].cast(pa.int32()).to_numpy()
            end_offsets = rate_days.searchsorted(days, "right")
            counts = end_offsets - rate_days.searchsorted(days, "left")
            if not counts.any():
                continue
            columns = take_rows(usd_chunk, np.arange(len(days)).repeat(counts))
            columns |= take_rows(
                daily_rates,
                np.arange(counts.sum())
                + (end_offsets - counts.cumsum()).repeat(counts),
            )
            # Arrow infers precision 39 for a product of 24 and 14 digits, although 38 is always enough.
            # Viewing the rate with one less digit of precision avoids this without changing any values.
            rate = columns["rate"].combine_chunks()
            rate = rate.view(pa.decimal128(rate.type.precision - 1, rate.type.scale))
            yield pa.table(
                columns
                | {
                    f"{name}_local": pc.multiply(columns[name], rate)
                    for name in _CONVERTED_AMOUNTS
                }
            )

    valuations = filed_value_daily(holdings, prices, rates, coins, currencies)
    return Expansion(
        valuations,
        _monthly_positions(holdings, prices, rates, coins),
        expand_currencies,
    )


def _monthly_positions(
    holdings: DataFrame, prices: DataFrame, rates: DataFrame, coins: DataFrame
) -> DataFrame:
    """Return ``positions`` for months that have rates, with coin attributes and amounts cast for conversion.

    The valuations are the largest relation in the warehouse, so as much work as possible happens before the fan-out.
    The month is the leading key of the sort-merge join, so the partitioned write needs no extra sort. Coin attributes
    are joined once per lot, and USD values are computed once per lot and day. The final ``observe`` preserves ordering
    and stops codegen from deferring that work, which would repeat it for each currency.
    """
    partitioning = Filing(col("price_date"))
    calendar = partitioning.label(rates.selectExpr("rate_date AS price_date"))
    months = calendar.groupBy(PARTITION).agg(expr("max(price_date) AS last_day"))
    enriched_lots = join_lookup(
        lots(holdings),
        coins.selectExpr("coin_id", "symbol", "name AS coin_name"),
        "coin_id",
    )
    monthly_lots = (
        explode_variants(enriched_lots, months)
        .where("acquired_date <= last_day")
        .drop("last_day")
    )
    daily_prices = partitioning.label(
        prices.select(
            "coin_key", "coin_id", "price_date", "price_usd", "daily_return_pct"
        )
    )
    return (
        _with_usd_valuation(
            salted_join(monthly_lots, daily_prices, PARTITION, "coin_id")
        )
        .withColumns(
            {name: cast_factor(f"{name}_usd", AMOUNT) for name in _CONVERTED_AMOUNTS}
        )
        .observe(f"positions-{uuid.uuid4().hex}", expr("count(*) AS lot_days"))
    )


def _daily_rates(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    return reporting_rates(rates, currencies).withColumn(
        "rate", cast_factor("rate_to_usd", RATE)
    )


def _convert_to_reporting_currencies(
    usd_positions: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Convert USD positions to each currency, broadcasting the rates as their size is bounded by days x currencies."""
    return usd_positions.join(
        broadcast(_daily_rates(rates, currencies)), "price_date"
    ).select(
        "holding_id",
        "coin_key",
        "currency_key",
        "date_key",
        "coin_id",
        "symbol",
        "coin_name",
        "price_date",
        "currency_code",
        "currency_name",
        "quantity",
        "acquired_date",
        "price_usd",
        "position_value_usd",
        "cost_basis_usd",
        "rate_to_usd",
        "is_filled_rate",
        "daily_return_pct",
        *(to_local(name, "rate").alias(f"{name}_local") for name in _CONVERTED_AMOUNTS),
        "unrealized_pnl_usd",
        "unrealized_pnl_pct",
        PARTITION,
    )


def summary(
    holdings: DataFrame, prices: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return portfolio value, cost basis, P&L and daily change per day and currency.

    The totals exactly match aggregating ``value_daily``. A local total is the sum of (downcast USD amount x rate) over
    all lots. Those products are exact, so the rate can be factored out and the lots aggregated once per day rather
    than once per day and currency.
    """
    rate = cast_factor("rate_to_usd", RATE)
    converted_totals = (
        _daily_totals(holdings, prices)
        .join(reporting_rates(rates, currencies), "price_date")
        .withColumns(
            {
                "total_value_local": try_multiply("convertible_value", rate),
                "total_cost_basis_local": try_multiply("convertible_cost", rate),
            }
        )
        .selectExpr(
            "*",
            "lag(total_value_local) OVER (PARTITION BY currency_code ORDER BY price_date) AS prev_total_value_local",
        )
    )
    return converted_totals.select(
        "date_key",
        "price_date",
        "currency_key",
        "currency_code",
        "currency_name",
        "holdings_count",
        "total_value_usd",
        "total_value_local",
        "total_cost_basis_usd",
        "total_cost_basis_local",
        "total_unrealized_pnl_usd",
        try_subtract("total_value_local", "total_cost_basis_local").alias(
            "total_unrealized_pnl_local"
        ),
        pct_change("total_value_usd", "total_cost_basis_usd").alias(
            "total_unrealized_pnl_pct"
        ),
        "prev_total_value_local",
        pct_change("total_value_local", "prev_total_value_local").alias(
            "day_over_day_change_pct"
        ),
        expr("is_filled_rate AS has_filled_rate"),
    )


def _daily_totals(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate USD totals per day.

    A distinct count of all holding IDs would shuffle every lot for every day. Unique IDs use a plain count instead,
    so only the few duplicate IDs are shuffled.
    """
    lots_df = lots(holdings)
    duplicate_ids = lots_df.groupBy("holding_id").count().where("count > 1")
    flagged_lots = join_lookup(
        lots_df,
        duplicate_ids.selectExpr("holding_id", "holding_id AS shared_id"),
        "holding_id",
    )
    usd_positions = positions(
        flagged_lots, prices.select("coin_id", "price_date", "price_usd")
    )
    return usd_positions.groupBy("price_date").agg(
        expr(
            "count(holding_id) - count(shared_id) + count(DISTINCT shared_id) AS holdings_count"
        ),
        expr("try_sum(position_value_usd) AS total_value_usd"),
        expr("try_sum(cost_basis_usd) AS total_cost_basis_usd"),
        expr("try_sum(unrealized_pnl_usd) AS total_unrealized_pnl_usd"),
        try_sum(cast_factor("position_value_usd", AMOUNT)).alias("convertible_value"),
        try_sum(cast_factor("cost_basis_usd", AMOUNT)).alias("convertible_cost"),
    )


def latest_valuation_dates(
    holdings: DataFrame, prices: DataFrame, count: int
) -> list[date]:
    """Return the last ``count`` dates on which any held lot has a price, newest first, without computing valuations."""
    first_purchases = (
        lots(holdings).groupBy("coin_id").agg(expr("min(acquired_date) AS held_since"))
    )
    latest_dates_sql = (
        f"slice(sort_array(collect_set(price_date), false), 1, {count}) AS days"
    )
    candidates = (
        prices.groupBy("coin_id")
        .agg(expr(latest_dates_sql))
        .join(first_purchases, "coin_id")
    )
    valuation_dates = candidates.selectExpr("explode(days) AS day", "held_since").where(
        "day >= held_since"
    )
    return sorted(valuation_dates.agg(collect_set("day")).first()[0], reverse=True)[
        :count
    ]


def latest_positions(
    holdings: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return ``positions`` for the latest date in ``value_daily``, without computing or reading earlier valuations."""
    lots_df = lots(holdings)
    daily_prices = prices.select("coin_id", "price_date", "price_usd")
    first_purchases = lots_df.groupBy("coin_id").agg(
        expr("min(acquired_date) AS held_since")
    )
    last_price_dates = daily_prices.groupBy("coin_id").agg(
        expr("max(price_date) AS price_date")
    )
    last_held_dates = last_price_dates.join(first_purchases, "coin_id").where(
        "price_date >= held_since"
    )
    last_day = (
        last_held_dates.selectExpr("max(price_date) AS rate_date")
        .join(rates, "rate_date", "left_semi")
        .first()
    )
    last_day_prices = daily_prices.where(
        col("price_date") == lit(last_day.rate_date if last_day else None)
    )
    return _with_usd_valuation(
        join_lookup(lots_df, last_day_prices, "coin_id", "inner")
    )
