"""Helpers for building small test inputs and comparing query results with their reference SQL."""

import io
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mintmark.sources.schemas import COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(38,18)": pa.decimal128(38, 18),
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_millis(text: str) -> int:
    return round(instant(text).timestamp() * 1000)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table, filling omitted columns with nulls. Dates, timestamps and decimals may be strings."""
    parsers = {"date": day, "timestamp": instant, "decimal(38,18)": Decimal}
    rows = list(rows)

    def build_column(field: str, dtype: str) -> pa.Array:
        values = [row.get(field) for row in rows]
        if dtype in parsers:
            values = [
                None if value is None else parsers[dtype](str(value))
                for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table(
        {
            field: build_column(field, dtype)
            for field, dtype in COLUMNS[table_name].items()
        }
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def load(load_id: str = "1", status: int = 0, at: str = "2024-01-31T02:00") -> dict:
    return {"load_id": load_id, "status": status, "inserted_at": at}


def price(coin: str, as_of: str | date, usd, **overrides) -> dict:
    """Build a raw price record, timestamped at midnight, for load 1."""
    record = {
        "coin_id": coin,
        "price_ts_ms": to_epoch_millis(str(as_of)),
        "price_date": as_of,
        "price_usd": usd,
    }
    return record | {"_ingested_at": "2024-01-31T02:00", "_load_id": "1"} | overrides


def make_snapshot(coin: str | None, at: str, usd, **overrides) -> dict:
    """Build a raw market snapshot record for load 1."""
    return {
        "id": coin,
        "symbol": coin,
        "name": coin,
        "current_price": usd,
        "_ingested_at": at,
        "_load_id": "1",
    } | overrides


def rate(quote: str, as_of: str | date, value, **overrides) -> dict:
    """Build a raw USD exchange rate record for load 1."""
    record = {"rate_date": str(as_of), "base": "USD", "quote": quote, "rate": value}
    return record | {"_ingested_at": "2024-01-31T02:00", "_load_id": "1"} | overrides


def make_lot(
    holding_id: int | None,
    coin: str | None,
    quantity,
    acquired_date: str | date | None,
    cost,
) -> dict:
    return dict(
        zip(
            COLUMNS["portfolio_holdings"],
            (holding_id, coin, quantity, acquired_date, cost),
        )
    )


def make_response(response_id: int, body: str | None, **overrides) -> dict:
    """Build a successful API response for load 9, which is absent from the load ledger unless a test adds it."""
    metadata = {
        "response_id": response_id,
        "load_id": "9",
        "run_ts": "2024-03-02T02:00",
        "http_status": 200,
    }
    return metadata | {"coin_id": "a", "window_days": 2, "body": body} | overrides


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL query against the input tables in ``folder`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for table_name in COLUMNS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a 1e-9 tolerance; other types are exact."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    exact_columns = [
        field.name
        for field in schema
        if field.name not in float_columns and not pa.types.is_list(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.cast(schema).sort_by(sort_keys), expected.cast(
        schema
    ).sort_by(sort_keys)
    for name in schema.names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = enumerate(zip(actual[name].to_pylist(), expected[name].to_pylist()))
            mismatches = [
                (index, actual_value, expected_value)
                for index, (actual_value, expected_value) in pairs
                if actual_value != expected_value
            ]
            index, actual_value, expected_value = mismatches[0]
            row = actual.slice(index, 1).to_pylist()
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {actual_value!r} for {expected_value!r} in {row}"
            )
