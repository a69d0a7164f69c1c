"""Test that vectorized valuations written with Arrow match those joined and written natively by Spark."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from mintmark.definitions import render_definition
from mintmark.models import portfolio
from mintmark.plans.build import build_from_folder
from mintmark.plans.relations import MODELS, RATE_FACT, Relations
from mintmark.storage.expansion import Expansion
from mintmark.storage.table import PARTITION, Table
from tests.markets import make_valid_market
from tests.support import (
    assert_same_rows,
    make_lot,
    price,
    rate,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

MART = "mart_portfolio_value_daily"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    # Synthetic data: null, negative, overflowing and maximum amounts, and FX rates that start after the first prices.
    days = ("2023-12-31", "2024-01-30", "2024-01-31", "2024-02-01")
    max_amount = "999999999999999999.999999"
    amounts = [
        (2, 10),
        (2, 10),
        (None, None),
        ("-0.0000005", "-0.0000005"),
        ("1e13", "1e18"),
        (0, max_amount),
    ]
    tables = {
        "coin_market_chart_raw": [
            price(coin, price_date, n)
            for coin in ("a", "é")
            for n, price_date in enumerate(days, start=1)
        ],
        "fx_rates_raw": [
            rate("EUR", days[2], "0.123456785"),
            rate("IDR", days[2], "999999.99999999"),
            rate("XXX", days[3], "1000000"),
        ],
        "portfolio_holdings": [
            *(make_lot(1, "a", quantity, days[0], cost) for quantity, cost in amounts),
            make_lot(None, "é", 1, "1500-01-01", f"-{max_amount}"),
        ],
    }
    return write_inputs(
        tmp_path_factory.mktemp("expansion"), **make_valid_market() | tables
    )


@pytest.fixture(scope="module")
def relations(spark, folder) -> Relations:
    return build_from_folder(spark, folder, MART, *MODELS[MART].reads)


def test_build_writes_exact_valuations_with_arrow(relations, folder):
    stored_df = relations[MART]
    assert {
        pq.read_metadata(url).created_by.split()[0] for url in stored_df.inputFiles()
    } == {"parquet-cpp-arrow"}
    assert stored_df.dtypes == relations.compute(MART).dtypes
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        relations.compute(MART)
    )
    assert_same_rows(stored_df.toArrow(), run_sql(render_definition(MART), folder))
    assert collect_sorted_rows(stored_df, "cost_basis_local")[-1] == (
        Decimal("999999999999989999999999.00000000000001"),
    )


def test_valuation_batch_size_is_bounded(spark, relations, tmp_path, monkeypatch):
    monkeypatch.setattr(portfolio, "VALUATIONS_AT_ONCE", 8)
    table = Table(spark, str(tmp_path / "a table"))
    table.replace(relations.compute_for_writing(MART))
    file_metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert (
        max(
            metadata.row_group(n).num_rows
            for metadata in file_metadata
            for n in range(metadata.num_row_groups)
        )
        == 8
    )
    assert table.partitions == ["2024-01", "2024-02"]
    assert collect_sorted_rows(spark.sql(table.as_sql())) == collect_sorted_rows(
        relations[MART]
    )


def test_writes_empty_table_when_fx_rates_are_empty(spark, relations, tmp_path):
    inputs = {name: relations[name] for name in MODELS[MART].reads} | {
        RATE_FACT: relations[RATE_FACT].limit(0)
    }
    table = Table(spark, str(tmp_path))
    table.replace(portfolio.expanding_value_daily(*inputs.values()))
    assert (table.read().dtypes, table.read().count()) == (relations[MART].dtypes, 0)


def test_writes_same_rows_to_filesystem_unsupported_by_arrow(
    spark, relations, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.valuations.link./data", tmp_path.as_uri()
    )
    table = Table(spark, "viewfs://valuations/data/table")
    table.replace(relations.compute_for_writing(MART))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(relations[MART])


def test_failed_task_output_is_not_visible_to_readers(spark, tmp_path):
    def fail_after_last_batch(batch):
        yield pa.table(batch)
        if batch[PARTITION][0].as_py() == "2":
            raise OSError("stopped")

    df = spark.range(3, numPartitions=1).selectExpr("id", f"string(id) AS {PARTITION}")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(7, 8))
    with pytest.raises(PythonException, match="stopped"):
        table.replace(Expansion(df, df, fail_after_last_batch))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(7,)]
    (uncommitted_dir,) = table.unused_folders()
    assert len(list(Path(uncommitted_dir).rglob(".part-*"))) == 3
    assert spark.read.schema("id bigint").parquet(uncommitted_dir).isEmpty()
