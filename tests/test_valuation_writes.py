"""Tests that lot valuations, which outnumber all other rows, are written without an extra sort."""

import re

import pytest

from mintmark.models import queries
from mintmark.operators.joins import salted_join
from mintmark.plans.build import build_from_folder
from mintmark.plans.relations import MODELS
from mintmark.storage.table import PARTITION, Table
from tests.markets import make_valid_market
from tests.support import (
    day,
    make_lot,
    get_query_plan,
    price,
    rate,
    collect_sorted_rows,
    write_inputs,
)

MART = "mart_portfolio_value_daily"


def test_valuations_need_no_extra_sort_for_partitioned_write(spark, tmp_path):
    price_dates = ("2023-12-30", "2023-12-31", "2024-01-15", "2024-02-01", "2024-02-28")
    acquired_dates = (
        "1900-01-01",
        "2023-12-31",
        "2024-01-16",
        "2024-01-16",
        "2024-02-29",
    )
    tables = {
        "coin_market_chart_raw": [
            price(coin_id, price_date, 3)
            for coin_id in ("a", "unnamed")
            for price_date in price_dates
        ],
        "fx_rates_raw": [rate("EUR", price_dates[0], 2)],
        "portfolio_holdings": [
            make_lot(1, coin_id, 1, acquired_date, 1)
            for coin_id in ("a", "unnamed")
            for acquired_date in acquired_dates
        ],
    }
    relations = build_from_folder(
        spark,
        write_inputs(tmp_path, **make_valid_market() | tables),
        MART,
        *MODELS[MART].reads
    )
    assert collect_sorted_rows(
        relations[MART],
        "coin_id",
        "acquired_date",
        "price_date",
        "price_local",
        "symbol",
    ) == sorted(
        (coin_id, day(acquired_date), day(price_date), price_local, symbol)
        for coin_id, symbol in {"a": "A", "unnamed": None}.items()
        for acquired_date in acquired_dates
        for price_date in price_dates
        for price_local in (3, 6)
        if price_date >= acquired_date
    )

    partitioned_df = relations.compute_filed(MART)
    # Spark would rewrite a nullable partition column and then sort by the rewritten expression.
    assert not partitioned_df.schema[PARTITION].nullable
    assert (
        "Sort ["
        not in get_query_plan(partitioned_df.sortWithinPartitions(PARTITION)).partition(
            "SortMergeJoin"
        )[0]
    )


def test_valuation_write_does_not_reprocess_raw_snapshots(spark, tmp_path, monkeypatch):
    input_files_by_table = {}
    original_replace = Table.replace

    def spy_replace(table, rows):
        input_files_by_table[table.path.rpartition("/")[2]] = " ".join(
            rows.inputFiles()
        )
        original_replace(table, rows)

    monkeypatch.setattr(Table, "replace", spy_replace)
    valuations_df = queries.mart_portfolio_value_daily(
        spark, write_inputs(tmp_path, **make_valid_market())
    )
    assert collect_sorted_rows(valuations_df, "symbol", "position_value_local") == [
        ("A", 20),
        ("A", 30),
        ("A", 40),
        ("A", 60),
    ]
    assert "coins_markets_raw" not in input_files_by_table[MART]


def test_position_decimals_are_decoded_once_for_all_currencies(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    relations = build_from_folder(
        session, write_inputs(tmp_path, **make_valid_market()), *MODELS[MART].reads
    )
    codegen_stages = get_query_plan(relations.compute_filed(MART), "codegen").split(
        "== Subtree"
    )
    (conversion_stage,) = [
        stage for stage in codegen_stages if " AS price_local#" in stage
    ]
    per_position_code, per_currency_code = re.split(
        r"while \(bhj_matches_\d+\.hasNext", conversion_stage
    )
    decimal_decode_pattern = re.compile(r"inputadapter_row_\d+\.getDecimal")
    assert decimal_decode_pattern.search(per_position_code)
    assert not decimal_decode_pattern.search(per_currency_code)


@pytest.mark.parametrize(("spare_partitions", "waves"), [(-1, 1), (0, 1), (1, 2)])
def test_salted_join_rounds_partition_count_up_to_multiple_of_cores(
    spark, spare_partitions, waves
):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", num_cores + spare_partitions)
    skewed_df = session.range(500).selectExpr("id % 2 AS key", "id AS value")
    joined_df = salted_join(
        skewed_df, session.range(6).selectExpr("id % 2 AS key", "id AS step"), "key"
    )
    assert joined_df.rdd.getNumPartitions() == waves * num_cores
    assert collect_sorted_rows(joined_df) == sorted(
        (n % 2, n, step) for n in range(500) for step in range(n % 2, 6, 2)
    )
