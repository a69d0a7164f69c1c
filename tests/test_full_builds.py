"""Test that a full build cleans the price history only once, regardless of how many tables depend on it."""

from mintmark.plans.build import build, create_scratch_warehouse
from mintmark.plans.relations import PRICE_FACT, SNAPSHOT_FACT, Relations
from mintmark.settings import DEFAULT_AS_OF
from mintmark.storage.table import Table
from tests.markets import awkward_market, make_valid_market
from tests.support import day, make_df, price, collect_sorted_rows, write_inputs

DOWNSTREAM_MODELS = ("stg_fx_rates_filled", "dim_coin", "dim_date")
TABLES = (*DOWNSTREAM_MODELS, PRICE_FACT, SNAPSHOT_FACT)


def test_only_price_fact_scans_raw_price_history(spark, tmp_path, monkeypatch):
    files_read, original_replace = {}, Table.replace

    def replace_spy(table, df):
        files_read[table.path.rpartition("/")[2]] = " ".join(df.inputFiles())
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", replace_spy)
    input_dir = write_inputs(tmp_path, **awkward_market())
    relations = build(
        create_scratch_warehouse(spark, input_dir),
        DEFAULT_AS_OF,
        TABLES,
        full_refresh=True,
    )
    assert [
        name for name, files in files_read.items() if "coin_market_chart_raw" in files
    ] == [PRICE_FACT]
    view_relations = Relations.of_folder(spark, input_dir)
    for name in DOWNSTREAM_MODELS:
        assert collect_sorted_rows(relations[name]) == collect_sorted_rows(
            view_relations[name]
        )


def test_dimensions_include_backfill_skipped_by_incremental_fact(spark, tmp_path):
    warehouse = create_scratch_warehouse(
        spark, write_inputs(tmp_path, **make_valid_market())
    )
    build(warehouse, DEFAULT_AS_OF, [PRICE_FACT])
    backfill_df = make_df(spark, "coin_market_chart_raw", [price("a", "2024-01-01", 1)])
    warehouse.table("landed", "coin_market_chart_raw").append(backfill_df)
    relations = build(warehouse, DEFAULT_AS_OF, TABLES)
    assert collect_sorted_rows(relations[PRICE_FACT], "price_date")[0] == (
        day("2024-02-27"),
    )
    assert collect_sorted_rows(relations["dim_date"], "full_date")[0] == (
        day("2024-01-01"),
    )
    assert collect_sorted_rows(relations["dim_coin"], "coin_id", "days_of_history") == [
        ("a", 4),
        ("b", 3),
    ]
