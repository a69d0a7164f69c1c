"""Test that the coin dimension takes its attributes from the latest snapshots without shuffling the full history."""

import re

from mintmark.models import dimensions
from mintmark.plans.relations import Relations
from tests.support import (
    load,
    get_query_plan,
    collect_sorted_rows,
    make_snapshot,
    write_inputs,
)


def test_selects_latest_snapshot_row_per_coin_not_per_timestamp(spark, tmp_path):
    snapshots = [
        make_snapshot("a", "2024-02-01", 9, max_supply=9, _load_id="2"),
        make_snapshot("a", "2024-02-02", 1, max_supply=8, market_cap=1),
        make_snapshot("a", "2024-02-02", 1, max_supply=7, market_cap=2),
        make_snapshot("a", "2024-02-03", None, max_supply=6),
        make_snapshot("b", "2024-02-01", 1, max_supply=5),
        make_snapshot(" B", "2024-02-02", 1),
    ]
    input_dir = write_inputs(
        tmp_path, load_ledger=[load("1"), load("2")], coins_markets_raw=snapshots
    )
    relations = Relations.of_folder(spark, input_dir)
    coins_df = relations["dim_coin"]
    assert collect_sorted_rows(coins_df, "coin_id", "max_supply", "snapshot_count") == [
        ("a", 7, 2),
        ("b", None, 2),
    ]
    expected_df = dimensions.coins(
        relations["stg_coin_snapshots"], relations["stg_coin_prices_daily"]
    )
    assert collect_sorted_rows(coins_df) == collect_sorted_rows(expected_df)
    assert not re.search(
        r"Aggregate\(keys?=\[[^]]*snapshot_ts.*market_cap", get_query_plan(coins_df)
    )
