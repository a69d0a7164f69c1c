"""Test that rendezvous sharding respects shard weights and minimizes data movement on rebalancing."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from mintmark.llm.sharding import (
    assign_shards,
    find_moved_records,
    rendezvous_shard,
    write_shards,
)
from tests.llm.support import documents
from tests.support import collect_sorted_rows


@pytest.fixture
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def test_shard_sizes_match_weights_and_slots_are_contiguous(records):
    assignments = collect_sorted_rows(
        assign_shards(records, [1, 0, 2, 5]), "shard", "slot"
    )
    sizes = Counter(shard for shard, _ in assignments)
    assert sizes == pytest.approx({0: 2500, 2: 5000, 3: 12_500}, rel=0.05)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_records_move_only_to_added_or_from_removed_shards(records):
    target_shards = collect_sorted_rows(
        find_moved_records(records, [1] * 8, [1] * 9), "new_shard"
    )
    assert Counter(target_shards) == pytest.approx({(8,): 20_000 / 9}, rel=0.05)
    assert set(
        collect_sorted_rows(find_moved_records(records, [1, 1, 1], [1, 0, 1]), "shard")
    ) == {(1,)}


def test_assignments_depend_only_on_key_values(spark, records):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert collect_sorted_rows(assign_shards(records, [1, 1])) == collect_sorted_rows(
        assign_shards(other_session.range(20_000).toDF("doc_id"), [1, 1])
    )
    int_shard, long_shard = (
        rendezvous_shard(col("doc_id").cast(dtype), [1, 1]) for dtype in ("int", "long")
    )
    assert records.where(int_shard != long_shard).isEmpty()


def test_plan_avoids_python_udfs_and_whole_shard_windows(records, capsys):
    assign_shards(records, [1, 1]).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)
    assert re.search(r"row_number\(\) windowspecdefinition\(group#\d+, slice#", plan)


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs_df = documents(
        spark, [(None, "a"), (None, None), (1, ""), (1, ""), (2, "long " * 100_000)]
    )
    write_shards(docs_df, str(tmp_path / "shards"), [1] * 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "group"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "group")
    assert [
        len(set(collect_sorted_rows(written_df, "shard", column)))
        for column in ("doc_id", "slot")
    ] == [3, 5]
    assert assign_shards(documents(spark, []), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(lit(1), weights)
