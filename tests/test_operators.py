"""Tests of the generic operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from mintmark.execution import create_literal_dataframe, get_parallelism
from mintmark.operators.basics import distinct_dates_subquery
from mintmark.operators.components import find_connected_components
from mintmark.operators.joins import (
    forward_fill,
    explode_variants,
    join_lookup,
    salted_join,
)
from mintmark.operators.median import compute_daily_median
from mintmark.operators.series import fading_mean, collapse_consecutive_runs
from mintmark.operators.similarity import (
    TilingConfig,
    find_similar_pairs,
    find_spanning_edges,
)
from mintmark.operators.versions import count_changes, deduplicate_by_key
from tests.support import day, instant, get_query_plan, collect_sorted_rows

TINY_TILES = TilingConfig(cell=10, tile_residents=25, tile_visitors=100)


def compute_expected_roots(edges) -> dict:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components: dict = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_deduplicate_by_key_keeps_latest_row_intact(spark):
    rows = [
        ("k", 2, None, "b"),
        ("k", 2, None, "a"),
        ("k", 1, 9, "z"),
        ("k", None, 9, "z"),
        (None, None, None, None),
    ]
    versions_df = create_literal_dataframe(
        spark, rows, "key string, stamp int, size int, note string"
    ).repartition(3)
    assert collect_sorted_rows(deduplicate_by_key(versions_df, ["key"], ["stamp"])) == [
        (None, None, None, None),
        ("k", 2, None, "b"),
    ]


def test_count_changes_uses_null_safe_equality(spark):
    schema = "part int, key int, value int"
    before_df = create_literal_dataframe(
        spark, [(1, 1, None), (1, 2, None), (1, 3, 5), (2, 4, 5)], schema
    )
    after_df = create_literal_dataframe(
        spark, [(1, 1, None), (1, 2, 0), (1, 5, None)], schema
    )
    assert collect_sorted_rows(count_changes(before_df, after_df, ["key"], "part")) == [
        (1, 3, 3, 1, 1, 1),
        (2, 1, 0, 0, 1, 0),
    ]


def test_count_changes_compares_at_full_precision_without_shuffling_values(spark):
    def make_version(change: int):
        return spark.range(5).selectExpr(
            "id DIV 5 AS part",
            "id AS key",
            f"timestamp_micros(if(id = 0, {change}, 0)) AS instant",
            f"CAST(if(id = 1, '1.00000000000000000{change}', '1') AS decimal(38,18)) AS amount",
            f"if(id = 2 AND {change} = 0, 7, NULL) AS one",
            f"if(id = 2 AND {change} = 1, 7, NULL) AS other",
            f"CAST(1 AS decimal(9,{change})) AS retyped",
        )

    changes_df = count_changes(make_version(0), make_version(1), ["key"], "part")
    assert get_query_plan(changes_df).count("sha2(") == 2
    assert collect_sorted_rows(changes_df) == [(0, 5, 5, 0, 0, 3)]


def test_forward_fill_returns_latest_event_as_of_each_date(spark):
    rng = random.Random(1)
    calendar = [day("2024-01-01") + timedelta(days=n) for n in range(40)]
    events = [
        (key, date, rng.choice([None, 1, 2]))
        for key in "abc"
        for date in rng.sample(calendar, 6)
    ]
    requested_dates = rng.choices(calendar, k=30)
    dates_subquery = distinct_dates_subquery(
        create_literal_dataframe(
            spark, [(None,), *((date,) for date in requested_dates)], "asked date"
        ),
        "asked",
    )
    filled_df = forward_fill(
        create_literal_dataframe(spark, events, "key string, since date, value int"),
        "key",
        "since",
        dates_subquery,
        "day",
    )
    expected = [
        (key, date, *max(prior_events, key=lambda event: event[0]))
        for key in "abc"
        for date in sorted(set(requested_dates))
        if (
            prior_events := [
                event[1:] for event in events if event[0] == key and event[1] <= date
            ]
        )
    ]
    assert collect_sorted_rows(filled_df) == expected


@pytest.mark.parametrize(
    "hot_value", ["id", "0"], ids=["different rows", "identical rows"]
)
def test_salted_join_matches_inner_join_and_distributes_hot_key(spark, hot_value):
    skewed_df = spark.range(1003).selectExpr(
        "nullif(greatest(id - 989, 0), 13) AS key", f"{hot_value} AS value"
    )
    series_df = spark.range(12).selectExpr(
        "id AS key", "explode(sequence(1, 5)) AS step"
    )
    joined_df = salted_join(skewed_df, series_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(series_df, "key")
    )
    rows_per_partition = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert len(rows_per_partition) == get_parallelism(spark)
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_salted_join_is_deterministic_after_shuffle_output_loss(spark):
    skewed_df = spark.range(500).selectExpr(
        "greatest(id - 490, 0) AS key", "id DIV 100 AS value"
    )
    joined_df = salted_join(
        skewed_df,
        spark.range(10).selectExpr("id AS key", "explode(array(1, 2)) AS step"),
        "key",
    )
    with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
    rows_before = sorted(with_partition_id_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(with_partition_id_df.collect()) == rows_before


def test_join_lookup_matches_left_join_and_allows_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(5000).selectExpr(
        "nullif(greatest(id - 4979, 0), 20) AS key", "id"
    )
    counts_df = skewed_df.where("key IS NULL OR key < 10").groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        joined_df.collect()
        joined_df.explain()
        return "skew=true" in capsys.readouterr().out

    lookup_join_df = join_lookup(skewed_df, counts_df, "key")
    left_join_df = skewed_df.join(counts_df, "key", "left")
    assert (uses_skew_join(lookup_join_df), uses_skew_join(left_join_df)) == (
        True,
        False,
    )
    assert collect_sorted_rows(lookup_join_df) == collect_sorted_rows(left_join_df)


def test_explode_variants_repeats_each_row_per_variant(spark):
    variants_df = create_literal_dataframe(
        spark, [("a", None), ("b", 1)], "code string, size int"
    )
    assert collect_sorted_rows(explode_variants(spark.range(2), variants_df)) == [
        (0, "a", None),
        (0, "b", 1),
        (1, "a", None),
        (1, "b", 1),
    ]


def test_daily_median_is_exact(spark):
    rng = random.Random(2)
    groups = [
        [1],
        [1, 2],
        [-(10**18) + 1, 10**18 - 1],
        [0] * 50 + [1] * 50,
        [-1_500_000, -2_500_003],
    ]
    groups += [
        [rng.randint(-(10**digits), 10**digits) for _ in range(rng.randint(1, 80))]
        for digits in range(12)
    ]
    groups = [[Decimal(unscaled).scaleb(-6) for unscaled in group] for group in groups]
    dates = [
        day("2024-01-01") + timedelta(days=offset) for offset in range(len(groups))
    ]
    rows = [
        (date, value) for date, group in zip(dates, groups) for value in (None, *group)
    ] + [(day("2023-01-01"), None)]
    medians_df = compute_daily_median(
        create_literal_dataframe(spark, rows, "day date, size decimal(18,6)"),
        "day",
        "size",
    )
    assert collect_sorted_rows(medians_df) == list(
        zip(dates, map(statistics.median, groups))
    )


def test_consecutive_runs_merge_across_hours_and_split_within_hours(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for key, colours in {
        "flips": ["r", "g", None],
        "calm": ["r"] * 12 + ["g"],
        "void": [None],
    }.items():
        timestamps = [
            instant("2024-01-01") + timedelta(minutes=n)
            for n in sorted(rng.sample(range(900), 80))
        ]
        series = [(key, timestamp, rng.choice(colours)) for timestamp in timestamps]
        runs = [list(run) for _, run in groupby(series, key=lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n, run[0][2], run[0][1], end, len(run))
            for n, (run, end) in enumerate(zip(runs, end_times), 1)
        ]
        rows += series
    runs_df = collapse_consecutive_runs(
        create_literal_dataframe(
            spark, rows, "key string, seen timestamp, colour string"
        ),
        "key",
        "seen",
        ["colour"],
    )
    assert collect_sorted_rows(runs_df) == sorted(expected)


@pytest.mark.parametrize(("decay", "length"), [(0.94, 30_000), (0.01, 500)])
def test_ewma_matches_recurrence_for_long_series(spark, decay, length):
    rng = random.Random(4)
    series = {
        "busy": [rng.choice([0, 1e-12, 3.0, 1e24]) for _ in range(length)],
        "dying": [1e24] + [0.0] * length,
    }
    rows = [
        (key, step, float(value))
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    ewma_df = fading_mean(
        create_literal_dataframe(spark, rows, "key string, step int, size double"),
        "key",
        "step",
        "size",
        decay,
    )
    expected = [
        mean
        for values in series.values()
        for mean in accumulate(values, lambda acc, x: decay * acc + (1 - decay) * x)
    ]
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted_rows(ewma_df)],
        expected,
        rtol=1e-9,
        atol=1e-290,
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        (700, 700),
    ]
    edges += [(rng.randrange(800, 900), rng.randrange(800, 900)) for _ in range(60)]
    assert collect_sorted_rows(
        find_connected_components(
            create_literal_dataframe(spark, edges, "a int, b int")
        )
    ) == sorted(compute_expected_roots(edges).items())


@pytest.fixture(scope="module")
def points(spark):
    """Return a DataFrame of unit vectors and their ground-truth similar pairs.

    The vectors form one dense cluster and many loose clusters whose similarities straddle the threshold.
    """
    rng = np.random.default_rng(6)
    loose_clusters = np.repeat(rng.normal(size=(60, 30)), 6, axis=0) + rng.normal(
        scale=0.23, size=(360, 30)
    )
    dense_cluster = rng.normal(size=30) + rng.normal(scale=1e-6, size=(180, 30))
    matrix = np.vstack([loose_clusters, dense_cluster])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = [f"{'é😀￮z'[n % 4]}{n}" for n in rng.permutation(len(matrix))]
    cosines = matrix @ matrix.T
    pairs = {
        (ids[i], ids[j]): cosines[i, j]
        for i, j in np.argwhere(cosines >= 0.95)
        if ids[i] < ids[j]
    }
    return (
        create_literal_dataframe(
            spark, list(zip(ids, matrix.tolist())), "id string, vector array<double>"
        ),
        pairs,
    )


def test_similarity_join_has_high_recall_near_threshold_and_no_false_positives(points):
    vectors_df, expected = points
    actual = {
        (a, b): cosine
        for a, b, cosine in find_similar_pairs(vectors_df, 0.95).collect()
    }
    assert actual.keys() <= expected.keys()
    borderline_pairs = [pair for pair, cosine in expected.items() if cosine < 0.955]
    assert (
        len(borderline_pairs) > 50
        and np.mean([pair in actual for pair in borderline_pairs]) > 0.97
    )
    np.testing.assert_allclose(
        list(actual.values()), [expected[pair] for pair in actual]
    )


def test_similarity_join_returns_all_pairs_for_duplicate_vectors(spark):
    rows = [
        *((name, [1.0, 0.0]) for name in "ace"),
        *((name, [0.96, 0.28]) for name in "bd"),
        ("f", [0.0, 1.0]),
    ]
    actual = collect_sorted_rows(
        find_similar_pairs(
            create_literal_dataframe(spark, rows, "id string, vector array<double>"),
            0.95,
        ),
        "a",
        "b",
    )
    assert actual == [(a, b) for a in "abcde" for b in "abcde" if a < b]


@pytest.mark.parametrize(
    "sizes", [TilingConfig(), TINY_TILES], ids=["few cells", "many cells and tiles"]
)
def test_spanning_edges_preserve_components_with_far_fewer_rows(points, sizes):
    vectors_df, pairs = points
    edges = collect_sorted_rows(find_spanning_edges(vectors_df, 0.95, sizes))
    assert compute_expected_roots(edges) == compute_expected_roots(pairs)
    assert len(edges) < len(pairs) / 5


def test_spanning_edges_are_exact_within_rounding_error_of_threshold(spark):
    angles = {"a": 0, "b": np.arccos(0.95 + 1e-9), "c": -np.arccos(0.95 - 1e-9)}
    rows = [
        (name, [float(np.cos(angle)), float(np.sin(angle))])
        for name, angle in angles.items()
    ]
    edges_df = find_spanning_edges(
        create_literal_dataframe(spark, rows, "id string, vector array<double>"), 0.95
    )
    assert compute_expected_roots(collect_sorted_rows(edges_df)) == {"b": "a"}
