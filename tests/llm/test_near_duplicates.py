"""Test near-duplicate clustering against brute-force lower and upper bounds."""

from itertools import combinations

import numpy as np

from mintmark.llm import near_duplicates
from mintmark.llm.arrays import hash_tokens
from mintmark.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
    split_words,
)
from tests.llm.support import documents, replace_words, generate_text
from tests.llm.test_arrays import edit_distance
from tests.support import get_query_plan, collect_sorted_rows


def minhash_similarity(left: str, right: str) -> float:
    sketches = [
        OrderMinHash().sketch(hash_tokens(split_words(text.encode())))
        for text in (left, right)
    ]
    return np.mean(sketches[0] == sketches[1])


def jaccard(left: list, right: list) -> float:
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(seed, 100) for seed in range(8)]
    text = " ".join(parts)
    assert minhash_similarity(text, text.upper()) == 1
    assert minhash_similarity(text, replace_words(text, 400)) > 0.9
    assert minhash_similarity(text, " ".join(reversed(parts))) < 0.3
    assert minhash_similarity(text, " ".join([text] * 4)) < 0.3


def test_clusters_include_all_similar_pairs_and_only_verified_edges(spark):
    base = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 80)
    texts = [
        replace_words(base, *range(0, 120, step), mark=step)
        for step in (3, 5, 8, 15, 40, 70, 200)
    ]
    texts += [
        " ".join(generate_text("chain", 200).split()[start : start + 100])
        for start in range(0, 100, 8)
    ]
    texts += [f"{boilerplate} {generate_text(n, n)}" for n in range(2, 50, 2)]
    texts += [f"{generate_text(-n, n)} {boilerplate}" for n in range(2, 50, 4)]
    texts += [" ".join(np.roll(base.split(), 60)), generate_text("alone", 120)]
    np.random.default_rng(0).shuffle(texts)
    clusters = dict(
        collect_sorted_rows(cluster_near_duplicates(documents(spark, enumerate(texts))))
    )

    components = {doc_id: {doc_id} for doc_id in range(len(texts))}
    for (a, left), (b, right) in combinations(enumerate(map(str.split, texts)), 2):
        if jaccard(left, right) > 0 and 5 * edit_distance(left, right) <= max(
            len(left), len(right)
        ):
            assert clusters[a] == clusters[b] or jaccard(left, right) < 0.8
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    assert all(
        root <= doc_id and root in components[doc_id] and clusters[root] == root
        for doc_id, root in clusters.items()
    )


def test_large_cluster_needs_few_alignments_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    base = generate_text("base", 150)
    rows = [
        (n, replace_words(base, n % 150, mark=n) if n % 3 else base)
        for n in range(1500)
    ]
    assert {
        row.class_id
        for row in cluster_near_duplicates(documents(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 5000


def test_pairwise_matches_are_preserved_in_large_cluster(spark):
    # Synthetic data: copies of one text, each with 3% of its words replaced.
    base = generate_text("base", 400)
    rng = np.random.default_rng(0)
    texts = [
        base,
        *(
            replace_words(base, *rng.choice(400, 12, replace=False), mark=n)
            for n in range(300)
        ),
    ]
    min_similarity = OrderMinHash().least_agreements / near_duplicates.SKETCH_COMPONENTS
    pairwise_matches = [
        n
        for n, text in enumerate(texts)
        if minhash_similarity(base, text) >= min_similarity
    ]
    clusters = dict(
        collect_sorted_rows(cluster_near_duplicates(documents(spark, enumerate(texts))))
    )
    assert len(pairwise_matches) > 290
    assert [n for n in pairwise_matches if clusters[n] != 0] == []


def test_candidate_pairs_are_unique_across_buckets(spark):
    rng = np.random.default_rng(0)
    pivot_flags = {
        (bucket, n): bool(rng.random() < 0.2)
        for bucket in range(8)
        for n in range(20)
        if rng.random() < 0.7
    }
    rows = [(*membership, is_pivot) for membership, is_pivot in pivot_flags.items()]
    members_df = spark.createDataFrame(rows, "bucket int, doc_id int, is_pivot boolean")
    stub_columns = [
        "doc_id AS root",
        "9 AS n_words",
        "9 AS overlap",
        *(f"0L AS {name}" for name in near_duplicates.BIT_PLANE_COLUMNS),
    ]
    pairs_df = near_duplicates._generate_pivot_pairs(
        members_df.selectExpr("*", *stub_columns), OrderMinHash()
    )
    collisions = [
        (a[1], b[1])
        for a, b in combinations(pivot_flags, 2)
        if a[0] == b[0] and (pivot_flags[a] or pivot_flags[b])
    ]
    assert len(set(collisions)) < len(collisions)
    assert "Aggregate" not in get_query_plan(pairs_df)
    assert sorted(
        tuple(sorted(pair))
        for pair in collect_sorted_rows(pairs_df, "doc_id", "pivot_id")
    ) == sorted(set(collisions))


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 30)
    long_text = generate_text(2, 40_000)
    rows = [
        (None, text),
        (9, text),
        (9, text),
        (8, text),
        (8, "!"),
        (1, None),
        (2, ""),
        (3, " \n"),
    ]
    rows += [
        (4, "Two  words"),
        (5, "two\nwords"),
        (6, "two swords"),
        (-1, long_text),
        (-2, replace_words(f"{long_text} more", 7, 999)),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(cluster_near_duplicates(docs_df)) == [
        (None, None),
        (-2, -2),
        (-1, -2),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (-2,),
        (1,),
        (4,),
        (6,),
        (8,),
    ]
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
