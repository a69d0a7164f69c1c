"""Cluster near-duplicate documents using Order MinHash (Marçais et al., 2019) and banded alignment.

Each word shingle is tagged with its occurrence index. For each hash function, the shingles with the smallest hashes
are selected in text order, so a sketch component matches only if both texts contain those shingles in the same order.
Texts with enough matching components become candidate pairs, which are then verified by alignment.

Buckets are neither capped in size nor expanded into all pairs:

- Exact duplicates are removed first and later assigned to the cluster of their original.
- Candidates match in at least t components, so each text can skip its t - 1 largest buckets without missing any
  (prefix filtering; Chaudhuri et al., 2006). This keeps buckets caused by boilerplate nearly empty.
- Each pass aligns a bucket's members with only a few pivots, skipping pairs already in the same cluster. The pivots are
  then removed, and the bucket is done once the rest form one cluster. One pass resolves any number of near duplicates.
- Texts dominated by a common passage match in many components without being similar. After the first pass, we count
  the words each text shares with any other cluster. Every unshared word costs an edit, which bounds its edit similarity
  to all other clusters at once. The remaining candidates are compared pairwise, which is quadratic among such texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from mintmark.execution import Keep, materialize, get_parallelism, workspace
from mintmark.llm.alignment import is_within_edit_distance
from mintmark.llm.arrays import (
    find_equal_runs,
    hash_ngrams,
    mix64,
    generate_odd_multipliers,
    segmented_arange,
    hash_tokens,
)
from mintmark.llm.corpus import (
    prefiltered_inner_join,
    deduplicate_by_doc_id,
    texts,
    prefiltered_anti_join,
)
from mintmark.llm.shared_keys import (
    count_duplicate_key_records,
    find_duplicate_key_records,
)
from mintmark.llm.tasks import map_groups, map_rows
from mintmark.operators.components import find_connected_components
from mintmark.operators.joins import join_lookup

SKETCH_COMPONENTS = 64
# Bucket members carry the low bits of each component, one 64-bit plane per bit, to count matching components.
BIT_PLANE_COLUMNS = ("plane0", "plane1", "plane2", "plane3")
# The first pass uses one pivot per bucket. Each later pass multiplies the pivot count by this factor.
PIVOT_GROWTH_FACTOR = 32
# Clusters up to this size are treated as one word set, so words shared only within a cluster do not count as overlap.
SMALL_CLUSTER_SIZE = 32
HASH_BATCH_SIZE = 1 << 20
# Approximate number of pivot words a task holds in memory at a time.
PIVOT_WORDS = 1 << 19
# Size of the word lookup table. Hash collisions can only overestimate similarity.
WORD_SLOTS = 1 << 17


def split_words(text: bytes) -> list[bytes]:
    """Lowercase a text and split it on ASCII whitespace."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    ).split()


def hash_ngram_occurrences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` words together with its occurrence index."""
    ngrams = hash_ngrams(hashes, length)
    counts = find_equal_runs(np.sort(ngrams))[1]
    if len(counts) < len(ngrams):
        ngrams[np.argsort(ngrams, kind="stable")] += mix64(
            segmented_arange(counts).astype(np.uint64)
        )
    return ngrams


def labelled_words(text: bytes) -> np.ndarray:
    """Hash each word with its occurrence index. Shared hashes give an upper bound on the words an alignment matches."""
    return hash_ngram_occurrences(hash_tokens(split_words(text)), 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash with ``shingle`` words per shingle, ``picks`` shingles per component and a ``similarity`` threshold.

    Two texts are linked only if their word-level edit similarity, 1 - distance / max length, reaches ``similarity``.
    Pairs whose shingles also reach that Jaccard similarity, in the same order, are missed with probability at most
    ``miss_rate``. Recall drops when scattered edits leave fewer shared shingles, and is low below a Jaccard of 0.5.
    """

    shingle: int = 5
    picks: int = 2
    similarity: float = 0.8
    miss_rate: float = 5e-4

    @cached_property
    def least_agreements(self) -> int:
        """Matching components required of a candidate pair: the highest binomial threshold ``miss_rate`` allows."""
        match_prob = self.similarity**self.picks
        miss_prob = 0.0
        for count in range(SKETCH_COMPONENTS):
            miss_prob += (
                math.comb(SKETCH_COMPONENTS, count)
                * match_prob**count
                * (1 - match_prob) ** (SKETCH_COMPONENTS - count)
            )
            if miss_prob > self.miss_rate:
                return max(count, 1)
        return SKETCH_COMPONENTS

    @cached_property
    def _seeds(self) -> np.ndarray:
        return generate_odd_multipliers(SKETCH_COMPONENTS)

    def shingles(self, hashes: np.ndarray) -> np.ndarray:
        """Return occurrence-tagged shingles for a non-empty array of word hashes. Short inputs yield one shingle."""
        return hash_ngram_occurrences(hashes, min(self.shingle, len(hashes)))

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        shingles = self.shingles(hashes)
        shingles32 = shingles.astype(np.uint32)
        multipliers = self._seeds.astype(np.uint32)
        positions = np.empty(
            (min(self.picks, len(shingles)), SKETCH_COMPONENTS), np.int64
        )
        step = max(1, HASH_BATCH_SIZE // len(shingles))
        for start in range(0, SKETCH_COMPONENTS, step):
            permuted = multipliers[start : start + step, None] * shingles32
            for rank_positions in positions:
                rank_positions[start : start + step] = min_indices = permuted.argmin(
                    axis=1
                )
                permuted[np.arange(len(min_indices)), min_indices] = 0xFFFFFFFF
        components = self._seeds
        for selected in shingles[np.sort(positions, axis=0)]:
            components = mix64(components + selected)
        return components

    def is_similar(self, text_a: bytes, text_b: bytes) -> bool:
        words_a = split_words(text_a)
        words_b = split_words(text_b)
        return is_within_edit_distance(
            words_a,
            words_b,
            math.floor((1 - self.similarity) * max(len(words_a), len(words_b)) + 1e-9),
        )


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component of near duplicates.

    Case and whitespace are ignored, so all texts without words, including nulls, form one cluster. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id are never linked and get a null ``class_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    corpus = deduplicate_by_doc_id(texts(docs))
    clustered = corpus.select("doc_id").join(
        _find_duplicates(corpus, method), "doc_id", "left"
    )
    return clustered.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, unchanged. Rows with a null id are kept."""
    docs = deduplicate_by_doc_id(docs)
    return prefiltered_anti_join(docs, _find_duplicates(texts(docs), method))


def _find_duplicates(corpus: DataFrame, method: OrderMinHash) -> DataFrame:
    """Materialize ``doc_id`` and ``class_id`` for every document except the one with the smallest id in its cluster."""
    corpus = corpus.where("doc_id IS NOT NULL")
    with workspace(corpus.sparkSession, "near-duplicates") as checkpoint:
        sketches = checkpoint(_compute_sketches(corpus, method))
        originals = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("size")
        )
        exact_dups = join_lookup(
            sketches.select("doc_id", "digest"),
            originals.where("size > 1"),
            "digest",
            "inner",
        )
        exact_dups = checkpoint(
            exact_dups.where("doc_id != original").select("doc_id", "original")
        )
        candidates = checkpoint(
            _find_candidates(
                prefiltered_anti_join(sketches.where("n_words > 0"), exact_dups),
                sketches.count(),
                method,
                checkpoint,
            )
        )
        roots = _cluster_candidates(
            candidates,
            checkpoint(prefiltered_inner_join(corpus, candidates.select("doc_id"))),
            method,
            checkpoint,
        )
        exact_dup_roots = exact_dups.join(
            roots.withColumnRenamed("node", "original"), "original", "left"
        )
        clusters = exact_dup_roots.selectExpr(
            "doc_id", "coalesce(root, original) AS class_id"
        ).union(roots)
        return materialize(clusters, "duplicates")


def _compute_sketches(corpus: DataFrame, method: OrderMinHash) -> DataFrame:
    plane_masks = (1 << np.arange(len(BIT_PLANE_COLUMNS), dtype=np.uint8))[:, None]

    def sketch_document(doc_id: int, text: bytes) -> Iterator[tuple]:
        hashes = hash_tokens(split_words(text))
        sketch = (
            method.sketch(hashes)
            if len(hashes)
            else np.zeros(SKETCH_COMPONENTS, np.uint64)
        )
        planes = (
            np.packbits(sketch.astype(np.uint8) & plane_masks).view(np.int64).tolist()
        )
        yield doc_id, len(hashes), xxh3_128_digest(hashes), sketch.tobytes(), *planes

    plane_schema = ", ".join(f"{name} long" for name in BIT_PLANE_COLUMNS)
    return map_rows(
        corpus,
        sketch_document,
        f"doc_id long, n_words int, digest binary, sketch binary, {plane_schema}",
    )


def _find_candidates(
    sketches: DataFrame, count: int, method: OrderMinHash, checkpoint: Keep
) -> DataFrame:
    """Return documents that share enough components with others, along with their prefix-filtered ``buckets``."""
    collisions = find_duplicate_key_records(
        sketches.select("doc_id", "sketch").sortWithinPartitions("doc_id"),
        lambda sketch: [np.frombuffer(sketch, np.int64)],
        {"bucket": "long"},
        expected=count * SKETCH_COMPONENTS,
    )
    collisions = checkpoint(collisions)
    n_skipped = method.least_agreements - 1
    return (
        join_lookup(collisions, collisions.groupBy("bucket").count(), "bucket", "inner")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("count", "bucket")))["bucket"].alias(
                "buckets"
            )
        )
        .where(size("buckets") > n_skipped)
        .selectExpr(
            "doc_id", f"slice(buckets, 1, size(buckets) - {n_skipped}) AS buckets"
        )
        .join(sketches.select("doc_id", "n_words", *BIT_PLANE_COLUMNS), "doc_id")
    )


def _cluster_candidates(
    candidates: DataFrame, doc_texts: DataFrame, method: OrderMinHash, checkpoint: Keep
) -> DataFrame:
    """Find the connected components of similar documents that share a bucket, skipping redundant edges."""
    members = candidates.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        "doc_id AS root",
        "n_words",
        *BIT_PLANE_COLUMNS,
    )
    roots = candidates.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
    pivot_quota = 0
    unresolved = checkpoint(
        _with_pivots(members.withColumn("overlap", col("n_words")), pivot_quota)
    )
    while not unresolved.isEmpty():
        edges = checkpoint(
            _verified(
                checkpoint(_generate_pivot_pairs(unresolved, method)), doc_texts, method
            )
        )
        if not edges.isEmpty():
            roots = find_connected_components(roots.union(edges), checkpoint)
        root_mapping = roots.toDF("root", "new_root")
        members = unresolved.where("NOT is_pivot").join(root_mapping, "root", "left")
        members = members.withColumn("root", coalesce("new_root", "root")).drop(
            "new_root", "is_pivot"
        )
        if not pivot_quota:
            members = _prune_by_overlap(
                checkpoint(_with_pivots(members, pivot_quota).drop("is_pivot")),
                doc_texts,
                method,
                checkpoint,
            )
        pivot_quota = max(pivot_quota, 1) * PIVOT_GROWTH_FACTOR
        unresolved = checkpoint(_with_pivots(members, pivot_quota))
    return roots


def _prune_by_overlap(
    members: DataFrame, doc_texts: DataFrame, method: OrderMinHash, checkpoint: Keep
) -> DataFrame:
    """Tighten ``overlap``, an upper bound on words shared with other clusters, and drop members with too few."""

    def unique_word_hashes(group_texts: list[bytes]) -> np.ndarray:
        return np.unique(np.concatenate(list(map(labelled_words, group_texts))))

    docs = members.select("doc_id", "root", "n_words").distinct()
    groups = checkpoint(
        join_lookup(docs, docs.groupBy("root").count(), "root")
        .join(doc_texts, "doc_id")
        .groupBy(expr(f"if(count <= {SMALL_CLUSTER_SIZE}, root, doc_id) AS owner"))
        .agg(
            collect_list("doc_id").alias("ids"),
            collect_list("text").alias("texts"),
            F.sum("n_words").alias("n"),
        )
    )
    overlaps = count_duplicate_key_records(
        groups.select("owner", "texts"),
        unique_word_hashes,
        groups.agg(F.sum("n")).first()[0] or 0,
    )
    doc_overlaps = overlaps.join(groups, "owner").selectExpr(
        "explode(ids) AS doc_id", "count AS overlap"
    )
    with_overlap = members.drop("overlap").join(checkpoint(doc_overlaps), "doc_id")
    return with_overlap.where(f"overlap + 1e-6 >= {method.similarity} * n_words")


def _with_pivots(members: DataFrame, pivot_quota: int) -> DataFrame:
    """Keep multi-cluster buckets and flag about ``pivot_quota`` + 1 pivots in each, outside its largest cluster."""
    with_random = members.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    )
    bucket_stats = (
        with_random.groupBy("bucket", "root")
        .agg(F.count("*").alias("size"), F.min("draw").alias("draw"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(size, draw, root)).root AS largest"),
            expr("sum(size) - max(size) AS others"),
            expr("min(draw) AS least_draw"),
        )
        .where("others > 0")
    )
    is_pivot = f"root != largest AND (draw = least_draw OR draw * others < {pivot_quota}) AS is_pivot"
    return join_lookup(with_random, bucket_stats, "bucket", "inner").selectExpr(
        *members.columns, is_pivot
    )


def _generate_pivot_pairs(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Pair pivots with members of other clusters that pass the length, overlap and sketch filters.

    Similar texts share dozens of buckets, so a pair is emitted only from the first one in which either is a pivot.
    """
    preceding_window = "OVER (PARTITION BY doc_id ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    members = members.selectExpr(
        "*",
        f"collect_list(bucket) {preceding_window} AS member_in",
        f"collect_list(if(is_pivot, bucket, NULL)) {preceding_window} AS pivot_in",
    )
    mismatch_mask = " | ".join(
        f"(member.{name} ^ chosen.{name})" for name in BIT_PLANE_COLUMNS
    )
    min_length, max_length = (
        f"{func}(member.n_words, chosen.n_words)" for func in ("least", "greatest")
    )
    is_candidate = expr(f"""member.bucket = chosen.bucket AND member.root != chosen.root
        AND (NOT member.is_pivot OR member.doc_id > chosen.doc_id)
        AND {min_length} + 1e-6 >= {method.similarity} * {max_length}
        AND least(member.overlap, chosen.overlap) + 1e-6 >= {method.similarity} * {max_length}
        AND {SKETCH_COMPONENTS} - bit_count({mismatch_mask}) >= {method.least_agreements}
        AND NOT arrays_overlap(member.member_in, chosen.pivot_in)
        AND NOT arrays_overlap(member.pivot_in, chosen.member_in)""")
    pairs = members.alias("member").join(
        members.where("is_pivot").alias("chosen"), is_candidate
    )
    columns = (
        "member.doc_id",
        "member.root",
        "chosen.doc_id AS pivot_id",
        "chosen.root AS pivot_root",
    )
    return pairs.selectExpr(*columns, "chosen.n_words AS pivot_words").repartition(
        "doc_id", "pivot_id"
    )


def _verified(
    pairs: DataFrame, doc_texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Verify candidate ``pairs``, which must be materialized, and return edges connecting the matching clusters.

    Pairs are partitioned into a grid of tiles, so a text is shuffled once per tile that needs it, not once per pair.
    """
    n_tasks = get_parallelism(pairs.sparkSession)
    n_member_blocks = math.ceil(2 * math.sqrt(n_tasks))
    n_pivot_words = (
        pairs.select("pivot_id", "pivot_words")
        .distinct()
        .agg(F.sum("pivot_words"))
        .first()[0]
        or 0
    )
    n_pivot_blocks = max(n_member_blocks, math.ceil(n_pivot_words / PIVOT_WORDS))
    tile = expr(
        f"pmod(xxhash64(pivot_id), {n_pivot_blocks}) * {n_member_blocks} + pmod(xxhash64(doc_id), {n_member_blocks}) AS tile"
    )
    pivots = (
        pairs.select(tile, "pivot_id", "pivot_root")
        .distinct()
        .toDF("tile", "doc_id", "root")
    )
    members = pairs.groupBy(tile, "doc_id", "root").agg(
        collect_list("pivot_id").alias("pivot_ids")
    )
    tile_docs = members.unionByName(pivots, allowMissingColumns=True).join(
        doc_texts, "doc_id"
    )
    rows = tile_docs.selectExpr(
        "tile",
        "pivot_ids IS NOT NULL AS is_member",
        "doc_id",
        "root",
        "text",
        "pivot_ids",
    )
    find_edges = partial(_find_tile_edges, method=method)
    return map_groups(
        rows,
        ["tile"],
        ["is_member", "doc_id"],
        find_edges,
        "node long, root long",
        tasks=n_tasks,
    )


def _find_tile_edges(
    _: tuple, rows: Iterator[tuple], method: OrderMinHash
) -> Iterator[tuple]:
    """Align members with their pivots, skipping low-overlap or already connected pairs. Pivot rows must come first."""
    pivots, parents = {}, {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for is_member, doc_id, root, text, pivot_ids in rows:
        slots = (labelled_words(text) % np.uint64(WORD_SLOTS)).astype(np.int32)
        if not is_member:
            pivots[doc_id] = root, text, slots
            continue
        has_word = np.zeros(WORD_SLOTS, bool)
        has_word[slots] = True
        for pivot_root, pivot_text, pivot_slots in map(pivots.get, pivot_ids):
            if (member_cluster := find_root(root)) != (
                pivot_cluster := find_root(pivot_root)
            ):
                overlap = np.count_nonzero(has_word.take(pivot_slots))
                max_length = max(len(slots), len(pivot_slots))
                if (
                    overlap + 1e-6 >= method.similarity * max_length
                    and method.is_similar(text, pivot_text)
                ):
                    parents[member_cluster] = pivot_cluster
                    yield root, pivot_root
