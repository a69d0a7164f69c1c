"""Similarity self-joins on unit vectors that prune most pairs and shuffle full vectors only for final verification.

``find_similar_pairs`` is approximate. Random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) gives each
vector bands of sign bits. Ids that share a band and have signatures within a Hamming distance limit are candidates.

``find_spanning_edges`` is exact. The space is partitioned into cells along its highest-variance axes. A vector is a
"resident" of its home cell and is replicated as a "visitor" to nearby cells; only visitors and residents of the same
cell are compared. If x and y lie on opposite sides of the splits S, at distances x_i and y_i from them, then
|x - y|^2 >= sum over S of (x_i + y_i)^2 >= sum of x_i^2 + sum of y_i^2. So for a pair within distance d one of the two
sums is at most d^2 / 2, and it is enough to replicate each vector to the cells within d / sqrt(2) of it. The shuffle
applies only the first few splits and carries coordinates quantized to 16 bits. Finer splits are made within each task,
where they need no further replication.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from mintmark.execution import materialize, get_parallelism
from mintmark.operators import tiles
from mintmark.operators.joins import join_lookup, salted_join

# Pickle the only executor-side Python module by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(tiles)

# The probability that a pair exactly at the threshold shares no band. More similar pairs are missed far less often.
MISS_RATE = 0.005
BUCKET_SIZE = 8
SIGNATURE_WORDS = 4

_PLANE_SEED = 20240301
_QUANTIZATION_SCALE = 32000


@dataclass(frozen=True)
class TilingConfig:
    """Target number of vectors per cell, and of residents and visitors per tile. These do not affect results."""

    cell: int = 1 << 16
    tile_residents: int = 1 << 17
    tile_visitors: int = 1 << 17


def find_similar_pairs(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return nearly all id pairs ``a`` < ``b`` with a ``cosine`` of at least ``min_cosine``, with no false positives.

    ``vectors`` has a unique string ``id`` and a unit-length ``vector`` of doubles. Identical vectors are deduplicated
    before the search, and their pairs are always found.
    """
    vectors = materialize(vectors, "vectors")
    digests = vectors.selectExpr(
        "id", "struct(xxhash64(vector), xxhash64(1, vector)) AS digest"
    )
    id_mapping = join_lookup(
        digests, digests.groupBy("digest").agg(expr("min(id) AS original")), "digest"
    )
    duplicates = materialize(
        id_mapping.where("id != original").drop("digest"), "copies"
    )
    edges = _verified(
        find_candidate_pairs(vectors.join(duplicates, "id", "left_anti"), min_cosine),
        vectors,
        min_cosine,
    )
    edges = edges.union(
        duplicates.selectExpr("original AS a", "original AS b", "1D").distinct()
    )
    id_mapping = vectors.join(duplicates, "id", "left").selectExpr(
        "id", "coalesce(original, id) AS original"
    )
    expanded = edges.join(id_mapping.selectExpr("original AS a", "id AS one"), "a")
    pairs = salted_join(
        materialize(expanded, "links"),
        id_mapping.selectExpr("original AS b", "id AS other"),
        "b",
    )
    ordered_ids = ("least(one, other) AS a", "greatest(one, other) AS b")
    return pairs.where("a != b OR one < other").selectExpr(*ordered_ids, "cosine")


def find_candidate_pairs(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return the id pairs that share an LSH band and whose signatures are within the Hamming distance limit.

    Bands grow by one bit each time the vector count doubles, and the number of bands is chosen to meet ``MISS_RATE``.
    """
    num_vectors, num_dims = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    flip_prob = math.acos(min_cosine) / math.pi
    signature_bits = 64 * SIGNATURE_WORDS
    band_bits = max(4, (num_vectors // BUCKET_SIZE).bit_length())
    num_bands = math.ceil(-math.log(MISS_RATE) / (1 - flip_prob) ** band_bits)
    normals = np.random.default_rng(_PLANE_SEED).normal(
        size=(num_dims, signature_bits + num_bands * band_bits)
    )
    hashed = vectors.select("id", "vector").mapInArrow(
        tiles.make_lsh_hasher(normals, SIGNATURE_WORDS, band_bits),
        "id string, signature array<long>, bands array<long>",
    )
    banded = materialize(hashed, "signatures").selectExpr(
        "id", "signature", "posexplode(bands) AS (band, bits)"
    )

    def select_side(alias: str) -> DataFrame:
        words = (
            f"signature[{word}] AS {alias}{word}" for word in range(SIGNATURE_WORDS)
        )
        return banded.selectExpr(
            f"bits * {num_bands} + band AS bucket", f"id AS {alias}", *words
        )

    hamming = " + ".join(
        f"bit_count(a{word} ^ b{word})" for word in range(SIGNATURE_WORDS)
    )
    max_hamming = signature_bits * flip_prob + 4 * math.sqrt(
        signature_bits * flip_prob * (1 - flip_prob)
    )
    return (
        select_side("a")
        .join(select_side("b"), "bucket")
        .where(f"{hamming} <= {int(max_hamming)} AND a < b")
        .select("a", "b")
        .distinct()
    )


def _verified(pairs: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            vectors.selectExpr(f"id AS {side}", f"vector AS vector_{side}"), side
        )
    dot_product = "aggregate(zip_with(vector_a, vector_b, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    return pairs.selectExpr("a", "b", f"least({dot_product}, 1) AS cosine").where(
        col("cosine") >= min_cosine
    )


def find_spanning_edges(
    vectors: DataFrame, min_cosine: float, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs at or above ``min_cosine``.

    A cluster of n near-duplicates has n^2 / 2 pairs. Merging components within each tile keeps those pairs out of any
    shuffle. Full vectors are joined in only for pairs that are ambiguous after quantization.
    """
    vectors = materialize(vectors, "vectors")
    by_axis = vectors.selectExpr("posexplode(vector) AS (axis, x)").groupBy("axis")
    stats = by_axis.agg(
        expr("avg(x) AS mean"), expr("var_pop(x) AS spread"), expr("count(*) AS total")
    ).collect()
    stats.sort(key=lambda row: (-row.spread, row.axis))
    if not stats:
        return vectors.selectExpr("id AS a", "id AS b")
    splits = [
        row.mean * _QUANTIZATION_SCALE
        for row in stats[: max(1, (stats[0].total // config.cell).bit_length())]
    ]
    quantized = ", ".join(
        f"smallint(rint(vector[{row.axis}] * {_QUANTIZATION_SCALE}))" for row in stats
    )
    # Quantization shifts each coordinate of either point by at most 0.5.
    radius = math.sqrt(2 - 2 * min_cosine) * _QUANTIZATION_SCALE
    margin = math.sqrt(len(stats)) + 0.01
    assignments = _assign_to_cells(
        vectors.selectExpr("id", f"array({quantized}) AS code"), splits, radius + margin
    )
    edges = _group_into_tiles(assignments, config).applyInArrow(
        tiles.make_edge_finder(radius, margin, len(splits)),
        "a string, b string, is_sure boolean",
    )
    edges = materialize(edges, "links")
    verified_edges = _verified(edges.where("NOT is_sure"), vectors, min_cosine)
    return edges.where("is_sure").select("a", "b").union(verified_edges.drop("cosine"))


def _assign_to_cells(
    points: DataFrame, splits: list[float], radius: float
) -> DataFrame:
    """Return one row per point and ``cell`` in range, with ``is_home`` marking the cell that contains the point.

    ``cell`` is a bitmask with one bit per split. Splits are applied in order: each row stays on its own side, and is
    also replicated to the other side if its remaining squared-distance budget (``reach``) allows.
    """
    assignments = points.selectExpr(
        "*", "0L AS cell", f"{radius**2 / 2:.17e} AS reach", "true AS is_home"
    )
    for axis, split_value in enumerate(splits):
        offset = f"(code[{axis}] - ({split_value:.17e}))"
        crosses_expr = f"explode(if({offset} * {offset} <= reach, array(false, true), array(false))) AS crosses"
        assignments = assignments.selectExpr("*", crosses_expr).selectExpr(
            *points.columns,
            f"cell * 2 + int(({offset} > 0) != crosses) AS cell",
            f"if(crosses, reach - {offset} * {offset}, reach) AS reach",
            "is_home AND NOT crosses AS is_home",
        )
    return assignments.drop("reach")


def _group_into_tiles(assignments: DataFrame, config: TilingConfig) -> GroupedData:
    """Group cell assignments into bounded-size tiles, each pairing a resident block with a visitor block of a cell."""
    block_counts = assignments.groupBy("cell").agg(
        expr(f"ceil(count_if(is_home) / {config.tile_residents}) AS resident_blocks"),
        expr(f"ceil(count(*) / {config.tile_visitors}) AS visitor_blocks"),
    )
    tile_key = ("cell", "resident_block", "visitor_block")
    return (
        assignments.join(block_counts.where("resident_blocks > 0"), "cell")
        .selectExpr(
            "*", "explode(if(is_home, array(true, false), array(false))) AS is_resident"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(id), if(is_resident, resident_blocks, visitor_blocks)) AS own",
            "explode(sequence(0, if(is_resident, visitor_blocks, resident_blocks) - 1)) AS other",
        )
        .selectExpr(
            "cell",
            "if(is_resident, own, other) AS resident_block",
            "if(is_resident, other, own) AS visitor_block",
            "is_resident",
            "id",
            "code",
        )
        .repartition(get_parallelism(assignments.sparkSession), *tile_key)
        .groupBy(*tile_key)
    )
