"""Find coins with highly correlated recent returns, such as wrapped versions of the same asset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from mintmark.execution import materialize
from mintmark.functions.statistics import mean_centre, l2_normalize
from mintmark.operators.basics import max_value_subquery
from mintmark.operators.components import find_connected_components
from mintmark.operators.joins import join_lookup
from mintmark.operators.similarity import (
    TilingConfig,
    find_similar_pairs,
    find_spanning_edges,
)

WINDOW_DAYS = 30
MIN_RETURN_OBSERVATIONS = 20
MIN_CORRELATION = 0.95


def build_return_vectors(price_fact: DataFrame) -> DataFrame:
    """Build a mean-centred, unit-length ``vector`` of returns for each eligible coin (``id``).

    Vectors cover the last 30 days of market data, with missing returns filled with 0. The dot product of two vectors
    is their Pearson correlation. A coin is eligible if it has enough non-null returns and its series is not constant.
    """
    prices_with_age = price_fact.withColumn(
        "age", datediff(max_value_subquery(price_fact, "price_date"), "price_date")
    )
    recent_by_coin = prices_with_age.where(
        f"age < {WINDOW_DAYS} AND daily_return_pct IS NOT NULL"
    ).groupBy("coin_id")
    returns_by_age = recent_by_coin.agg(
        expr(
            "map_from_entries(collect_list(struct(age, double(daily_return_pct)))) AS returns"
        )
    )
    return (
        returns_by_age.where(f"size(returns) >= {MIN_RETURN_OBSERVATIONS}")
        .selectExpr(
            "coin_id",
            f"transform(sequence(0, {WINDOW_DAYS - 1}), age -> coalesce(returns[age], 0)) AS series",
        )
        .where("array_min(series) < array_max(series)")
        .withColumn("series", mean_centre("series"))
        .select(expr("coin_id AS id"), l2_normalize("series").alias("vector"))
    )


def find_correlated_pairs(price_fact: DataFrame) -> DataFrame:
    """Find eligible coin pairs with a recent return correlation of at least 0.95. May miss one pair in 200."""
    return find_similar_pairs(build_return_vectors(price_fact), MIN_CORRELATION).toDF(
        "coin_a", "coin_b", "correlation"
    )


def find_correlated_clusters(
    price_fact: DataFrame, tiling_config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Cluster eligible coins into connected components of correlated pairs, each labelled by its minimum coin id.

    Identical vectors are deduplicated before the similarity search, so exact duplicates add no comparisons.
    """
    vectors = materialize(build_return_vectors(price_fact), "profiles")
    distinct_vectors = vectors.groupBy("vector").agg(F.min("id").alias("node"))
    components = find_connected_components(
        find_spanning_edges(
            distinct_vectors.selectExpr("node AS id", "vector"),
            MIN_CORRELATION,
            tiling_config,
        )
    )
    clusters = distinct_vectors.join(components, "node", "left").selectExpr(
        "vector", "coalesce(root, node) AS cluster_id"
    )
    members = join_lookup(vectors, clusters, "vector").selectExpr(
        "id AS coin_id", "cluster_id"
    )
    return join_lookup(
        members,
        members.groupBy("cluster_id").agg(expr("count(*) AS cluster_size")),
        "cluster_id",
    )
