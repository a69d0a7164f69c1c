"""Minimum covariance determinant (MCD) estimates for many groups of vectors, each of any size.

The MCD is the mean and covariance of the subset, a given fraction of a group's vectors, whose covariance has the
smallest determinant, which makes it robust to outliers. The search uses FAST-MCD (Rousseeuw and Van Driessen, 1999):
blocks of a group are fitted independently and averaged into an initial estimate. Concentration steps over the whole
group then select the nearest vectors and refit until the determinant stops decreasing.

Every covariance is regularized by adding the identity matrix (Boudt et al., 2020). Scale each coordinate so that a
difference of one unit is negligible; a coordinate that is constant in most of a group is then handled safely.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from mintmark.execution import materialize, workspace
from mintmark.llm.tasks import map_groups
from mintmark.operators.joins import join_lookup

BLOCK_ROWS = 1024
NUM_STARTS = 8
# Minimum decrease in the log-determinant for a concentration step to be accepted.
MIN_IMPROVEMENT = 1e-3
# Vectors are aggregated into distance bins, so the nearest can be selected without sorting a group.
DISTANCE_BIN_SQL = "int(32 * ln(least(greatest(distance, 1e-3), 1e4)))"

_ESTIMATE_SCHEMA = "group long, center array<double>, whitening array<double>, spread double, scatter array<double>"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for ``dof`` degrees of freedom (Wilson and Hilferty, 1931)."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def squared_mahalanobis_distance(size: int) -> Column:
    """Compute the squared Mahalanobis distance from the ``vector``, ``center`` and ``whitening`` columns."""

    def whitened_component_sql(row: int) -> str:
        return " + ".join(
            f"whitening[{row * size + i}] * (vector[{i}] - center[{i}])"
            for i in range(row + 1)
        )

    return expr(
        " + ".join(f"pow({whitened_component_sql(row)}, 2)" for row in range(size))
    )


def fit_robust_estimates(
    points: DataFrame, size: int, support: float, min_rows: int
) -> DataFrame:
    """Fit and materialize the ``center`` and ``whitening`` of each ``group`` with at least ``min_rows`` points.

    ``points`` has a 64-bit ``group``, a ``vector`` of ``size`` finite numbers, and a ``salt`` that distinguishes
    points within a group. The covariance is scaled to be consistent for normally distributed vectors.
    """
    with workspace(points.sparkSession, "robust") as checkpoint:
        group_sizes = points.groupBy("group").count().where(col("count") >= min_rows)
        estimates = checkpoint(
            _estimate_from_blocks(
                join_lookup(points, group_sizes, "group", "inner"), size, support
            )
        )
        converged = estimates.limit(0)
        while not estimates.isEmpty():
            updated = checkpoint(
                _run_concentration_step(points, estimates, size, support)
            )
            converged = converged.union(updated.where("NOT improved").drop("improved"))
            estimates = updated.where("improved").drop("improved")
        cutoff = chi_square_quantile(support, size)
        consistency_factor = support / _wilson_hilferty_distribution(size + 2).cdf(
            (cutoff / (size + 2)) ** (1 / 3)
        )

        def rescale(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
            for center, scatter in rows:
                yield *key, *_build_estimate(
                    np.array(center),
                    consistency_factor * np.reshape(scatter, (size, size)),
                )

        scaled = map_groups(
            converged.select("group", "center", "scatter"),
            ["group"],
            [],
            rescale,
            _ESTIMATE_SCHEMA,
        )
        return materialize(scaled.select("group", "center", "whitening"), "estimates")


def _build_estimate(
    center: np.ndarray, scatter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Return the center, inverse Cholesky factor, log-determinant and scatter, with the matrices flattened."""
    cholesky = np.linalg.cholesky(scatter + np.eye(len(center)))
    return (
        center,
        np.linalg.inv(cholesky).ravel(),
        2 * float(np.log(cholesky.diagonal()).sum()),
        scatter.ravel(),
    )


def fast_mcd(vectors: np.ndarray, support: float) -> tuple[np.ndarray, np.ndarray]:
    """Run concentration steps from the median and several random subsets, and return the best center and scatter."""
    count, size = vectors.shape
    support_size = int(np.ceil(support * count))
    rng = np.random.default_rng(0)
    deviations = np.abs(vectors - np.median(vectors, axis=0))
    subsets = [
        np.argsort(
            (deviations / (1 + np.median(deviations, axis=0))).sum(axis=1),
            kind="stable",
        )[:support_size]
    ]
    subsets += [rng.permutation(count)[: size + 1] for _ in range(NUM_STARTS - 1)]

    def fit(subset: np.ndarray) -> tuple:
        return _build_estimate(
            vectors[subset].mean(axis=0),
            np.cov(vectors[subset].T, bias=True).reshape(size, size),
        )

    def run_step(estimate: tuple) -> tuple:
        whitened = (vectors - estimate[0]) @ estimate[1].reshape(size, size).T
        return fit(
            np.argsort(np.square(whitened).sum(axis=1), kind="stable")[:support_size]
        )

    def fit_until_converged(subset: np.ndarray) -> tuple:
        estimate = run_step(fit(subset))
        while (candidate := run_step(estimate))[2] < estimate[2] - MIN_IMPROVEMENT:
            estimate = candidate
        return estimate

    center, _, _, scatter = min(
        map(fit_until_converged, subsets), key=lambda estimate: estimate[2]
    )
    return center, scatter


def _estimate_from_blocks(points: DataFrame, size: int, support: float) -> DataFrame:
    """Compute each group's initial estimate by splitting all its points into blocks and averaging the block MCDs."""

    def fit_block(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        vectors, counts = map(np.array, zip(*rows))
        # Rows with the same salt and vector land in one block, so downsample oversized blocks proportionally.
        sample_counts = np.ceil(counts * min(1, 4 * BLOCK_ROWS / counts.sum())).astype(
            int
        )
        yield *key, int(counts.sum()), np.concatenate(
            fast_mcd(np.repeat(vectors, sample_counts, axis=0), support)
        )

    def average_blocks(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        total = sum(count * np.array([1.0, *values]) for _, count, values in rows)
        yield *key, *_build_estimate(
            total[1 : size + 1] / total[0],
            total[size + 1 :].reshape(size, size) / total[0],
        )

    block = expr(f"pmod(xxhash64(salt, vector), ceil(count / {BLOCK_ROWS})) AS block")
    blocks = points.groupBy("group", block, "vector").count()
    schema = "group long, block long, count long, values array<double>"
    block_estimates = map_groups(
        blocks, ["group", "block"], ["vector"], fit_block, schema
    )
    return map_groups(
        block_estimates, ["group"], ["block"], average_blocks, _ESTIMATE_SCHEMA
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, size: int, support: float
) -> DataFrame:
    """Run one concentration step over all points of each group. Estimates that are not ``improved`` are unchanged."""
    terms = ["1D", *(f"(vector[{i}] - center[{i}])" for i in range(size))]
    sums = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    bin_moments = (
        join_lookup(
            points, estimates.select("group", "center", "whitening"), "group", "inner"
        )
        .withColumn("distance", squared_mahalanobis_distance(size))
        .groupBy("group", expr(f"{DISTANCE_BIN_SQL} AS shell"))
        .agg(expr(f"array({sums}) AS values"))
    )
    current = estimates.selectExpr(
        "group", "NULL AS shell", "concat(center, scatter) AS values"
    )
    refit = partial(_refit, size=size, support=support)
    return map_groups(
        bin_moments.union(current),
        ["group"],
        ["shell"],
        refit,
        f"{_ESTIMATE_SCHEMA}, improved boolean",
    )


def _refit(
    key: tuple, rows: Iterator[tuple], size: int, support: float
) -> Iterator[tuple]:
    """Refit on the nearest points. ``rows`` holds the current estimate, then each bin's moments about its center."""
    current, *bin_moments = (np.array(values) for _, values in rows)
    counts = np.array([sums[0] for sums in bin_moments])
    selected_counts = np.clip(
        np.ceil(support * counts.sum()) - (np.cumsum(counts) - counts), 0, counts
    )
    moments = np.zeros((size + 1, size + 1))
    moments[np.triu_indices(size + 1)] = (
        (selected_counts / counts) @ bin_moments / selected_counts.sum()
    )
    moments += np.triu(moments, 1).T
    shift = moments[0, 1:]
    old = _build_estimate(current[:size], current[size:].reshape(size, size))
    new = _build_estimate(
        current[:size] + shift, moments[1:, 1:] - np.outer(shift, shift)
    )
    improved = new[2] < old[2] - MIN_IMPROVEMENT
    yield *key, *(new if improved else old), improved
