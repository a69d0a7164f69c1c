"""Spark execution helpers for truncating lineage, caching, running concurrent actions and collecting small results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain, count

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from mintmark.session import new_scratch_path
from mintmark.storage.folders import get_file_system

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Keep = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _materialize_parquet(rows, new_scratch_path(rows.sparkSession, label))


def _materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new path in the shared scratch directory and delete it recursively on exit."""
    scratch_path = new_scratch_path(spark, label)
    try:
        yield scratch_path
    finally:
        fs, hadoop_path = get_file_system(spark, scratch_path)
        fs.delete(hadoop_path(scratch_path), True)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Keep]:
    """Yield a function like ``materialize`` whose output is deleted when the ``with`` block exits.

    Inside the block, shuffle files are cleaned up as soon as their query finishes, so a multi-step job only needs
    shuffle disk space for its largest step.
    """
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    table_ids = count()
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_folder(spark, label) as scratch_path:
            yield lambda rows: _materialize_parquet(
                rows, f"{scratch_path}/{next(table_ids)}"
            )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Persist ``dfs`` for the duration of a ``with`` block.

    Each cache is populated eagerly by its own action. Otherwise, queries racing to populate a cache would hold task
    slots while blocking on one another, and could be planned using incomplete row counts.
    """
    try:
        run_concurrently(dfs[0].sparkSession, [df.persist().count for df in dfs])
        yield
    finally:
        for df in dfs:
            df.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_all(dfs: Sequence[DataFrame]) -> list[Row]:
    """Collect small query results concurrently and return all their rows.

    A union of dozens of unrelated queries would take longer to plan, and to re-plan after every stage, than to run.
    """
    if not dfs:
        return []
    results = run_concurrently(dfs[0].sparkSession, [df.collect for df in dfs])
    return list(chain.from_iterable(results))


def collect_to_dataframe(dfs: Sequence[DataFrame]) -> DataFrame:
    """Run ``collect_all`` on queries with the same schema and return the rows as a single DataFrame."""
    return create_literal_dataframe(
        dfs[0].sparkSession, collect_all(dfs), dfs[0].schema.simpleString()
    )


def create_literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few literal rows, such as settings or fitted coefficients."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=struct_type.names), struct_type
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage whose cost Spark cannot estimate from its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_core_aligned_parallelism(spark: SparkSession) -> int:
    """Round ``get_parallelism`` up to a multiple of the core count, so the last wave of equal tasks uses every core."""
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(get_parallelism(spark) / num_cores) * num_cores
