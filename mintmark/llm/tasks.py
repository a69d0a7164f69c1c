"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mintmark.session import new_scratch_path
from mintmark.storage.folders import get_file_system

# Number of rows materialized as Python objects at a time.
BATCH_ROWS = 1024
# Every Python worker holds several off-heap copies of a batch, so Spark's 64 MB default is too large.
BATCH_BYTES = 2 << 20


def prepare_session(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size and ship this package to executors, which may not have it installed."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    _ship_package(spark)


@cache
def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    fs, hadoop_path = get_file_system(spark, zip_path)
    stream = fs.create(hadoop_path(zip_path))
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(zip_path)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each output batch as a sequence of columns."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
    batch_size: int = BATCH_ROWS,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of row tuples."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for results in batched(func(iter_rows(batches)), batch_size):
            yield list(zip(*results))

    return map_batches(df, process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments."""
    return map_stream(
        df, lambda rows: (result for row in rows for result in func(*row)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_size: int = BATCH_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator of its rows (non-key columns), sorted by ``order_by``.

    Unlike ``applyInArrow``, this never holds a whole group in memory, and many small groups share one Arrow batch.
    """
    num_keys = len(keys)
    value_cols = [name for name in df.columns if name not in keys]

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group))

    shuffled = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return map_stream(
        shuffled.select(*keys, *value_cols).sortWithinPartitions(*keys, *order_by),
        apply,
        schema,
        batch_size,
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting at most ``BATCH_ROWS`` at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, BATCH_ROWS).columns
                )
            )


def batch_by_weight[T](
    items: Iterable[T], weight_func: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group items into batches, flushing each once its total weight reaches ``limit``. The minimum item weight is 1."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += max(weight_func(item), 1)
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch
