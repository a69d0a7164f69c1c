"""Read input folders as file streams and run micro-batch jobs on them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from mintmark.session import configure
from mintmark.sources.schemas import COLUMNS, to_ddl
from mintmark.storage.folders import qualify_path
from mintmark.storage.warehouse import Warehouse

# A job takes a micro-batch and its batch ID and applies the batch to a warehouse. It must be idempotent.
Job = Callable[[Warehouse, DataFrame, int], None]

# The warehouse layer for streaming tables, kept separate from the tables of the daily build.
LAYER = "live"

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using the declared schema of ``table``.

    Columns missing from a file are filled from partition folders in its path, such as ``price_date=2024-02-01``.
    Spark's partition discovery would need those folders before the stream starts and would skip other subfolders.
    Each batch includes all new files unless ``files_per_batch`` is set.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = configure(spark).readStream.schema(to_ddl(COLUMNS[table]))
    stream = reader.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **rate_limit
    ).parquet(path)
    depth = len([part for part in qualify_path(spark, path).split("/") if part])
    columns = {
        name: coalesce(name, _parse_partition_value(name, depth).cast(dtype))
        for name, dtype in stream.dtypes
    }
    return stream.select(*(column.alias(name) for name, column in columns.items()))


def _parse_partition_value(name: str, depth: int) -> Column:
    """Extract a partition value from the file path below ``depth``, undoing both URL and partition-name escaping."""
    value = regexp_extract(
        "_metadata.file_path", rf"^(?:[^/]++/++){{{depth},}}{name}=([^/]++)/", 1
    )
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return when(
        contains("_metadata.file_path", lit(f"/{name}="))
        & ~value.isin("", _NULL_PARTITION),
        value,
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    job: Job,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start ``job`` on ``stream``, resuming from the warehouse checkpoint stored under ``name``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Otherwise it processes the available
    data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: job(warehouse, batch, batch_id)
        )
        .option("checkpointLocation", f"{warehouse.location}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
