"""Backfill a streaming job from stored tables, in a few checkpointed steps instead of one huge batch."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mintmark.execution import run_concurrently, temporary_folder
from mintmark.sources.files import read_input
from mintmark.storage.folders import move_into, list_subfolders
from mintmark.storage.table import COMPRESSION
from mintmark.streaming.runner import read_file_stream

DEFAULT_STEPS = 3


def replay(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    num_batches: int = DEFAULT_STEPS,
) -> Iterator[list[DataFrame]]:
    """Replay tables from an input folder as streams that deliver all rows unchanged in ``num_batches`` batches.

    Run the job to completion on each yielded list of streams. A stream cannot stop mid-file, so the tables are first
    split into batches, regardless of their size and layout. These copies are deleted after the last batch.
    """
    with temporary_folder(spark, "replay") as temp_dir:
        writes = [
            partial(
                _write_batches,
                read_input(spark, folder, name),
                f"{temp_dir}/waiting/{name}",
                num_batches,
            )
            for name in tables
        ]
        batch_paths = dict(zip(tables, run_concurrently(spark, writes)))
        for step in range(max(map(len, batch_paths.values()))):
            for name in tables:
                move_into(
                    spark,
                    f"{temp_dir}/arrived/{name}",
                    batch_paths[name][step : step + 1],
                )
            yield [
                read_file_stream(spark, f"{temp_dir}/arrived/{name}", name)
                for name in tables
            ]


def _write_batches(rows: DataFrame, folder: str, num_batches: int) -> list[str]:
    """Hash-partition ``rows`` into similarly sized folders without a shuffle. The jobs do not depend on row order."""
    bucketed = rows.selectExpr("*", f"pmod(xxhash64(*), {num_batches}) AS delivery")
    bucketed.write.options(**COMPRESSION).partitionBy("delivery").parquet(folder)
    if not list_subfolders(rows.sparkSession, folder):
        # Write one empty batch for an empty table, so that the job still runs and creates its tables.
        rows.write.parquet(f"{folder}/delivery=0")
    return [f"{folder}/{name}" for name in list_subfolders(rows.sparkSession, folder)]
