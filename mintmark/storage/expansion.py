"""Columnar Parquet writes for transformations that expand each input row into many output rows."""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Expansion:
    """A DataFrame, ``rows``, that can be generated more cheaply by applying ``expand`` to Arrow batches of ``seeds``.

    Spark's Parquet writer works row by row and allocates several objects per wide decimal. Expanding and writing
    inside the tasks that compute the seeds means Spark only has to process the seed rows.
    """

    rows: DataFrame
    seeds: DataFrame
    expand: Callable[[pa.RecordBatch], Iterator[pa.Table]]

    def __getattr__(self, name: str):
        """Delegate other attributes, such as ``schema`` or ``inputFiles``, to the ``rows`` DataFrame."""
        return getattr(self.rows, name)

    def write_files(
        self, output_dir: str, partition_column: str, measure_columns: Sequence[str]
    ) -> None:
        """Write the rows in ``partitionBy`` layout to a new ``output_dir``, which must be mounted on every node.

        A task starts a new file whenever the seeds' ``partition_column`` value changes. Files stay hidden until Spark
        has accepted the task's result, so failed or speculative attempts add no rows. Statistics and dictionary
        encoding are disabled for ``measure_columns``.
        """
        expand = self.expand
        columns = self.rows.drop(partition_column).columns
        key_columns = [name for name in columns if name not in measure_columns]
        options = {
            "compression": "zstd",
            "compression_level": 1,
            "use_dictionary": key_columns,
            "write_statistics": key_columns,
            "store_schema": False,
            "store_decimal_as_integer": True,
        }

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partitioned_tables = (
                (value, table.select(columns))
                for batch in batches
                for value in batch[partition_column].unique().to_pylist()
                for table in expand(
                    batch.filter(pc.equal(batch[partition_column], value))
                )
            )
            for value, group in groupby(partitioned_tables, itemgetter(0)):
                tables = map(itemgetter(1), group)
                first = next(tables)
                parent = f"{output_dir}/{partition_column}={value}"
                name = f"part-{uuid.uuid4().hex}.parquet"
                os.makedirs(parent, exist_ok=True)
                with pq.ParquetWriter(
                    f"{parent}/.{name}", first.schema, LocalFileSystem(), **options
                ) as writer:
                    for table in chain([first], tables):
                        writer.write_table(table)
                yield pa.record_batch({"parent": [parent], "name": [name]})

        os.makedirs(output_dir)
        for parent, name in self.seeds.mapInArrow(
            write_batches, "parent string, name string"
        ).collect():
            os.rename(f"{parent}/.{name}", f"{parent}/{name}")
