"""Duplicate key detection for very large numbers of small records, where most keys are unique."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mintmark.execution import get_parallelism
from mintmark.llm.arrays import find_equal_runs, mix64
from mintmark.llm.tasks import batch_by_weight, map_batches, iter_rows

# Number of records a task sorts at a time: the batch size before the shuffle, and the average bucket size after it.
RECORD_BATCH_SIZE = 1 << 18

_NUMPY_TYPES = {"long": np.int64, "int": np.int32, "byte": np.int8, "boolean": np.bool_}

type Extractor = Callable[..., Sequence[np.ndarray]]
type Records = dict[str, np.ndarray]


def find_duplicate_key_records(
    df: DataFrame, extract: Extractor, fields: Mapping[str, str], expected: int
) -> DataFrame:
    """Apply ``extract`` to the last column of ``df`` and return the records whose key occurs more than once.

    ``extract`` returns one array per entry in ``fields`` (name to type); the first is the 64-bit key. The other columns
    of ``df`` must be non-null integers and are copied to each record. ``expected`` estimates the total record count.

    Records are packed into arrays for the single shuffle, which is much cheaper than shuffling rows. Keys that repeat
    within a task's batch are known duplicates, so only one of their records goes to the key's bucket and the rest are
    salted across buckets. This prevents skew from hot keys. ``df`` must be read from files or sorted within
    partitions, so that a retried task produces the same batches.
    """
    types = {
        field.name: field.dataType.typeName().replace("integer", "int")
        for field in df.schema[:-1]
    } | fields
    schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    return _map_duplicate_key_buckets(
        df, extract, types, next(iter(fields)), expected, pa.table, schema
    )


def count_duplicate_key_records(
    df: DataFrame, extract_keys: Callable[..., np.ndarray], expected: int
) -> DataFrame:
    """Return the ``count`` of duplicate-key records for each ``owner`` that has any.

    ``df`` has the ``owner`` ID and one value column. Records stay packed until counted, avoiding a row per record.
    """
    num_buckets = np.uint64(1 + expected // RECORD_BATCH_SIZE)

    def count_by_owner(records: Records) -> pa.Table:
        owners, counts = np.unique(records["owner"], return_counts=True)
        packed = _pack(
            {"owner": owners, "count": counts},
            mix64(owners.view(np.uint64)) % num_buckets,
        )
        return pa.table(packed, ["_target", "owner", "count"])

    def sum_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(_unpack(bucket, {"owner": np.int64, "count": np.int64}))
        return counts.group_by("owner", use_threads=False).aggregate([("count", "sum")])

    types = {"owner": "long", "key": "long"}
    packed_schema = "_target long, owner binary, count binary"
    partial_counts = _map_duplicate_key_buckets(
        df,
        lambda value: [extract_keys(value)],
        types,
        "key",
        expected,
        count_by_owner,
        packed_schema,
    )
    return (
        partial_counts.groupBy("_target")
        .applyInArrow(sum_counts, "owner long, count_sum long")
        .toDF("owner", "count")
    )


def _map_duplicate_key_buckets(
    df: DataFrame,
    extract: Extractor,
    types: dict[str, str],
    key: str,
    expected: int,
    process_bucket: Callable[[Records], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash the extracted records into buckets and apply ``process_bucket`` to each bucket's duplicate-key records."""
    packed_types = {
        name: _NUMPY_TYPES[dtype]
        for name, dtype in (types | {"known": "boolean"}).items()
    }
    num_buckets = max(
        math.ceil(expected / RECORD_BATCH_SIZE), 4 * get_parallelism(df.sparkSession)
    )

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        extracted = ((row[:-1], extract(row[-1])) for row in iter_rows(batches))
        for batch in batch_by_weight(
            extracted, lambda item: len(item[1][0]), RECORD_BATCH_SIZE
        ):
            row_ids, arrays = zip(*batch)
            counts = [len(row_arrays[0]) for row_arrays in arrays]
            columns = [np.repeat(values, counts) for values in zip(*row_ids)] + list(
                map(np.concatenate, zip(*arrays))
            )
            records = {
                name: column.astype(packed_types[name])
                for name, column in zip(types, columns)
            }
            records["known"], is_repeat = _duplicate_masks(records[key])
            bucket_ids = mix64(
                (records[key] + is_repeat * columns[0]).view(np.uint64)
            ) % np.uint64(num_buckets)
            yield _pack(records, bucket_ids)

    def process_duplicates(bucket: pa.Table) -> pa.Table:
        records = _unpack(bucket, packed_types)
        is_duplicate = records.pop("known") | _duplicate_masks(records[key])[0]
        return process_bucket(
            {name: column[is_duplicate] for name, column in records.items()}
        )

    packed = map_batches(
        df,
        extract_and_pack,
        ", ".join(["_target long", *(f"{name} binary" for name in packed_types)]),
    )
    return packed.groupBy("_target").applyInArrow(process_duplicates, schema)


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but the first occurrence of each."""
    order = np.argsort(keys)
    starts, counts = find_equal_runs(keys[order])
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    is_repeat = is_duplicate.copy()
    if len(keys):
        is_repeat[np.minimum.reduceat(order, starts)] = False
    return is_duplicate, is_repeat


def _pack(records: Records, bucket_ids: np.ndarray) -> list:
    """Pack records into one row per bucket, with each column's values serialized as bytes."""
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_equal_runs(bucket_ids[order])
    offsets = np.append(starts, len(order))

    def pack_column(column: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((offsets * column.itemsize).astype(np.int32)),
            pa.py_buffer(column[order]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return [
        bucket_ids[order[starts]].astype(np.int64),
        *map(pack_column, records.values()),
    ]


def _unpack(bucket: pa.Table, types: Mapping[str, type]) -> Records:
    return {
        name: np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in types.items()
    }
