"""Utilities for merging spans per document and removing them from text."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from mintmark.llm.arrays import merge_spans
from mintmark.llm.tasks import map_batches

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_document_spans(intervals: DataFrame) -> DataFrame:
    """Merge half-open intervals (``doc_id``, ``start``, ``stop``) into each document's sorted, disjoint ``spans``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            pairs = zip(batch["starts"], batch["stops"])
            merged = (
                merge_spans(starts.values.to_numpy(), stops.values.to_numpy())
                for starts, stops in pairs
            )
            yield batch["doc_id"], [
                list(zip(starts.tolist(), stops.tolist())) for starts, stops in merged
            ]

    grouped = intervals.groupBy("doc_id").agg(
        *(collect_list(name).alias(f"{name}s") for name in ("start", "stop"))
    )
    return map_batches(grouped, merge, f"doc_id long, spans {SPANS_TYPE}")


def slices_outside_spans[T: Sequence](
    sequence: T, spans: Sequence[dict] | None
) -> Iterator[T]:
    """Yield the slices of ``sequence`` before, between and after the sorted ``spans``."""
    position = 0
    for span in spans or ():
        yield sequence[position : span["start"]]
        position = span["stop"]
    yield sequence[position:]
