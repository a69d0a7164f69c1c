"""A persistent suffix array index for incrementally deduplicating batches of documents.

Unlike ``suffix_dedup``, which processes a complete corpus, this module persists each shard's levels
(``suffix_levels``) between runs. A batch writes only the levels it adds or merges, so write amplification is
logarithmic. Later batches could duplicate any text, so all new text is indexed, at about eight bytes per input byte.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from mintmark.execution import materialize, workspace
from mintmark.llm.corpus import deduplicate_by_doc_id, texts
from mintmark.llm.spans import merge_document_spans
from mintmark.llm.suffix_dedup import (
    anchor_length,
    find_byte_anchor_runs,
    with_retained_bytes,
)
from mintmark.llm.suffix_levels import Level, add_passages
from mintmark.llm.tasks import map_groups, map_rows
from mintmark.storage.table import Table

_LEVEL_SCHEMA = "shard long, depth int, text binary, suffixes binary"


class SuffixIndex:
    """A suffix array index stored in ``folder``. Choose ``shards`` so each holds at most about 1 MB of distinct text.

    Identical passages in a batch are indexed once, but all distinct passages with the same anchor share a shard. To
    avoid skew, run ``remove_repeated_bytes`` on a batch first if very many of its documents quote the same passage.
    """

    def __init__(
        self, spark: SparkSession, folder: str, shards: int, length: int = 100
    ):
        self.table = Table(spark, folder)
        self.shards = shards
        self.length = length
        self.settings = {"shards": shards, "length": length}
        self.table.create(f"{_LEVEL_SCHEMA}, delivery int")
        if self.table.notes not in ({}, self.settings):
            raise ValueError(
                f"The index in {folder} was built with {self.table.notes}."
            )

    def levels(self) -> DataFrame:
        """Return each shard's current levels, with the largest at ``depth`` 0.

        A level supersedes older levels at the same or greater depth.
        """
        newer_levels = self.table.read().selectExpr(
            "shard AS same_shard", "depth AS from_depth", "delivery AS newer"
        )
        is_superseded = expr(
            "shard = same_shard AND depth >= from_depth AND delivery < newer"
        )
        return self.table.read().join(newer_levels, is_superseded, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its ``find_repeated_bytes`` result, treating all previous batches as earlier text.

        The index is updated atomically at the end, so a failed batch can be safely retried.
        """
        corpus = deduplicate_by_doc_id(texts(docs))
        split_doc = partial(
            _split_into_passages, shards=self.shards, length=self.length
        )
        with workspace(docs.sparkSession, "suffix-index") as checkpoint:
            docs_with_id = corpus.where("doc_id IS NOT NULL")
            passages = checkpoint(
                map_rows(
                    docs_with_id,
                    split_doc,
                    "shard long, doc_id long, start int, stop int, text binary",
                )
            )
            distinct_passages = passages.groupBy("shard", "text").agg(
                F.min(struct("doc_id", "start")).alias("first")
            )
            distinct_passages = checkpoint(
                distinct_passages.select("shard", "first.*", "text")
            )
            shard_inputs = distinct_passages.unionByName(
                self.levels().drop("delivery"), allowMissingColumns=True
            )
            extend_shard = partial(_extend_shard, length=self.length)
            schema = f"{_LEVEL_SCHEMA}, repeats array<array<long>>"
            results = checkpoint(
                map_groups(
                    shard_inputs,
                    ["shard"],
                    ["doc_id", "start", "depth"],
                    extend_shard,
                    schema,
                    1,
                )
            )

            matched_spans = results.selectExpr("explode(repeats) AS it").selectExpr(
                "it[0]", "int(it[1])", "int(it[2])"
            )
            duplicates = passages.join(
                distinct_passages, ["doc_id", "start"], "left_anti"
            ).select("doc_id", "start", "stop")
            spans = materialize(
                merge_document_spans(duplicates.union(matched_spans)), "byte-spans"
            )
            new_levels = results.where("depth IS NOT NULL").drop("repeats")
            self.table.append(
                new_levels.withColumn("delivery", lit(self.table.version)),
                self.settings,
            )
        return with_retained_bytes(corpus, spans)


def _split_into_passages(
    doc_id: int, text: bytes, shards: int, length: int
) -> Iterator[tuple]:
    for anchor, start, count in zip(
        *(
            array.tolist()
            for array in find_byte_anchor_runs(text, length, anchor_length(length))
        )
    ):
        stop = start + count + length - 1
        yield anchor % shards, doc_id, start, stop, text[start:stop]


def _extend_shard(key: tuple, rows: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Add passages to a shard's levels, and yield the duplicate spans and any new levels.

    ``rows`` must list the stored levels before the passages.
    """
    stored_levels, levels = [], []
    for is_level, group in groupby(rows, lambda row: row[0] is None):
        if is_level:
            stored_levels = [
                Level(text, np.frombuffer(suffixes, "<u4").astype(int), length)
                for _, _, text, _, suffixes in group
            ]
            levels = list(stored_levels)
        else:
            yield *key, None, None, None, list(
                map(list, add_passages(levels, (row[:3] for row in group), length))
            )
    for depth, level in enumerate(levels):
        if level not in stored_levels:
            yield *key, depth, level.text, level.suffixes.astype("<u4").tobytes(), None
