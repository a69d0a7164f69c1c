"""Byte-level substring deduplication, using a logarithmic number of suffix array levels per shard.

Equal substrings have equal anchors (``arrays.find_anchor_runs``), so partitioning passages by anchor sends all
occurrences of a substring to the same shard. Each shard processes its passages in batches, in corpus order
(``suffix_levels``). Passages whose anchor is unique in the corpus cannot be duplicates and are never shuffled.

Hot anchors, which have too many passages for one shard, are pre-aggregated to limit skew. Only the first of a set of
identical passages is indexed, and the rest are marked as full duplicates. If too many distinct passages remain, as at
the boundaries of a widely quoted passage, they are grouped by individual substring instead. Only these two steps rely
on fingerprints.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from mintmark.execution import Keep, materialize, get_parallelism, workspace
from mintmark.llm.arrays import find_anchor_runs, generate_odd_multipliers, hash_tokens
from mintmark.llm.corpus import (
    prefiltered_left_join,
    prefiltered_inner_join,
    deduplicate_by_doc_id,
    text_bytes,
    texts,
    total_bytes,
    make_unique_column_name,
)
from mintmark.llm.shared_keys import find_duplicate_key_records
from mintmark.llm.spans import SPANS_TYPE, merge_document_spans, slices_outside_spans
from mintmark.llm.suffix_levels import add_passages
from mintmark.llm.tasks import batch_by_weight, map_batches, map_groups, iter_rows
from mintmark.operators.joins import join_lookup

SHARD_SUFFIXES = 1 << 18
SHARDS_PER_TASK = 6

# Strategies for a run of substrings: index it, group by individual substring, or mark it as a copy of an identical run.
INDEXED, SPLIT, COPY = range(3)

_BYTE_HASHES = generate_odd_multipliers(256)


def find_repeated_bytes(
    docs: DataFrame, length: int = 100, crowd: int = 2048
) -> DataFrame:
    """Remove every ``length``-byte substring that also starts earlier in its document or in one with a smaller ID.

    Text is compared as UTF-8 bytes against the original input. Substrings may overlap but never span documents. The
    result has ``doc_id``, ``n_bytes``, the merged removed ``spans`` and the ``kept`` bytes. ``crowd`` is the skew
    threshold: anchors with more passages are pre-aggregated before indexing, which does not affect the result.

    Null text is treated as empty. Rows with the same ID are deduplicated, keeping the greatest text. Rows with a null
    ID cannot be ordered, so they are kept but excluded from matching. Other columns are ignored. Empty input produces
    empty output.
    """
    corpus = deduplicate_by_doc_id(texts(docs))
    return with_retained_bytes(corpus, _find_repeated_spans(corpus, length, crowd))


def with_retained_bytes(corpus: DataFrame, spans: DataFrame) -> DataFrame:
    """Build the ``find_repeated_bytes`` result from a corpus and its materialized ``merge_document_spans`` output."""
    return prefiltered_left_join(corpus, spans).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(SPANS_TYPE)).alias("spans"),
        retained_bytes(col("text"), col("spans")).alias("kept"),
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, crowd: int = 2048
) -> DataFrame:
    """Replace ``text`` with the bytes retained by ``find_repeated_bytes``, preserving all other columns.

    A character split by a span boundary is removed entirely. Documents reduced to empty or whitespace-only text are
    dropped. Text without duplicates is unchanged, including null and empty text.
    """
    docs = deduplicate_by_doc_id(docs)
    spans_col = make_unique_column_name(docs, "spans")
    with_spans = prefiltered_left_join(
        docs,
        _find_repeated_spans(texts(docs), length, crowd).withColumnRenamed(
            "spans", spans_col
        ),
    )
    spans = col(spans_col)
    retained_text = retained_bytes(
        when(spans.isNotNull(), text_bytes()), spans, as_text=True
    ).cast("string")
    cleaned = with_spans.withColumn(
        "text", when(spans.isNull(), col("text")).otherwise(retained_text)
    )
    return cleaned.where(spans.isNull() | col("text").isNotNull()).drop(spans_col)


def retained_bytes(text: Column, spans: Column, as_text: bool = False) -> Column:
    """Return the bytes outside ``spans``. ``as_text`` drops partial characters and maps a blank remainder to null."""

    def remove_spans(
        content: bytes | None, doc_spans: list[dict] | None
    ) -> bytes | None:
        if not doc_spans:
            return content
        if not as_text:
            return b"".join(slices_outside_spans(content, doc_spans))
        retained = "".join(
            part.decode(errors="ignore")
            for part in slices_outside_spans(content, doc_spans)
        )
        return retained.encode() if retained.strip() else None

    @arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(remove_spans, contents.to_pylist(), span_lists.to_pylist())),
            pa.binary(),
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a filter on its result and evaluate it twice.
    return remove_spans_udf.asNondeterministic()(text, spans)


def anchor_length(length: int) -> int:
    """Choose the anchor length. Shorter anchors produce fewer passages but match by chance more often."""
    if length < 2:
        raise ValueError("A repeated string must be at least two bytes long.")
    return max(1, min(32, length // 3))


def find_byte_anchor_runs(
    text: bytes, length: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``find_anchor_runs`` to the ``length``-byte substrings of ``text``."""
    return find_anchor_runs(
        _BYTE_HASHES.take(np.frombuffer(text, np.uint8)), length, anchor_size
    )


def _find_repeated_spans(corpus: DataFrame, length: int, crowd: int) -> DataFrame:
    spark = corpus.sparkSession
    corpus = corpus.where("doc_id IS NOT NULL")
    with workspace(spark, "suffixes") as checkpoint:
        full_texts = corpus.select("doc_id", lit(0).alias("origin"), "text")
        runs = checkpoint(
            _find_shared_anchor_runs(
                full_texts, length, anchor_length(length), total_bytes(corpus)
            )
        )
        runs = _with_run_strategy(runs, crowd, checkpoint)
        suffix_counts = dict(runs.groupBy("fate").sum("strings").collect())
        num_tasks = max(
            math.ceil(suffix_counts.get(INDEXED, 0) / SHARD_SUFFIXES / SHARDS_PER_TASK),
            get_parallelism(spark),
        )
        runs_by_doc = checkpoint(
            _group_runs_by_document(
                runs.where(col("fate") != COPY), num_tasks * SHARDS_PER_TASK
            )
        )
        candidate_docs = checkpoint(prefiltered_inner_join(corpus, runs_by_doc))

        def index_shard(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
            return add_passages([], rows, length)

        passages = _extract_passages(candidate_docs, INDEXED, length)
        span_schema = "doc_id long, start int, stop int"
        matched_spans = checkpoint(
            map_groups(
                passages,
                ["shard"],
                ["doc_id", "origin"],
                index_shard,
                span_schema,
                tasks=num_tasks,
            )
        )
        duplicate_runs = runs.where(col("fate") == COPY).select(
            "doc_id", "start", "strings"
        )
        if SPLIT in suffix_counts:
            hot_passages = checkpoint(
                _extract_passages(candidate_docs, SPLIT, length).drop("shard")
            )
            duplicate_runs = duplicate_runs.union(
                _find_repeat_occurrences(
                    checkpoint(
                        _find_shared_anchor_runs(
                            hot_passages, length, length, suffix_counts[SPLIT]
                        )
                    )
                )
            )
        spans = matched_spans.union(
            duplicate_runs.selectExpr(
                "doc_id", "start", f"start + strings + {length - 1}"
            )
        )
        return materialize(merge_document_spans(spans), "byte-spans")


def _find_shared_anchor_runs(
    passages: DataFrame, length: int, anchor_size: int, num_substrings: int
) -> DataFrame:
    """Return the substring runs whose ``anchor`` is not unique, with their ``start`` and a content ``digest``."""

    def extract_runs(text: bytes) -> Sequence[np.ndarray]:
        anchors, starts, counts = find_byte_anchor_runs(text, length, anchor_size)
        contents = map(
            text.__getitem__,
            map(slice, starts.tolist(), (starts + counts + length - 1).tolist()),
        )
        return anchors, hash_tokens(contents), starts, counts

    fields = {"anchor": "long", "digest": "long", "start": "int", "strings": "byte"}
    runs = find_duplicate_key_records(
        passages,
        extract_runs,
        fields,
        expected=2 * num_substrings // (length - anchor_size + 2),
    )
    return runs.selectExpr(
        "anchor", "digest", "doc_id", "origin + start AS start", "strings"
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct run."""
    first = F.min(struct("doc_id", "start", "strings")).alias("first")
    return runs.groupBy("anchor", "digest").agg(first).select("anchor", "first.*")


def _find_repeat_occurrences(runs: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each substring.

    Anchors must cover whole substrings, so that each run contains only one distinct substring.
    """
    first = F.min(struct("doc_id", "start")).alias("first")
    first_runs = (
        runs.groupBy("anchor").agg(first).select("first.*", lit(1).alias("spared"))
    )
    flagged = (
        runs.select("doc_id", "start", "strings")
        .join(first_runs, ["doc_id", "start"], "left")
        .fillna({"spared": 0})
    )
    return flagged.selectExpr(
        "doc_id", "start + spared AS start", "strings - spared AS strings"
    ).where("strings > 0")


def _with_run_strategy(runs: DataFrame, crowd: int, checkpoint: Keep) -> DataFrame:
    """Assign each run a strategy (``fate``) so that no anchor sends more than ``crowd`` passages to its shard."""

    def find_hot_anchors(df: DataFrame) -> DataFrame:
        return df.groupBy("anchor").count().where(col("count") > crowd)

    flagged = checkpoint(
        runs.join(checkpoint(find_hot_anchors(runs)), "anchor", "left")
    )
    run_cols = ("anchor", "doc_id", "start", "strings")
    normal_runs = flagged.where("count IS NULL")
    hot_runs = flagged.where("count IS NOT NULL")
    distinct_runs = _deduplicate_runs(hot_runs)
    distinct_strategies = join_lookup(
        distinct_runs, find_hot_anchors(distinct_runs), "anchor"
    ).selectExpr(*run_cols, f"if(count IS NULL, {INDEXED}, {SPLIT})")
    hot_strategies = (
        hot_runs.selectExpr(*run_cols, f"{COPY} AS fate")
        .union(distinct_strategies)
        .groupBy(*run_cols)
        .agg(F.min("fate").alias("fate"))
    )
    return normal_runs.selectExpr(*run_cols, f"{INDEXED} AS fate").union(
        checkpoint(hot_strategies)
    )


def _group_runs_by_document(runs: DataFrame, shards: int) -> DataFrame:
    run = struct(
        "start", "strings", "fate", pmod(xxhash64("anchor"), lit(shards)).alias("shard")
    )
    return (
        runs.select("doc_id", run.alias("run"))
        .groupBy("doc_id")
        .agg(collect_list("run").alias("runs"))
    )


def _extract_passages(docs: DataFrame, strategy: int, length: int) -> DataFrame:
    """Return the ``shard``, ``doc_id``, ``origin`` and ``text`` of each entry in ``runs`` with the given strategy."""
    filtered = docs.withColumn(
        "runs", F.filter("runs", lambda run: run["fate"] == strategy)
    ).where("size(runs) > 0")
    projected = filtered.select(
        "doc_id", "text", "runs.shard", "runs.start", "runs.strings"
    )
    return map_batches(
        projected,
        partial(_slice_passage_batches, length=length),
        "shard long, doc_id long, origin int, text binary",
    )


def _slice_passage_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Sequence]:
    for batch in batch_by_weight(iter_rows(batches), lambda doc: len(doc[2]), 1 << 14):
        shards = []
        doc_ids = []
        origins = []
        contents = []
        for doc_id, text, doc_shards, starts, counts in batch:
            shards += doc_shards
            doc_ids += [doc_id] * len(starts)
            origins += starts
            contents += [
                text[start : start + count + length - 1]
                for start, count in zip(starts, counts)
            ]
        yield shards, doc_ids, origins, contents
