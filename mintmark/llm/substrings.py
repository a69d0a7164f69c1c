"""Word-level substring deduplication across documents, using suffix automata built from reference shards.

Matching every document against an automaton of every other would be quadratic, so anchors
(``arrays.find_anchor_runs``) select the candidates. The first occurrence of a shared anchor is its reference. The
reference passages from one range of one document form a shard, and later passages with the same anchors probe that
shard's automaton. Words are removed wherever the matching statistics reach the threshold.

A window that does not match its reference may still be duplicated among later documents. These unresolved windows get
another pass with the whole window as the anchor, so there are no false negatives. Automata compare the actual words,
so a hash collision can cost time but never causes a false positive.

The most heavily probed automata are broadcast, up to a size limit, so their passages are not shuffled. Every other
shard is replicated to the tasks that hold its passages, with a replication factor based on its probe volume.
"""

import pickle
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, groupby

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from mintmark.execution import Keep, materialize, workspace
from mintmark.llm.arrays import find_anchor_runs, hash_tokens, mask_to_spans
from mintmark.llm.automaton import SuffixAutomaton
from mintmark.llm.corpus import (
    prefiltered_left_join,
    prefiltered_inner_join,
    deduplicate_by_doc_id,
    texts,
    total_bytes,
)
from mintmark.llm.shared_keys import find_duplicate_key_records
from mintmark.llm.spans import SPANS_TYPE, merge_document_spans, slices_outside_spans
from mintmark.llm.tasks import map_groups, map_rows, map_stream
from mintmark.operators.joins import join_lookup

# A shard holds the reference passages that start within a range of this many words in one document.
SHARD_WORDS = 4096
# Target number of anchor occurrences per shard replica.
PLACES_PER_COPY = 256
MAX_BROADCAST_SHARDS = 2000

# Passage roles: built into an automaton, matched against one, or deferred to the next pass.
REFERENCE, PROBE, WAITING = range(3)

# Rows with null text are matched word spans; rows with text are passages whose windows are still unresolved.
_MATCH_RESULT_SCHEMA = "doc_id long, start int, stop int, text binary"


def remove_repeated_words(
    docs: DataFrame, window: int = 50, broadcast_words: int = 400_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are matched against the original input. The result has ``doc_id``,
    ``n_words``, the merged removed ``spans`` as word offsets, and ``text``, the remaining words joined by single
    spaces. ``broadcast_words`` caps the broadcast automata (about 40 bytes per word) and does not affect the result.

    Null text is treated as empty. Duplicates within a single document are kept. Rows with the same ID are deduplicated,
    keeping the greatest text. Rows with a null ID cannot be ordered, so they are kept but excluded from matching.
    Other columns are ignored. Empty input produces empty output.
    """

    def remove_spans(
        doc_id: int | None, text: bytes, spans: list[dict] | None
    ) -> Iterator[tuple]:
        words = text.split()
        retained = b" ".join(
            b" ".join(part) for part in slices_outside_spans(words, spans) if part
        )
        yield doc_id, len(words), spans or [], retained

    corpus = deduplicate_by_doc_id(texts(docs))
    with_spans = prefiltered_left_join(
        corpus, _find_repeated_spans(corpus, window, broadcast_words)
    )
    result = map_rows(
        with_spans,
        remove_spans,
        f"doc_id long, n_words long, spans {SPANS_TYPE}, text binary",
    )
    return result.withColumn("text", col("text").cast("string"))


def _find_repeated_spans(
    corpus: DataFrame, window: int, broadcast_words: int
) -> DataFrame:
    with workspace(corpus.sparkSession, "substrings") as checkpoint:
        pending = corpus.where("doc_id IS NOT NULL").select(
            "doc_id", lit(0).alias("origin"), "text"
        )
        matched, anchor = None, max(1, 2 * window // 3)
        while True:
            passages = checkpoint(_route_passages(pending, window, anchor, checkpoint))
            automata = _broadcast_automata(passages, broadcast_words)
            broadcast_results = _match_with_broadcast(passages, automata, window)
            results = checkpoint(
                broadcast_results.union(_match_by_shard(passages, automata, window))
            )
            automata.destroy()
            spans, unmatched = results.where("text IS NULL"), results.where(
                "text IS NOT NULL"
            )
            matched = spans if matched is None else matched.union(spans)
            if unmatched.isEmpty():
                return materialize(merge_document_spans(matched), "word-spans")
            columns = ("doc_id", "start AS origin", "text")
            pending = unmatched.selectExpr(*columns).union(
                passages.where(col("use") == WAITING).selectExpr(*columns)
            )
            anchor = window


def _route_passages(
    pending: DataFrame, window: int, anchor: int, checkpoint: Keep
) -> DataFrame:
    """Find passages whose anchors occur in multiple documents, and assign each a role (``use``) and a ``shard``."""
    runs = find_duplicate_key_records(
        pending,
        lambda text: find_anchor_runs(hash_tokens(text.split()), window, anchor),
        {"anchor": "long", "start": "int", "windows": "byte"},
        expected=total_bytes(pending) // (2 * (window - anchor + 2)),
    )
    runs = checkpoint(runs).withColumn(
        "place", expr("struct(doc_id, origin + start AS word)")
    )
    anchors = (
        runs.groupBy("anchor")
        .agg(
            F.min("place").alias("first"),
            F.max("doc_id").alias("last_doc"),
            count("*").alias("places"),
        )
        .where("first.doc_id < last_doc")
        .selectExpr(
            "anchor",
            "first",
            f"shiftleft(1L, int(log2(ceil(places / {PLACES_PER_COPY})))) AS copies",
        )
    )
    route = struct(
        expr(f"xxhash64(first.doc_id, first.word DIV {SHARD_WORDS}, copies) AS shard"),
        "copies",
        expr(
            f"if(doc_id != first.doc_id, {PROBE}, if(place = first, {REFERENCE}, {WAITING})) AS use"
        ),
        "start",
        "windows",
    )
    routes = (
        join_lookup(runs, anchors, "anchor", "inner")
        .groupBy("doc_id", "origin")
        .agg(sort_array(collect_list(route)).alias("routes"))
        .select(
            "doc_id",
            "origin",
            *(
                f"routes.{name}"
                for name in ("shard", "copies", "use", "start", "windows")
            ),
        )
    )
    routed = prefiltered_inner_join(pending, checkpoint(routes), ("doc_id", "origin"))
    schema = "shard long, copies long, use int, doc_id long, start int, words int, text binary"
    return map_rows(routed, partial(_extract_passages, window=window), schema)


def _extract_passages(
    doc_id: int, origin: int, text: bytes, *routes: list[int], window: int
) -> Iterator[tuple]:
    """Merge adjacent runs of windows that have the same route, and yield each merged range as a passage."""
    words, ranges = text.split(), []
    for *route, start, num_windows in zip(*routes):
        if ranges and ranges[-1][0] == route and ranges[-1][2] == start:
            ranges[-1][2] += num_windows
        else:
            ranges.append([route, start, start + num_windows])
    for route, start, stop in ranges:
        passage = words[start : stop + window - 1]
        yield *route, doc_id, origin + start, len(passage), b" ".join(passage)


def _broadcast_automata(passages: DataFrame, max_words: int) -> Broadcast:
    """Broadcast pickled automata, built on executors and keyed by shard, for the highest probe-to-size ratios."""
    reference_words, probe_words = (
        F.sum(when(col("use") == role, col("words"))) for role in (REFERENCE, PROBE)
    )
    shards = passages.groupBy("shard").agg(
        reference_words.alias("size"), (probe_words / reference_words).alias("gain")
    )
    ranked = shards.orderBy(desc("gain"), "shard").limit(MAX_BROADCAST_SHARDS).collect()
    shard_ids = [
        row.shard
        for row, total in zip(ranked, accumulate(row.size for row in ranked))
        if total <= max_words
    ]

    def build_automaton(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        yield *key, pickle.dumps(SuffixAutomaton(text.split() for (text,) in rows))

    references = passages.where(
        f"use = {REFERENCE} AND {_shard_filter_sql(shard_ids)}"
    ).select("shard", "text")
    automata = map_groups(
        references, ["shard"], [], build_automaton, "shard long, automaton binary"
    )
    return passages.sparkSession.sparkContext.broadcast(dict(automata.collect()))


def _shard_filter_sql(shards: list[int]) -> str:
    return f"shard IN ({', '.join(map(str, shards))})" if shards else "false"


def _match_with_broadcast(
    passages: DataFrame, automata: Broadcast, window: int
) -> DataFrame:
    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        load_automaton = lru_cache(maxsize=64)(
            lambda shard: pickle.loads(automata.value[shard])
        )
        for shard, *probe in rows:
            yield from _match_passage(load_automaton(shard), *probe, window)

    probes = passages.where(
        f"use = {PROBE} AND {_shard_filter_sql(list(automata.value))}"
    )
    return map_stream(
        probes.select("shard", "doc_id", "start", "text").sortWithinPartitions("shard"),
        match_partition,
        _MATCH_RESULT_SCHEMA,
    )


def _match_by_shard(passages: DataFrame, automata: Broadcast, window: int) -> DataFrame:
    def match_group(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        by_role = groupby(rows, lambda row: row[0])
        automaton = SuffixAutomaton(row[-1].split() for row in next(by_role)[1])
        for _, probes in by_role:
            for _, *probe in probes:
                yield from _match_passage(automaton, *probe, window)

    salt_sql = f"explode(if(use = {REFERENCE}, sequence(0, copies - 1), array(pmod(xxhash64(doc_id), copies)))) AS copy"
    shard_passages = passages.where(
        f"use != {WAITING} AND NOT {_shard_filter_sql(list(automata.value))}"
    )
    shard_passages = shard_passages.selectExpr(
        "shard", salt_sql, "use", "doc_id", "start", "text"
    )
    return map_groups(
        shard_passages, ["shard", "copy"], ["use"], match_group, _MATCH_RESULT_SCHEMA
    )


def _match_passage(
    automaton: SuffixAutomaton, doc_id: int, origin: int, text: bytes, window: int
) -> Iterator[tuple]:
    words = text.split()
    is_match = automaton.matching_statistics(words)[window - 1 :] >= window
    for start, stop in mask_to_spans(is_match):
        yield doc_id, origin + start, origin + stop + window - 1, None
    for start, stop in mask_to_spans(~is_match):
        yield doc_id, origin + start, origin + stop + window - 1, b" ".join(
            words[start : stop + window - 1]
        )
