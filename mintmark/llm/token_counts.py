"""Exact token counts using a map-side, two-tier pre-token lookup.

The first tier is a small broadcast table of token counts for frequent pre-tokens. Lookup misses are encoded through
each worker's local cache. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from mintmark.llm.arrays import segmented_sum, hash_tokens
from mintmark.llm.corpus import texts
from mintmark.llm.tasks import batch_by_weight, map_batches, iter_rows
from mintmark.llm.tokenizing import (
    PRETOKEN_BATCH_SIZE,
    HashTable,
    Vocabulary,
    worker_cache,
)

# Number of tasks that scan the sample for frequent pre-tokens. Each returns at most ``table_size`` entries.
SAMPLE_TASKS = 4


def count_tokens(
    docs: DataFrame, tokenizer: str, table_size: int = 1 << 17, sample_docs: int = 8000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, without truncating or adding special tokens.

    ``tokenizer`` is a path for ``Vocabulary.read``. The broadcast table holds up to ``table_size`` of the most frequent
    pre-tokens in a sample of about ``sample_docs`` documents. Both settings affect performance only.

    Each input row produces one output row, even with a null or duplicate id. Null and empty texts have zero bytes and
    zero tokens. Other columns are ignored, and empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary = sc.broadcast(Vocabulary.read(tokenizer))
    sample = (
        texts(docs)
        .select("text")
        .sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=0)
    )
    count_lookup = sc.broadcast(
        _build_token_count_lookup(sample, vocabulary, table_size)
    )

    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        cache = worker_cache(vocabulary.value)
        pretokenized = (
            (doc_id, len(text), cache.encoder.split(text))
            for doc_id, text in iter_rows(batches)
        )
        for doc_batch in batch_by_weight(
            pretokenized, lambda doc: len(doc[2]), PRETOKEN_BATCH_SIZE
        ):
            doc_ids, byte_counts, pretokens_per_doc = zip(*doc_batch)
            pretokens = []
            for doc_pretokens in pretokens_per_doc:
                pretokens += doc_pretokens
            hashes = hash_tokens(pretokens)
            token_counts = count_lookup.value.get(hashes)
            misses = np.flatnonzero(token_counts < 0)
            token_counts[misses] = cache.encode(
                [pretokens[index] for index in misses.tolist()], hashes[misses]
            )[1]
            yield doc_ids, byte_counts, segmented_sum(
                token_counts, list(map(len, pretokens_per_doc))
            )

    return map_batches(
        texts(docs), count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _build_token_count_lookup(
    sample: DataFrame, vocabulary: Broadcast, size: int
) -> HashTable:
    """Build a lookup table from hash to token count for the sample's most frequent pre-tokens."""

    def top_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        cache, freqs = worker_cache(vocabulary.value), Counter()
        for (text,) in iter_rows(batches):
            freqs.update(cache.encoder.split(text))
            if len(freqs) > 8 * size:
                freqs = Counter(dict(freqs.most_common(size)))
        pretokens = [pretoken for pretoken, _ in freqs.most_common(size)]
        hashes = hash_tokens(pretokens)
        yield hashes.view(np.int64), cache.encode(pretokens, hashes)[1], [
            freqs[pretoken] for pretoken in pretokens
        ]

    counts = map_batches(
        sample.repartition(SAMPLE_TASKS),
        top_pretokens,
        "hash long, length long, seen long",
    ).toArrow()
    totals = counts.group_by(["hash", "length"]).aggregate([("seen", "sum")])
    most_frequent = totals.sort_by([("seen_sum", "descending")]).slice(0, size)
    table = HashTable(most_frequent.num_rows)
    table.put(
        most_frequent["hash"].to_numpy().view(np.uint64),
        most_frequent["length"].to_numpy(),
    )
    return table
