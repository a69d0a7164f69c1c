"""Pack tokenized documents into fixed-capacity training sequences.

Only the histogram of piece lengths is collected to the driver. ``patterns`` turns it into a plan that assigns a slot
to the n-th piece of each length, so every piece can look up its sequence by length and row number.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, arrow_udf, col, collect_list, struct, when

from mintmark.execution import materialize
from mintmark.llm.arrays import segmented_sum, hash_tokens
from mintmark.llm.corpus import texts
from mintmark.llm.numbering import add_shuffled_row_number
from mintmark.llm.patterns import Layout, plan_layouts
from mintmark.llm.tasks import batch_by_weight, map_stream, prepare_session
from mintmark.llm.tokenizing import PRETOKEN_BATCH_SIZE, Vocabulary, worker_cache


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into pieces only if it exceeds ``capacity``.

    Each piece has ``doc_id``, its index ``piece``, ``start`` and ``length`` in tokens, and ``ids`` as little-endian
    uint32 values. A null or empty text yields only the EOS token. Every row is treated as a document, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer))
    eos_bytes = eos_id.to_bytes(4, "little")

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        cache = worker_cache(vocabulary.value)
        pretokenized = ((doc_id, cache.encoder.split(text)) for doc_id, text in rows)
        for batch in batch_by_weight(
            pretokenized, lambda doc: len(doc[1]), PRETOKEN_BATCH_SIZE
        ):
            pretokens = []
            for _, doc_pretokens in batch:
                pretokens += doc_pretokens
            ids, lengths = cache.encode(pretokens, hash_tokens(pretokens))
            doc_lengths = segmented_sum(
                lengths, [len(doc_pretokens) for _, doc_pretokens in batch]
            )
            for (doc_id, _), doc_tokens in zip(
                batch, np.split(ids, np.cumsum(doc_lengths))
            ):
                doc_bytes = doc_tokens.tobytes() + eos_bytes
                for piece, start in enumerate(range(0, len(doc_tokens) + 1, capacity)):
                    piece_bytes = doc_bytes[4 * start : 4 * (start + capacity)]
                    yield doc_id, piece, start, len(piece_bytes) // 4, piece_bytes

    return map_stream(
        texts(docs),
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, using a near-minimal number of sequences.

    Every ``length`` must be between 1 and ``capacity``. Ties between equal lengths are broken by ``key_cols``, so the
    result does not depend on partitioning; rows with duplicate keys are placed in arbitrary order. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in materialized.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )
    prepare_session(spark)
    broadcast_plan = spark.sparkContext.broadcast(
        _PlacementPlan(plan_layouts(histogram), histogram)
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        placements = broadcast_plan.value.find(
            lengths.to_numpy(), row_numbers.to_numpy()
        )
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    packed = add_shuffled_row_number(materialized, "length", key_cols, "sequence_id")
    packed = packed.withColumn("sequence_id", lookup_placement("length", "sequence_id"))
    return packed.withColumns(
        {name: col("sequence_id")[name] for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus piece ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class _PlacementPlan:
    """A packing plan as sorted lookup arrays. Each layout part covers a contiguous range of pieces sorted by length."""

    def __init__(self, layouts: list[Layout], histogram: np.ndarray):
        ranges, sequence_id = [], 0
        for parts, repeats in layouts:
            offset = 0
            for length, copies in parts:
                ranges.append((length, sequence_id, offset, copies, copies * repeats))
                offset += length * copies
            sequence_id += repeats
        _, self.sequences, self.offsets, self.copies, sizes = (
            np.array(sorted(ranges), np.int64).reshape(-1, 5).T
        )
        self.starts = np.cumsum(sizes) - sizes
        self.shorter = np.cumsum(histogram) - histogram

    def find(
        self, lengths: np.ndarray, row_numbers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset, given its length and row number within that length."""
        global_index = self.shorter[lengths] + row_numbers
        range_index = np.searchsorted(self.starts, global_index, "right") - 1
        repeat_index, copy_index = np.divmod(
            global_index - self.starts[range_index], self.copies[range_index]
        )
        return (
            self.sequences[range_index] + repeat_index,
            self.offsets[range_index] + copy_index * lengths,
        )
