"""Weighted rendezvous sharding, with built-in functions only.

Every shard draws a score from a hash of its number and the record's key, and the highest score wins (Thaler and
Ravishankar, 1998; weights after Schindelhauer and Schomaker, 2005). A score does not depend on the other shards, so
adding a shard, or raising its weight, moves records only into it, and retiring one moves only its own records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from mintmark.llm.numbering import add_shuffled_row_number


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key``. Shard i gets a share of the keys in proportion to ``weights[i]``; weight 0 retires it.

    Keys are hashed as text, so changing the width of an integer key moves nothing. Null is a key like any other.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Shard weights must be finite, not negative and not all zero.")
    key_hash = xxhash64(key.cast("string"))

    def score(shard: int, weight: float) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, lit(shard)), 12) + 0.5
        ) / float(1 << 52)
        return -float(weight) / log(uniform)

    scores = array(*(score(shard, weight) for shard, weight in enumerate(weights)))
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, and ``slot``, a record's gapless place in its shard in a fixed, shuffled order.

    Every row stays. Rows with the same key, null included, share a shard and take neighbouring slots in any order.
    Columns already called ``shard`` or ``slot`` are replaced, and an empty table stays empty.
    """
    placed = records.drop("slot").withColumn(
        "shard", rendezvous_shard(col(key), weights)
    )
    return add_shuffled_row_number(placed, "shard", [key], "slot")


def find_moved_records(
    records: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """The records that a change of weights moves, with their ``shard`` and ``new_shard``. This needs no shuffle."""
    shards = {
        "shard": rendezvous_shard(col(key), weights),
        "new_shard": rendezvous_shard(col(key), new_weights),
    }
    return records.withColumns(shards).where("shard != new_shard")


def write_shards(
    records: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write ``assign_shards`` to a new folder, one subfolder per shard, with each file in slot order."""
    placed = assign_shards(records, weights, key)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
