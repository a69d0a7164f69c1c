"""Write modes, date partitioning and upserts for loading a batch into a table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, substring, when

from mintmark.operators.joins import filter_by_keys
from mintmark.operators.versions import deduplicate_by_key
from mintmark.storage.table import PARTITION, Table

# Length of the yyyy-MM-dd prefix used as the partition value at each grain.
PARTITION_GRAINS = {"year": 4, "month": 7, "day": 10}
UNDATED_PARTITION = "undated"

# A day with at least this fraction of a batch gets its own partition, so a write adds a bounded number of folders.
HOT_DAY_FRACTION = 1 / 32

# Maximum batch row count for which the join keys are broadcast.
SMALL_BATCH_ROWS = 250_000


class Disposition(StrEnum):
    """The write mode used to load a batch into a table."""

    APPEND = "append"
    REPLACE = "replace"
    MERGE = "merge"
    SKIP = "skip"


@dataclass(frozen=True)
class Filing:
    """A partition spec that truncates ``day`` to ``grain``, so a merge only scans the affected partitions."""

    day: Column
    grain: str = "month"
    busy_days: tuple[str, ...] = ()

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the partition column. At day grain, rebalance so that not every task writes to every partition."""
        day = self.day.cast("string")
        period = when(day.isin(*self.busy_days), day).otherwise(
            substring(day, 1, PARTITION_GRAINS[self.grain])
        )
        output_df = rows.withColumn(PARTITION, coalesce(period, lit(UNDATED_PARTITION)))
        return (
            output_df.hint("rebalance", PARTITION) if self.grain == "day" else output_df
        )

    def fitted(self, batch: DataFrame) -> tuple["Filing", dict[str, int]]:
        """Return a copy of this spec with the batch's hot days, and the batch's row count per day.

        Hot days get their own partitions because subsequent batches tend to update them again.
        """
        row_counts = dict(
            batch.groupBy(coalesce(self.day.cast("string"), lit(UNDATED_PARTITION)))
            .count()
            .collect()
        )
        threshold = HOT_DAY_FRACTION * sum(row_counts.values())
        return (
            replace(
                self,
                busy_days=tuple(
                    day for day, count in row_counts.items() if count >= threshold
                ),
            ),
            row_counts,
        )


def write(
    table: Table,
    batch: DataFrame,
    disposition: Disposition,
    key: Sequence[str] = (),
    filing: Filing | None = None,
) -> None:
    """Write ``batch`` to ``table`` using the given ``disposition``."""
    match Disposition(disposition):
        case Disposition.APPEND:
            table.append(_add_partition_column(batch, filing))
        case Disposition.REPLACE:
            table.replace(_add_partition_column(batch, filing))
        case Disposition.MERGE:
            merge(table, batch, key, filing)
        case Disposition.SKIP:
            pass


def merge(
    table: Table, batch: DataFrame, key: Sequence[str], filing: Filing | None = None
) -> None:
    """Upsert ``batch``, replacing existing rows with matching keys. The key must determine a row's partition."""
    if not key:
        raise ValueError(f"A merge into {table.path} needs a key")
    table.upsert(batch, key, lambda rows: _add_partition_column(rows, filing))


def upsert_by_key(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    filing: Filing | None = None,
) -> None:
    """Upsert ``batch``, keeping the row with the greatest ``order_by`` values per key across existing and new rows.

    The upsert is idempotent, so batches can be replayed or arrive out of order. Existing rows are shuffled at most
    once for the comparison, and only batch rows that are new or supersede an existing row are written. The key must
    determine a row's partition.
    """
    filing, daily_counts = filing.fitted(batch) if filing else (None, None)
    candidates_df = batch.withColumn("_is_stored", lit(False))
    if table.folders(daily_counts):
        batch_size = sum(daily_counts.values()) if filing else batch.count()
        existing_df = find_merge_candidates(
            table.read(daily_counts), batch.select(*key), batch_size
        )
        candidates_df = candidates_df.unionByName(
            existing_df.withColumn("_is_stored", lit(True))
        )
    updates_df = (
        deduplicate_by_key(candidates_df, key, order_by)
        .where("NOT _is_stored")
        .drop("_is_stored")
    )
    if filing or not table.exists or not updates_df.isEmpty():
        merge(table, updates_df, key, filing)


def find_merge_candidates(
    existing_df: DataFrame, keys_df: DataFrame, batch_size: int
) -> DataFrame:
    """Return a superset of the existing rows that match ``keys_df``, for the caller to aggregate with the batch.

    Small batches use a broadcast semi join, which avoids shuffling the existing rows. Large batches skip the join and
    return all rows, since the join would shuffle every existing row and the aggregation would reshuffle the matches.
    """
    return (
        filter_by_keys(existing_df, broadcast(keys_df.distinct()), "left_semi")
        if batch_size <= SMALL_BATCH_ROWS
        else existing_df
    )


def _add_partition_column(rows: DataFrame, filing: Filing | None) -> DataFrame:
    return filing.label(rows) if filing else rows
