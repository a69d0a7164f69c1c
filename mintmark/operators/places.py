"""Positional deletes for Parquet: match rows by joining on a few columns, then drop them without shuffling the rest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, broadcast

# Select these alongside the data columns of a scan. File URLs are longer than most rows, so shuffle a 128-bit hash.
ROW_POSITION = (
    "_metadata.file_path AS _file",
    "xxhash64(0, _metadata.file_path) AS _file_high",
    "xxhash64(1, _metadata.file_path) AS _file_low",
    "bitmap_bucket_number(_metadata.row_index + 1) AS _page",
    "bitmap_bit_position(_metadata.row_index + 1) AS _bit",
)
_FILE_KEY = ["_file_high", "_file_low"]
_PAGE_KEY = [*_FILE_KEY, "_page"]

# Each bitmap page covers 32,768 rows in 4 KB, so this caps the broadcast at 64 MB. Larger inputs use a shuffle join.
BROADCAST_PAGES = 1 << 14


def build_position_bitmaps(rows: DataFrame) -> DataFrame:
    """Aggregate the ``ROW_POSITION`` columns of ``rows`` into one bitmap per file and non-empty page."""
    return (
        rows.repartition(*_PAGE_KEY)
        .groupBy(*_PAGE_KEY)
        .agg(bitmap_construct_agg("_bit").alias("_bits"))
    )


def list_marked_files(rows: DataFrame, bitmaps: DataFrame) -> list[str]:
    """Return the URLs of the source files of ``rows`` that have at least one row marked in ``bitmaps``."""
    files = (
        rows.select("_file", *_FILE_KEY)
        .distinct()
        .join(bitmaps, _FILE_KEY)
        .select("_file")
    )
    return [url for (url,) in files.distinct().collect()]


def exclude_marked_rows(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter out rows marked in ``bitmaps`` and drop the ``ROW_POSITION`` columns. ``bitmaps`` should be cached."""
    pages = broadcast(bitmaps) if bitmaps.count() <= BROADCAST_PAGES else bitmaps
    byte_sql = "int(conv(hex(substring(_bits, int(_bit DIV 8) + 1, 1)), 16, 10))"
    unmarked_rows = rows.join(pages, _PAGE_KEY, "left").where(
        f"_bits IS NULL OR bit_get({byte_sql}, int(_bit % 8)) = 0"
    )
    return unmarked_rows.drop("_file", *_PAGE_KEY, "_bit", "_bits")
