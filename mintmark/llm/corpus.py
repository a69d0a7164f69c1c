"""Read and deduplicate document tables, and join them to lookup tables without shuffling every text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    lit,
    max_by,
    octet_length,
    pmod,
    shiftright,
    struct,
    substring,
    to_json,
    xxhash64,
)

from mintmark.execution import materialize
from mintmark.session import configure
from mintmark.sources.files import input_path

# The bitmap in ``split_by_key_bitmap`` is broadcast; this caps it at 4 MB regardless of corpus size.
FILTER_BITS = 1 << 25


def read_table(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one table from an input directory, with all its columns."""
    return configure(spark).read.parquet(input_path(input_dir, table))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` as bytes, so other columns cannot collide with intermediate ones."""
    return docs.select(col("doc_id").cast("long"), text_bytes())


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are all kept."""
    docs_with_id = docs.where("doc_id IS NOT NULL")
    duplicate_ids = (
        docs_with_id.select("doc_id").groupBy("doc_id").count().where("count > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    row = struct("*")
    deduplicated = (
        docs_with_id.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("row"))
        .select("row.*")
    )
    return materialize(
        deduplicated.unionByName(docs.join(duplicate_ids, "doc_id", "left_anti")),
        "documents",
    )


def split_by_key_bitmap(
    docs: DataFrame, lookup: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches in ``lookup``, using a bitmap of ``key`` hashes."""
    key_type = lookup.schema[key].dataType

    def get_bitmap_position(df: DataFrame) -> tuple[Column, Column]:
        bit = pmod(xxhash64(df[key].cast(key_type)), lit(FILTER_BITS)) + 1
        return bitmap_bucket_number(bit).alias("page"), bitmap_bit_position(bit).cast(
            "int"
        ).alias("bit")

    pages = (
        lookup.select(*get_bitmap_position(lookup))
        .distinct()
        .repartition("page")
        .groupBy("page")
    )
    bitmap, (page, bit) = broadcast(
        pages.agg(bitmap_construct_agg("bit").alias("bits"))
    ), get_bitmap_position(docs)
    byte = conv(
        F.hex(substring(bitmap["bits"], shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    might_match = (page == bitmap["page"]) & (bit_get(byte, bit % 8) == 1)
    return docs.join(bitmap, might_match, "left_semi"), docs.join(
        bitmap, might_match, "left_anti"
    )


def prefiltered_inner_join(
    docs: DataFrame, lookup: DataFrame, join_keys: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Inner join to a materialized lookup table. Most unmatched documents are dropped before the shuffle."""
    return split_by_key_bitmap(docs, lookup)[0].join(lookup, list(join_keys))


def prefiltered_left_join(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join to a materialized lookup table on ``doc_id``. Most unmatched documents bypass the shuffle."""
    candidates, unmatched = split_by_key_bitmap(docs, lookup)
    return unmatched.unionByName(
        candidates.join(lookup, "doc_id", "left"), allowMissingColumns=True
    )


def prefiltered_anti_join(
    docs: DataFrame, lookup: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Anti join to a materialized lookup table, on ``doc_id`` or on a condition that implies equal ids."""
    candidates, unmatched = split_by_key_bitmap(docs, lookup)
    return unmatched.unionByName(
        candidates.join(
            lookup, "doc_id" if condition is None else condition, "left_anti"
        )
    )


def make_unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column of ``docs``, ignoring case."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name
