"""Readers that load files into the input table schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, xxhash64

from mintmark.session import configure
from mintmark.sources.schemas import COLUMNS, to_ddl


def input_path(folder: str, table: str) -> str:
    """Return a table's path in an input folder: ``<table>.parquet``, either a file or a folder of files."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from an input folder using its declared schema."""
    df = (
        configure(spark)
        .read.schema(to_ddl(COLUMNS[table]))
        .parquet(input_path(folder, table))
    )
    return df.selectExpr(*COLUMNS[table])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a portfolio file as ``holdings_csv_lines``. Line numbers increase, with gaps between partitions of a large file."""
    lines = configure(spark).read.text(path)
    return lines.selectExpr(
        "monotonically_increasing_id() + 1 AS line_no", "value AS line_text"
    )


def read_saved_responses(
    spark: SparkSession, path: str, table: str, load_id: str, run_ts: datetime
) -> DataFrame:
    """Read JSON files, one successful response each, into the schema of ``table`` as a single load and run.

    Price history responses do not include the coin ID, so they must be saved as ``<coin_id>.json``.
    """
    file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    responses = (
        configure(spark)
        .read.text(path, wholetext=True)
        .select(
            xxhash64(file_name).alias("response_id"),
            lit(load_id).alias("load_id"),
            lit(run_ts).alias("run_ts"),
            lit(200).alias("http_status"),
            col("value").alias("body"),
            regexp_replace(file_name, r"\.json$", "").alias("coin_id"),
            lit(None).cast("int").alias("window_days"),
        )
    )
    return responses.select(*COLUMNS[table])
