"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except the last
preserve their input columns, regardless of column names. See each operator's docstring for how it handles null, empty
and duplicate values. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mintmark.execution import workspace
from mintmark.llm.corpus import read_table
from mintmark.llm.decontamination import drop_contaminated
from mintmark.llm.language import filter_by_language
from mintmark.llm.near_duplicates import drop_near_duplicates
from mintmark.llm.packing import pack_pieces
from mintmark.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    train_model_excluding_holdout,
)
from mintmark.llm.suffix_dedup import remove_repeated_bytes


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the document labels and drop null, letterless or unrecognised texts."""
    return filter_by_language(docs, train_model_excluding_holdout(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per id and per cluster of exact or near duplicates. Rows without an id are retained."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings, drop documents this leaves blank, and recompute ``n_chars``."""
    deduplicated_docs = remove_repeated_bytes(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    return deduplicated_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pattern_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids`` and packed position, for ``assemble_sequences``."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("pattern_packing", pattern_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, passing intermediate results through shared Parquet files."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with workspace(spark, "pipeline") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        # Packing materializes its own chunks, so its result remains valid after the intermediate tables are deleted.
        return packing_stage(spark, docs, sf_dir)
