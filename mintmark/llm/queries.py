"""Queries that run the corpus operators with production settings, given a session and an input directory.

The directory contains ``documents`` and, where needed, ``benchmark``. Texts and token ids are reported as digests.
"""

from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, sha2, size

from mintmark.llm.chat import format_reply_trees, extract_loss_text, parse_turns
from mintmark.llm.corpus import read_table, texts
from mintmark.llm.decontamination import flag_contamination
from mintmark.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from mintmark.llm.near_duplicates import cluster_near_duplicates
from mintmark.llm.packing import pack_pieces, tokenize_into_pieces
from mintmark.llm.quality import evaluate_quality
from mintmark.llm.reply_trees import conversations_to_trees
from mintmark.llm.sharding import assign_shards, rendezvous_shard
from mintmark.llm.substrings import remove_repeated_words
from mintmark.llm.suffix_dedup import find_repeated_bytes
from mintmark.llm.tasks import map_groups
from mintmark.llm.token_counts import count_tokens

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARD_WEIGHTS = (1.0,) * 8
NUM_FOLDS = 5


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations, then hash the turns and loss text parsed back from the output.

    Single-segment conversations are hashed without another shuffle. SHA-256 cannot be computed in parallel, so the
    segments of longer conversations are streamed through it in order.
    """

    def hash_segments(key: tuple, segments: Iterator[tuple]) -> Iterator[tuple]:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, turns, loss_text, length in segments:
            turns_hash.update(
                "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += length
        yield *key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    text = col("text")
    parsed = format_reply_trees(*conversations_to_trees(conversations)).select(
        "tree_id",
        "segment",
        "n_segments",
        parse_turns(text).alias("turns"),
        extract_loss_text(text, col("loss_spans")).alias("learned"),
        F.length(text).alias("length"),
    )
    single_segment = parsed.where("n_segments = 1").selectExpr(
        "tree_id AS conv_id",
        "size(turns) AS n_turns",
        r"sha2(array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), ''), 256) AS turns_sha256",
        "length(learned) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "length AS formatted_chars",
    )
    digest_schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    multi_segment = parsed.where("n_segments > 1").drop("n_segments")
    return single_segment.unionByName(
        map_groups(
            multi_segment,
            ["tree_id"],
            ["segment"],
            hash_segments,
            f"conv_id long, {digest_schema}",
        )
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and report removal statistics per document."""
    cleaned = remove_repeated_words(read_table(spark, input_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        _total_span_length(),
        sha2("text", 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also start at an earlier position and report removal statistics per document."""
    return find_repeated_bytes(read_table(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length(),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _total_span_length() -> Column:
    return expr(
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's base statistics and whether it passes the base rules and the outlier check."""
    base_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(read_table(spark, input_dir)).select(
        "doc_id", *base_cols, "base_failed", "kept", "distance"
    )


def pattern_packing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the placement of each piece."""
    return pack_pieces(
        tokenize_with_checksums(read_table(spark, input_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add a checksum of each piece's token ids."""
    return tokenize_into_pieces(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def benchmark_decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching windows and matching benchmark item ids."""
    flagged = flag_contamination(
        read_table(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )
    window_count = "bigint(size(array_distinct(windows.start))) AS n_windows"
    return flagged.selectExpr("doc_id", "contaminated", window_count, "item_ids")


def rendezvous_sharding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot among eight equally weighted shards, and its shard after adding a ninth."""
    doc_stats = texts(read_table(spark, input_dir)).selectExpr(
        "doc_id", "octet_length(text) + 1L AS size", "crc32(text) AS text_crc32"
    )
    new_shard = rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    sharded = assign_shards(doc_stats, SHARD_WEIGHTS)
    return sharded.select(
        *doc_stats.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 4096-token context window."""
    counts = count_tokens(read_table(spark, input_dir), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fifth of the documents."""
    docs = read_table(spark, input_dir)
    flagged = docs.select("doc_id", _is_held_out().alias("held_out"), "text")
    return identify_languages(flagged, train_model_excluding_holdout(docs)).drop("text")


def train_model_excluding_holdout(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on four fifths of the documents, holding out the rest for evaluation."""
    return train_language_model(docs.where(~_is_held_out()))


def _is_held_out() -> Column:
    """Return the holdout predicate: one fold selected by id checksum, plus any row with a null id."""
    return expr(f"coalesce(crc32(binary(string(doc_id))) % {NUM_FOLDS} = 0, true)")


def near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest id."""
    return cluster_near_duplicates(read_table(spark, input_dir))
