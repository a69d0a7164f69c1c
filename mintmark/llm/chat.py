"""Format selected reply tree paths as training texts with loss masks, and parse those texts back into turns.

A conversation is serialized as ``<s>``, followed by this for each turn::

    <|role|>
    text</s>

Control strings inside a message are escaped by inserting a backslash after their first character, even if there are
already backslashes there. This prevents turn injection, is reversible, and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    map_from_entries,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from mintmark.execution import materialize
from mintmark.llm.corpus import split_by_key_bitmap
from mintmark.llm.numbering import add_prefix_sum
from mintmark.llm.reply_trees import NODE_KEY, PATH_COLUMNS, select_best_paths

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
END = "</s>\n"
LOSS_ROLE = "assistant"
# Delimiters used by this template and by other common chat templates.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "[INST]", "[/INST]")

# Conversations with more turns than this are split across rows, so no task has to hold an unbounded conversation.
SEGMENT_TURNS = 4096


def _control_string_pattern(infix: str) -> str:
    """Build a regex matching the first character of a possibly escaped control string, followed by ``infix``."""
    return "|".join(
        rf"({re.escape(marker[0])}){infix}(?=\\*+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )


_FIRST_CHAR_BACKREFERENCES = "".join(
    f"${group}" for group in range(1, len(CONTROL_STRINGS) + 1)
)


def escape(text: Column) -> Column:
    return regexp_replace(
        text, _control_string_pattern(""), _FIRST_CHAR_BACKREFERENCES + r"\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(
        text, _control_string_pattern(r"\\"), _FIRST_CHAR_BACKREFERENCES
    )


def format_reply_trees(
    messages: DataFrame,
    contents: DataFrame | None = None,
    branches: int = 1,
    learn_end: bool = False,
) -> DataFrame:
    """Format each path from ``select_best_paths`` as one conversation.

    Returns ``tree_id``, ``branch``, ``score``, ``text`` and ``loss_spans``. Spans are half-open code point ranges that
    cover the assistant's text, plus its end markers if ``learn_end`` is set. A very long conversation is split into
    ``n_segments`` rows, indexed by ``segment``. A tree that fits in one segment is formatted in the partition where its
    texts are joined to its paths, so they are shuffled once; larger trees are partitioned by message, then by segment.

    Each message's ``role`` and ``text`` come from its maximum row by (score, parent_id, role, text), unless
    ``contents`` supplies them, keyed by tree and message id. All rows of ``contents`` that share a key become turns,
    including duplicates, ordered by role and text with nulls last. A null role or text is written as an empty string,
    and roles are URL-encoded. For id and score edge cases, ties, extra columns and empty inputs, see
    ``select_best_paths``.
    """
    if contents is None:
        max_row = F.max(struct("score", "parent_id", "role", "text")).alias("row")
        contents = messages.groupBy(*NODE_KEY).agg(max_row).select(*NODE_KEY, "row.*")
    paths = select_best_paths(messages, branches)
    contents = contents.select(*NODE_KEY, "role", "text")
    large_trees = materialize(
        contents.groupBy("tree_id").count().where(col("count") > SEGMENT_TURNS),
        "large-trees",
    )
    if large_trees.isEmpty():
        return _format_segments(_join_contents_by_tree(paths, contents), learn_end)
    large_paths, small_paths = split_by_key_bitmap(paths, large_trees, "tree_id")
    large_contents, small_contents = split_by_key_bitmap(
        contents, large_trees, "tree_id"
    )
    small_formatted = _format_segments(
        _join_contents_by_tree(small_paths, small_contents), learn_end
    )
    return small_formatted.union(
        _format_segments(
            _join_contents_by_message(large_paths, large_contents), learn_end
        )
    )


def _join_contents_by_tree(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Join contents to the paths of small trees, partitioned so that later steps need no further shuffle."""
    positions = map_from_entries(collect_list(struct("message_id", "position"))).alias(
        "positions"
    )
    path_positions = paths.repartition("tree_id").groupBy(*PATH_COLUMNS).agg(positions)
    position_exprs = (
        "try_element_at(positions, message_id) AS position",
        "0L AS segment",
        "1L AS n_segments",
    )
    return (
        contents.join(path_positions, "tree_id")
        .selectExpr(*PATH_COLUMNS, "role", "text", *position_exprs)
        .where("position IS NOT NULL")
    )


def _join_contents_by_message(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Join contents to the paths of large trees, assigning segments from a prefix sum of turn counts."""
    turn_counts = materialize(contents.groupBy(*NODE_KEY).count(), "message-sizes")
    branch_key = ["tree_id", "branch"]
    paths_with_counts = paths.join(turn_counts, NODE_KEY)
    segment_counts = paths_with_counts.groupBy(*branch_key).agg(
        expr(f"(sum(count) - 1) DIV {SEGMENT_TURNS} + 1 AS n_segments")
    )
    offsets = add_prefix_sum(
        paths_with_counts.join(materialize(segment_counts, "path-sizes"), branch_key),
        branch_key,
        ["position"],
        "before",
    )
    single_turn_offsets = offsets.where("count = 1").withColumn(
        "segment", expr(f"before DIV {SEGMENT_TURNS}")
    )
    multi_turn_contents = contents.join(
        materialize(turn_counts.where("count > 1"), "crowded-messages"),
        NODE_KEY,
        "left_semi",
    )
    return single_turn_offsets.join(contents, NODE_KEY).unionByName(
        _join_multi_turn_contents(offsets.where("count > 1"), multi_turn_contents)
    )


def _join_multi_turn_contents(offsets: DataFrame, contents: DataFrame) -> DataFrame:
    """Join contents for multi-turn messages, which may span segments. Duplicates are only exploded after the shuffle."""
    content_counts = contents.groupBy(*contents.columns).count()
    ranked = add_prefix_sum(
        content_counts, NODE_KEY, list(map(asc_nulls_last, ("role", "text"))), "rank"
    )
    first_turn = "(before + rank)"
    last_turn = "(before + rank + copies - 1)"
    size = SEGMENT_TURNS
    segment_turns_expr = f"sequence(greatest({first_turn}, segment * {size}), least({last_turn}, (segment + 1) * {size} - 1))"
    return (
        offsets.join(ranked.withColumnRenamed("count", "copies"), NODE_KEY)
        .withColumn(
            "segment",
            expr(f"explode(sequence({first_turn} DIV {size}, {last_turn} DIV {size}))"),
        )
        .repartition("tree_id", "branch", "segment")
        .withColumn("turn", explode(expr(segment_turns_expr)))
        .select(*offsets.columns, "segment", "role", "text")
    )


def _format_segments(path_contents: DataFrame, learn_end: bool) -> DataFrame:
    turns = path_contents.withColumns(
        {
            "head": concat(
                lit(ROLE_OPEN), url_encode(coalesce("role", lit(""))), lit(ROLE_CLOSE)
            ),
            "body": escape(coalesce("text", lit(""))),
        }
    )
    segment_key = ["tree_id", "branch", "segment", "n_segments"]
    prefix = when(col("segment") == 0, BEGIN).otherwise("")
    turn_window = Window.partitionBy(*segment_key).orderBy(
        *map(asc_nulls_last, ("position", "role", "text"))
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    body_stop = (
        F.sum(length("head") + length("body") + len(END)).over(cumulative_window)
        + length(prefix)
        - len(END)
    )
    span = struct(
        (col("stop") - length("body")).alias("start"),
        (col("stop") + (len(END.strip()) if learn_end else 0)).alias("stop"),
    )
    formatted_turn = struct("stop", concat("head", "body", lit(END)).alias("turn"))
    return (
        turns.withColumn("stop", body_stop)
        .groupBy(*segment_key, "score")
        .agg(
            concat(
                prefix, array_join(sort_array(collect_list(formatted_turn))["turn"], "")
            ).alias("text"),
            sort_array(collect_list(when(col("role") == LOSS_ROLE, span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation or segment into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, ROLE_CLOSE, 1)
        return struct(
            url_decode(substr(header, lit(len(ROLE_OPEN) + 1))).alias("role"),
            unescape(substr(turn, length(header) + len(ROLE_CLOSE) + 1)).alias("text"),
        )

    return transform(
        array_remove(split(replace(text, lit(BEGIN)), END), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    return array_join(
        transform(
            loss_spans,
            lambda span: unescape(
                substr(text, span["start"] + 1, span["stop"] - span["start"])
            ),
        ),
        "",
    )
