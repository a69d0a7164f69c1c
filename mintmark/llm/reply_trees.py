"""Select the best root-to-leaf paths in reply trees by pointer jumping, with one self-join per pass.

Each message has a ``tree_id``, ``message_id``, ``parent_id`` and ``score``. Text is excluded from the joins and only
the selected paths are expanded, so neither wide nor deep trees cause a row explosion.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lag,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from mintmark.execution import Keep, materialize, workspace

NODE_KEY = ["tree_id", "message_id"]
PATH_COLUMNS = ["tree_id", "branch", "score"]

# Turns whose numbers differ only in this many low bits form a slice and are linked in one task.
SLICE_BITS = 12


def conversations_to_trees(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to tree messages and their contents.

    Each turn number becomes a message whose parent is the previous turn. Rows with a null turn form the last message.
    Turns are linked within slices, which are then connected at their boundaries, so no task processes all of a long
    conversation.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    contents = conversations.select(
        col("conv_id").alias("tree_id"), turn.alias("message_id"), "role", "text"
    )
    slices = contents.groupBy(
        "tree_id", shiftright("message_id", SLICE_BITS).alias("slice")
    )
    previous_slice_end = lag(F.max("message_id")).over(
        Window.partitionBy("tree_id").orderBy(F.max("message_id"))
    )
    boundaries = slices.agg(previous_slice_end.alias("bridge")).where(
        "bridge IS NOT NULL"
    )
    ids_by_slice = slices.agg(sort_array(collect_set("message_id")).alias("ids"))
    edge_expr = (
        "struct(id AS message_id, coalesce(get(ids, place - 1), bridge) AS parent_id)"
    )
    messages = ids_by_slice.join(boundaries, ["tree_id", "slice"], "left")
    return (
        messages.selectExpr(
            "tree_id",
            f"inline(transform(ids, (id, place) -> {edge_expr}))",
            "0D AS score",
        ),
        contents,
    )


def select_best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Materialize each tree's best paths as ``tree_id``, ``branch``, ``score``, ``position`` and ``message_id``.

    Paths are ranked by mean message score, starting at branch 1. Ties go to the longer path, then the smaller leaf id.
    A null or NaN score counts as 0. A message with a null or missing parent is a root. Rows are deduplicated on tree
    and message id, keeping the greatest (score, parent). Rows with either id null are dropped, as are messages that
    cannot reach a root because of a cycle. Other columns are ignored, and empty input produces empty output.
    """
    versions = messages.select(
        *NODE_KEY, struct("score", "parent_id").alias("row")
    ).dropna(subset=NODE_KEY)
    score = "coalesce(nanvl(double(row.score), 0), 0) AS score"
    with workspace(messages.sparkSession, "reply-trees") as checkpoint:
        nodes = checkpoint(
            versions.groupBy(*NODE_KEY)
            .agg(F.max("row").alias("row"))
            .selectExpr(*NODE_KEY, "row.parent_id", score)
        )
        resolved, jumps = _compute_depths_and_jumps(nodes, checkpoint)
        leaves = resolved.join(
            nodes.selectExpr("tree_id", "parent_id AS message_id"),
            NODE_KEY,
            "left_anti",
        )
        rank_window = Window.partitionBy("tree_id").orderBy(
            desc("score"), desc("position"), "message_id"
        )
        best_leaves = (
            leaves.selectExpr(
                *NODE_KEY, "total / depth AS score", "depth - 1 AS position"
            )
            .withColumn("branch", row_number().over(rank_window))
            .where(col("branch") <= max_branches)
        )
        path_nodes = _with_ancestors(best_leaves, jumps)
        return materialize(
            path_nodes.select(*PATH_COLUMNS, "position", "message_id"), "paths"
        )


def _compute_depths_and_jumps(
    nodes: DataFrame, checkpoint: Keep
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's ``depth`` and ``total`` score from its root, and a table of 2^k-th ancestors per pass k."""
    parents = nodes.selectExpr(
        "tree_id", "message_id AS parent_id", "message_id AS above"
    )
    with_parents = nodes.join(parents, ["tree_id", "parent_id"], "left")
    pointers = checkpoint(
        with_parents.selectExpr(*NODE_KEY, "above", "1L AS depth", "score AS total")
    )
    resolved = pointers.limit(0)
    jumps = []
    previous_count = None
    while True:
        resolved = resolved.union(pointers.where("above IS NULL"))
        pending = pointers.where("above IS NOT NULL")
        # In a forest every pass resolves at least one message, so no progress means the rest are in or below a cycle.
        if (pending_count := pending.count()) in (0, previous_count):
            return resolved, jumps
        jumps.append(pending.select(*NODE_KEY, "above"))
        ancestors = resolved.union(pending).selectExpr(
            "tree_id", "message_id AS above", "struct(*) AS upper"
        )
        sum_exprs = ("depth + upper.depth AS depth", "total + upper.total AS total")
        pointers = checkpoint(
            pending.join(ancestors, ["tree_id", "above"]).selectExpr(
                *NODE_KEY, "upper.above", *sum_exprs
            )
        )
        previous_count = pending_count


def _with_ancestors(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Add each leaf's ancestors. Every distance has a unique binary representation, so each is added exactly once."""
    path_nodes = leaves
    for level, jump_table in reversed(list(enumerate(jumps))):
        node_and_ancestor = f"stack(2, message_id, position, above, position - {1 << level}) AS (message_id, position)"
        path_nodes = path_nodes.join(jump_table, NODE_KEY, "left").selectExpr(
            *PATH_COLUMNS, node_and_ancestor
        )
        path_nodes = path_nodes.where("message_id IS NOT NULL")
    return path_nodes
