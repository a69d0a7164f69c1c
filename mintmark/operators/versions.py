"""Choose among versions of a row, and compare two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2, struct, substring, to_json, unhex

# By default, JSON would cut instants to milliseconds.
_EXACT_JSON = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS[XXX]"
)


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One whole row per key: the greatest by ``order``, then by the other columns in turn, nulls lowest.

    This is an aggregation, not a ranking window, so each task sends at most one row per key into the shuffle however
    often the key repeats. The order is total, so the winner does not depend on how the rows were split or retried.
    The ``order`` columns have an aggregate of their own, so a query that needs no others never reads those.
    """
    others = [name for name in rows.columns if name not in key and name not in order]
    packed = rows.selectExpr(
        *key,
        f"struct({', '.join(order)}) AS lead",
        f"struct({', '.join(others)}) AS rest",
    )
    # The rest refers to the lead, so that all queries that need any of it have the same shuffle and can share it.
    winners = packed.groupBy(*key).agg(
        expr("max(lead) AS _lead"),
        expr("nvl2(max(lead), max(struct(lead, rest)).rest, NULL) AS _rest"),
    )
    source = dict.fromkeys(order, "_lead.") | dict.fromkeys(others, "_rest.")
    return winners.selectExpr(*(source.get(name, "") + name for name in rows.columns))


def count_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], group: str
) -> DataFrame:
    """Count per ``group`` the rows of two versions of a table and the keys added, removed and changed.

    ``key`` must be unique and never null in both versions, and must determine ``group``. Null equals null.
    The other columns are compared by 128 bits of their SHA-256, so the shuffle is as narrow for any table.
    """
    matched_on = [group, *key]
    types = before.unionByName(after.select(*before.columns)).drop(*matched_on).dtypes
    values = to_json(
        struct(*(col(name).cast(kind) for name, kind in types)), _EXACT_JSON
    )
    digest = unhex(substring(sha2(values, 256), 1, 32))
    old = before.select(*matched_on, digest.alias("old"))
    new = after.select(*matched_on, digest.alias("new"))
    return (
        old.join(new, matched_on, "full")
        .groupBy(group)
        .agg(
            expr("count(old) AS rows_before"),
            expr("count(new) AS rows_after"),
            expr("count_if(old IS NULL) AS rows_added"),
            expr("count_if(new IS NULL) AS rows_removed"),
            expr("count_if(old != new) AS rows_changed"),
        )
    )
