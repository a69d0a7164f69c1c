"""Data test definitions and the queries that compute their metrics.

All tests on a relation share a single scan, which counts rows per value of each tested key and aggregates row-level
test failures at the same time. Only these counts are shuffled and joined to the parent relations, so a hot key is
reduced to a single row.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, when

from mintmark.operators.basics import union_all
from mintmark.plans.relations import Relations

TEST_KEY_COLUMNS = ("test_kind", "relation", "column_name")
# Metrics in a test result. Each kind of test populates only the metrics that apply to it.
METRIC_COLUMNS = (
    "failures",
    "row_count",
    "rows_checked",
    "distinct_values",
    "failing_rows",
    "missing_values",
)


@dataclass(frozen=True)
class DataTest:
    """A data quality expectation on a column.

    Row-level tests set ``fails_if``, a SQL predicate that can reference the build date as ``as_of``.
    """

    kind: str
    relation: str
    column: str
    fails_if: str | None = None
    parent: str | None = None
    parent_column: str | None = None

    @property
    def labels(self) -> list[str]:
        """SQL expressions for the ``TEST_KEY_COLUMNS`` of the test's result."""
        return [
            f"'{value}' AS {name}"
            for name, value in zip(
                TEST_KEY_COLUMNS, (self.kind, self.relation, self.column)
            )
        ]


def not_null(relation: str, column: str) -> DataTest:
    """Create a test that the column contains no nulls."""
    return DataTest("not_null", relation, column, fails_if=f"{column} IS NULL")


def accepted_values(relation: str, column: str, values: Iterable[str]) -> DataTest:
    """Create a test that every non-null value is in ``values``."""
    return DataTest(
        "accepted_values",
        relation,
        column,
        fails_if=f"{column} NOT IN ({', '.join(map(repr, values))})",
    )


def no_future_dates(relation: str, column: str) -> DataTest:
    """Create a test that every date is strictly before the build's as-of date."""
    return DataTest("no_future_dates", relation, column, fails_if=f"{column} >= as_of")


def unique(relation: str, column: str) -> DataTest:
    """Create a test that the column has no duplicates; nulls are ignored."""
    return DataTest("unique", relation, column)


def relationships(
    relation: str, column: str, parent: str, parent_column: str
) -> DataTest:
    """Create a referential integrity test that every value exists in the parent column; nulls are ignored."""
    return DataTest(
        "relationships", relation, column, parent=parent, parent_column=parent_column
    )


def build_metric_queries(
    relations: Relations, tests: Iterable[DataTest]
) -> list[DataFrame]:
    """Build one query per tested relation.

    Each query returns one row per test, with ``TEST_KEY_COLUMNS``, ``parent_relation`` and ``METRIC_COLUMNS``.
    """
    tests_by_relation = defaultdict(list)
    for test in tests:
        tests_by_relation[test.relation].append(test)
    return [
        _compute_relation_metrics(relations, relation_tests)
        for relation_tests in tests_by_relation.values()
    ]


def _compute_relation_metrics(
    relations: Relations, tests: Sequence[DataTest]
) -> DataFrame:
    value_counts = _count_values(relations, tests)
    parent_dfs = [
        relations[test.parent].selectExpr(
            f"{index} AS test", f"string({test.parent_column}) AS value"
        )
        for index, test in enumerate(tests)
        if test.parent
    ]
    if parent_dfs:
        parent_keys = union_all(parent_dfs).distinct().selectExpr("*", "true AS known")
        value_counts = value_counts.join(parent_keys, ["test", "value"], "left")
    row_test_group = next(
        (index for index, test in enumerate(tests) if not test.fails_if), 0
    )
    results_sql = ", ".join(
        _build_result_sql(test, index, row_test_group)
        for index, test in enumerate(tests)
    )
    return value_counts.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results)"
    )


def _count_values(relations: Relations, tests: Sequence[DataTest]) -> DataFrame:
    """Count ``rows`` and each row-level test's failures, grouped by key ``test`` and column ``value``."""
    keys = {
        index: f"key_{index}" for index, test in enumerate(tests) if not test.fails_if
    }
    key_exprs = (f"{tests[index].column} AS {key}" for index, key in keys.items())
    df = relations[tests[0].relation].selectExpr(
        "*", f"DATE '{relations.as_of}' AS as_of", *key_exprs
    )
    count_exprs = [F.expr("count(*) AS rows")]
    count_exprs += [
        F.expr(f"count_if({test.fails_if}) AS failed_{i}")
        for i, test in enumerate(tests)
        if test.fails_if
    ]
    if not keys:
        return df.agg(*count_exprs).selectExpr("*", "0 AS test")
    test_index = coalesce(
        *(when(grouping(key) == 0, index) for index, key in keys.items())
    ).alias("test")
    grouped = df.groupingSets([[key] for key in keys.values()], *keys.values()).agg(
        test_index, *count_exprs
    )
    return grouped.withColumn(
        "value", coalesce(*(col(key).cast("string") for key in keys.values()))
    )


def _build_result_sql(test: DataTest, test_index: int, row_test_group: int) -> str:
    """Build the SQL struct expression for a test's result.

    Each key test's grouping set covers all rows, so row-level tests sum over only ``row_test_group`` to avoid double
    counting.
    """

    def build_sum_sql(expr: str, condition: str = "true") -> str:
        group_index = row_test_group if test.fails_if else test_index
        return f"coalesce(sum({expr}) FILTER (WHERE test = {group_index} AND {condition}), 0)"

    is_not_null = "value IS NOT NULL"
    if test.fails_if:
        metrics = {
            "failures": build_sum_sql(f"failed_{test_index}"),
            "row_count": build_sum_sql("rows"),
        }
    elif test.parent:
        is_orphan = f"{is_not_null} AND known IS NULL"
        metrics = {
            "failures": build_sum_sql("rows", is_orphan),
            "rows_checked": build_sum_sql("rows", is_not_null),
            "missing_values": build_sum_sql("1", is_orphan),
        }
    else:
        is_duplicate = f"{is_not_null} AND rows > 1"
        metrics = {
            "failures": build_sum_sql("1", is_duplicate),
            "distinct_values": build_sum_sql("1", is_not_null),
            "failing_rows": build_sum_sql("rows", is_duplicate),
        }
    parent_expr = f"nullif('{test.parent or ''}', '') AS parent_relation"
    metric_exprs = (
        f"{metrics.get(name, 'bigint(NULL)')} AS {name}" for name in METRIC_COLUMNS
    )
    return f"struct({', '.join([*test.labels, parent_expr, *metric_exprs])})"
