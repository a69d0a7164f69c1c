"""Tests that each kind of data quality check detects an injected violation."""

from collections import Counter

from mintmark.execution import create_literal_dataframe
from mintmark.plans.relations import Relations
from mintmark.quality import checks
from mintmark.quality.landing_audits import freshness
from mintmark.quality.suite import DATA_TESTS, evaluate_tests
from tests.support import day, make_df, instant, collect_sorted_rows, make_snapshot


def test_warehouse_declares_eighty_distinct_data_tests():
    counts_by_kind = Counter(test.kind for test in set(DATA_TESTS))
    assert counts_by_kind == {
        "not_null": 55,
        "unique": 8,
        "relationships": 15,
        "accepted_values": 1,
        "no_future_dates": 1,
    }


def test_each_check_counts_violations_and_passes_on_empty_relation(spark):
    rows = [
        ("a", "2024-02-29"),
        ("", "2024-03-01"),
        ("x", None),
        ("x", "2024-03-02"),
        (None, None),
        (None, None),
    ]
    child_df = create_literal_dataframe(
        spark,
        [(code, date_str and day(date_str)) for code, date_str in rows],
        "code string, dated date",
    )
    tables = {
        "child": child_df,
        "empty": child_df.limit(0),
        "parent": create_literal_dataframe(
            spark, [("a",), ("a",), (None,)], "id string"
        ),
    }
    tests = [
        test
        for name in ("child", "empty")
        for test in (
            checks.not_null(name, "code"),
            checks.unique(name, "code"),
            checks.relationships(name, "code", "parent", "id"),
            checks.accepted_values(name, "code", ["a", "x", "it's"]),
            checks.no_future_dates(name, "dated"),
        )
    ]
    results = evaluate_tests(Relations(spark, tables.get, day("2024-03-01")), tests)
    actual = sorted((row.relation, row.test_kind, row.failures) for row in results)
    expected_failures = {
        "accepted_values": 1,
        "no_future_dates": 2,
        "not_null": 2,
        "relationships": 3,
        "unique": 1,
    }
    assert actual == [
        *(("child", *result) for result in expected_failures.items()),
        *(("empty", kind, 0) for kind in expected_failures),
    ]


def test_freshness_warns_only_beyond_26_hours(spark):
    timestamps = {
        "future": "2024-03-02T07:00",
        "just in time": "2024-03-01T04:00",
        "late": "2024-03-01T03:59:59.999999",
    }
    feeds = {
        name: make_df(spark, "coins_markets_raw", [make_snapshot("a", timestamp, 1)])
        for name, timestamp in timestamps.items()
    }
    statuses = collect_sorted_rows(
        freshness(feeds, instant("2024-03-02T06:00")), "relation", "status"
    )
    assert statuses == [("future", "pass"), ("just in time", "pass"), ("late", "warn")]
