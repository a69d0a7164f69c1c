"""Tests that published SQL names and exports match the models' reference SQL."""

from decimal import Decimal

import pytest

from mintmark.definitions import render_definition
from mintmark.plans.queries import publish_sql_names
from mintmark.plans.relations import MODELS, Relations
from mintmark.reports.export import EXPORTS
from mintmark.reports.queries import export_reports
from tests.markets import awkward_market
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_inputs


@pytest.fixture(scope="module", params=[awkward_market, dict], ids=["awkward", "empty"])
def folder(request, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("serving"), **request.param())


def test_published_sql_names_reflect_each_successive_build(spark, folder):
    actual_counts = {
        row.sql_name: row for row in publish_sql_names(spark, folder).collect()
    }
    expected_counts = run_sql(render_definition("warehouse_build"), folder).to_pylist()
    assert {name: row.rows_before for name, row in actual_counts.items()} == {
        f"{row['layer']}.{row['relation']}": row["row_count"] for row in expected_counts
    }
    assert_same_rows(
        spark.table("gold.mart_portfolio_summary").toArrow(),
        run_sql(render_definition("daily_run"), folder),
    )
    relations = Relations.at(spark, spark.table("gold.published_from").first().location)
    for name, model in MODELS.items():
        published_table = spark.table(f"{model.layer}.{name}").toArrow()
        assert_same_rows(published_table, relations[name].toArrow())
        assert (
            actual_counts[f"{model.layer}.{name}"].rows_after
            == published_table.num_rows
        )


def test_export_row_counts_and_control_totals_match_reference_sql(spark, folder):
    controls = {name: (name, column) for name, (_, column) in EXPORTS.items()}
    expected = []
    for report, (definition_name, column) in (
        controls | {"sql": ("fct_coin_price_daily", "daily_return_pct")}
    ).items():
        values = run_sql(render_definition(definition_name), folder)[column]
        non_null_values = values.drop_null().to_pylist()
        expected.append(
            (
                report,
                len(values),
                sum(non_null_values, Decimal(0)) if non_null_values else None,
            )
        )
    assert collect_sorted_rows(export_reports(spark, folder)) == sorted(expected)
