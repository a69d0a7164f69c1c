"""End-to-end CLI tests for the warehouse lifecycle."""

import pytest

from mintmark import cli
from mintmark.plans.relations import MODELS, Relations
from mintmark.reports.export import EXPORTS
from mintmark.sources.holdings_file import HEADER
from mintmark.storage.warehouse import Warehouse
from tests.markets import make_valid_market
from tests.support import (
    to_epoch_millis,
    make_response,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a directory with valid market ``inputs`` and a ``warehouse`` built from them by one daily run."""
    base_dir = tmp_path_factory.mktemp("cli")
    input_dir = write_inputs(base_dir / "inputs", **make_valid_market())
    warehouse_dir = str(base_dir / "warehouse")
    (base_dir / "lots.csv").write_text(f"{HEADER}\n1,A,3,2024-02-28,60\nno lot\n")
    assert cli.main([warehouse_dir, "init", "--copy-of", input_dir], spark) == cli.OK
    assert (
        cli.main(
            [
                warehouse_dir,
                "run",
                input_dir,
                "--as-of=2024-03-02",
                f"--holdings={base_dir}/lots.csv",
            ],
            spark,
        )
        == cli.OK
    )
    return base_dir


@pytest.fixture
def run(spark, home, capsys):
    """Return a helper that runs a CLI command and returns its exit code and stdout with spaces removed."""

    def run_command(*args: str) -> tuple[int, str]:
        exit_code = cli.main([str(home / "warehouse"), *args], spark)
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_command


def test_all_reports_run_without_modifying_warehouse(run, home):
    files_before = set(home.rglob("*"))
    outputs = {name: run("report", name) for name in cli.REPORTS}
    assert {exit_code for exit_code, _ in outputs.values()} == {cli.OK}
    assert "|EUR|30.00|100.00|1|\n|USD|120.00|100.00|1|" in outputs["portfolio"][1]
    assert set(home.rglob("*")) == files_before


def test_analyses_and_audits_read_warehouse_as_of_last_build(spark, run, tmp_path):
    assert (
        "|fct_coin_price_daily|2024-02-27|2024-03-01|4|0|1|"
        in run("analyse", "warehouse_date_spans")[1]
    )
    assert run("analyse", "tracked_snapshots_local")[0] == cli.OK
    assert run("analyse", "allocation_history", f"--output={tmp_path}/saved") == (
        cli.OK,
        "",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/saved"), "value_usd"
    ) == [(60,), (90,), (120,)]


def test_relations_are_listed_and_queryable_with_sql(run):
    listing = run("tables")[1]
    assert "|silver|stg_coin_prices_daily|VIEW|7|" in listing
    assert "|gold|fct_coin_price_daily|TABLE|7|" in listing
    statement = "SELECT count(*) FROM gold.fct_coin_price_daily JOIN silver.stg_coin_prices_daily USING (coin_id)"
    assert "|25|" in run("sql", statement)[1]


def test_results_are_printed_and_saved_without_truncation(spark, run, tmp_path):
    assert run("sql", "SELECT * FROM range(961)")[1].count("\n") == 962
    assert (
        run("--rows=2", "sql", "SELECT id, NULL AS id FROM range(961);")[1]
        == "|id|id|\n|0|NULL|\n|1|NULL|\n"
    )
    assert run("report", "portfolio", f"--output={tmp_path}/saved") == (cli.OK, "")
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 2


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW gold.dim_coin",
        "WITH t AS (SELECT 1) INSERT INTO gold.dim_coin FROM t",
        "SELECT 1; DROP SCHEMA gold",
    ],
)
def test_export_rejects_non_query_statements(run, tmp_path, statement):
    assert run("export", str(tmp_path), "--sql", statement)[0] == cli.MISUSE
    assert not list(tmp_path.iterdir())


def test_export_preserves_row_order_without_modifying_warehouse(
    spark, run, home, tmp_path
):
    files_before = set(home.rglob("*"))
    text = 'é, "so"'
    statement = f"SELECT id, '{text}' AS note FROM range(300) ORDER BY id DESC"
    exit_code, output = run("export", str(tmp_path), "--sql", statement, "--control=id")
    assert (exit_code, set(home.rglob("*"))) == (cli.OK, files_before)
    assert (
        "|portfolio_report|2|150.000000|" in output
        and "|sql|300|44850.000000|" in output
    )
    assert {export_dir.name for export_dir in tmp_path.iterdir()} == {*EXPORTS, "sql"}
    exported_rows = [
        row
        for file in sorted(tmp_path.glob("sql/part-*"))
        for row in spark.read.parquet(str(file)).collect()
    ]
    assert exported_rows == [(row_id, text) for row_id in range(299, -1, -1)]


def test_fitted_models_and_quarantined_rows_are_persisted(spark, run, home):
    for name in (
        "rejected_price_rows",
        "coin_risk_segments",
        "volatility_forecast",
        "response_error_audit",
    ):
        assert run("analyse", name)[0] == cli.OK
    warehouse = Warehouse(spark, str(home / "warehouse"))
    assert "invalid_price_rows" in warehouse.contents("quarantine")
    assert [
        run("score", model)[0]
        for model in cli.SCORERS
        if model in warehouse.contents("models")
    ] == [cli.OK] * 2


def test_new_warehouse_ingests_tracked_coins_and_refreshes_catalog_after_each_build(
    spark, tmp_path, capsys
):
    def run_command(*args: str) -> str:
        assert cli.main([str(tmp_path / "warehouse"), *args], spark) == cli.OK
        return capsys.readouterr().out.replace(" ", "")

    def write_responses(load_id: str, *price_dates: str) -> str:
        body = f'{{"prices":{[[to_epoch_millis(price_date), int(load_id)] for price_date in price_dates]}}}'
        responses = [
            make_response(n, body, coin_id=coin, load_id=load_id)
            for n, coin in enumerate(["a", "untracked"])
        ]
        return write_inputs(
            tmp_path / load_id, **make_valid_market() | {"chart_responses": responses}
        )

    run_command("track", "--coins", " A", "--currencies", "eur")
    assert "|coins|a|365|NULL|365|\n|currencies|EUR|365|NULL|365|" in run_command(
        "plan", "--as-of=2024-03-02"
    )
    run_command(
        "run",
        write_responses("10", "2024-03-01"),
        "--as-of=2024-03-02",
        "--only-tracked",
    )
    assert "|coins|a|2|2024-03-01|9|" in run_command("plan", "--as-of=2024-03-10")
    assert len(run_command("publish").split()) == len(MODELS)

    run_command(
        "run",
        write_responses("20", "2024-03-01", "2024-03-02"),
        "--as-of=2024-03-03",
        "--only-tracked",
    )
    assert (
        collect_sorted_rows(
            spark.table("gold.fct_coin_price_daily"), "coin_id", "price_usd"
        )
        == [("a", 20)] * 2
    )
    relations = Relations.at(spark, str(tmp_path / "warehouse"))
    unused_dirs = run_command("unused").split()
    for name, model in MODELS.items():
        catalog_df = spark.table(f"{model.layer}.{name}")
        assert (catalog_df.dtypes, collect_sorted_rows(catalog_df)) == (
            relations[name].dtypes,
            collect_sorted_rows(relations[name]),
        )
        assert not [
            file
            for file in catalog_df.inputFiles()
            for unused_dir in unused_dirs
            if unused_dir in file
        ]


def test_checks_set_exit_code(run, home):
    assert run("test") == (cli.OK, "0of80datatestsfailed\n")
    assert run("freshness")[0] == cli.CHECK_FAILED
    assert run("status") == (
        cli.OK,
        "activerun:none\nbuiltasof:2024-03-02\ndatatests:pass\n",
    )


def test_report_on_unbuilt_warehouse_prints_clear_error(spark, tmp_path, capsys):
    assert cli.main([str(tmp_path), "report", "portfolio"], spark) == cli.MISUSE
    assert "Nothing has been built" in capsys.readouterr().err


def test_maintenance_commands(run, home):
    exit_code, output = run("ingest", str(home / "inputs"), "--rates", "skip")
    assert (exit_code, output.count("load_already_completed")) == (cli.OK, 2)
    assert run("holdings", str(home / "lots.csv"))[0] == run("compact")[0] == cli.OK
    assert run("build", "--as-of=2024-03-02", "--select", "dim_date")[0] == cli.OK
    assert "gold/dim_date/data/1-" in run("unused")[1]


def test_warehouse_lock_rejects_writers_but_allows_readers(spark, run, home):
    with Warehouse(spark, str(home / "warehouse")).exclusive():
        assert run("build")[0] == run("status")[0] == cli.BUSY
        assert run("report", "portfolio")[0] == cli.OK
