"""Run the warehouse's jobs and reports from the command line."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from mintmark.analytics import queries as analytics
from mintmark.analytics.scoring import SCORERS
from mintmark.plans import catalog, landing, tracking
from mintmark.plans.build import build, build_and_test, build_with_quality_gates
from mintmark.plans.compaction import compact_history
from mintmark.plans.daily import replace_portfolio, run_daily
from mintmark.plans.relations import MODELS, Relations
from mintmark.plans.sql_names import NotAQueryError, publish_names, run_query
from mintmark.quality import queries as quality
from mintmark.quality.landing_audits import MONITORED_RELATIONS, freshness
from mintmark.quality.suite import Outcome, run_data_tests
from mintmark.reports.export import export_results
from mintmark.reports.serve import REPORTS, serve_report
from mintmark.session import create_session
from mintmark.sources.files import read_input, read_lines
from mintmark.storage.warehouse import Warehouse, WarehouseBusyError
from mintmark.storage.writes import PARTITION_GRAINS, Disposition

OK, CHECK_FAILED, MISUSE, BUSY = range(4)

Command = Callable[[Warehouse, Namespace], int]

_AUDITS = (
    quality.warehouse_date_spans,
    quality.check_grains,
    quality.check_landed_keys,
    quality.response_error_audit,
    quality.load_audit,
    quality.price_restatements,
    quality.rejected_price_rows,
    quality.price_history_gaps,
    quality.unvalued_holdings,
    quality.fx_rate_coverage,
    quality.snapshot_price_reconciliation,
)
ANALYSES = {audit.__name__: audit for audit in _AUDITS} | {
    name: analysis
    for name, analysis in inspect.getmembers(analytics, inspect.isfunction)
    if inspect.getmodule(analysis) is analytics and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Exit codes: 1 for a failed check, 2 for a usage error, 3 if another run is active."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mintmark").setLevel(logging.INFO)
    try:
        return args.command(
            Warehouse(spark or create_session(), args.warehouse, args.grain), args
        )
    except WarehouseBusyError as error:
        print(error, file=sys.stderr)
        return BUSY
    except (FileNotFoundError, NotAQueryError) as error:
        print(error, file=sys.stderr)
        return MISUSE


def _init(warehouse: Warehouse, args: Namespace) -> int:
    """Create the landed tables, empty or as copies of existing ones."""
    with warehouse.exclusive():
        warehouse.create_base_tables(args.copy_of)
    return OK


def _run(warehouse: Warehouse, args: Namespace) -> int:
    """The daily job: land, build and test."""
    lines_df = read_lines(warehouse.spark, args.holdings) if args.holdings else None
    responses = _read_responses(warehouse, args)
    run_daily(
        warehouse,
        args.as_of,
        responses,
        lines_df,
        args.full_refresh,
        only_tracked=args.only_tracked,
    )
    return OK


def _ingest(warehouse: Warehouse, args: Namespace) -> int:
    """Land the waiting responses and commit their loads."""
    dispositions = {feed: getattr(args, feed) for feed in landing.FEEDS}
    with warehouse.exclusive():
        warehouse.create_base_tables()
        reports = landing.land(
            warehouse, _read_responses(warehouse, args), dispositions, args.only_tracked
        )
    for feed, report in reports.items():
        print(f"{feed}: {report}")
    return OK


def _holdings(warehouse: Warehouse, args: Namespace) -> int:
    """Replace the holdings with the lots of a CSV file, and value them if the warehouse has been built."""
    lines_df = read_lines(warehouse.spark, args.file)
    if warehouse.last_built_as_of():
        _output_failures(replace_portfolio(warehouse, lines_df), args)
        return OK
    with warehouse.exclusive():
        landing.load_holdings(warehouse, lines_df)
    return OK


def _track(warehouse: Warehouse, args: Namespace) -> int:
    """Replace all tracked coins and currencies."""
    if bool(args.lists) == bool(args.coins or args.currencies):
        print("Give either --lists, or --coins and --currencies", file=sys.stderr)
        return MISUSE
    if args.lists:
        tracked_df = read_input(
            warehouse.spark, args.lists, tracking.TRACKED_LISTS_TABLE
        )
    else:
        tracked_df = tracking.create_tracked_lists(
            warehouse.spark, args.coins, args.currencies
        )
    tracking.replace_tracked_lists(warehouse, tracked_df)
    return OK


def _plan(warehouse: Warehouse, args: Namespace) -> int:
    """Say how many days the next fetch should ask for, for each tracked coin and currency."""
    return _output_result(
        tracking.plan_next_fetch(warehouse, args.as_of).orderBy("kind", "entry"), args
    )


def _build(warehouse: Warehouse, args: Namespace) -> int:
    """Build the bronze, silver and gold relations."""
    with warehouse.exclusive():
        if args.gated:
            gate_results_df = build_with_quality_gates(
                warehouse, args.as_of, args.full_refresh
            )
            _output_result(gate_results_df, args)
            return (
                OK
                if gate_results_df.where("status != 'passed'").isEmpty()
                else CHECK_FAILED
            )
        if args.select:
            build(warehouse, args.as_of, args.select, args.full_refresh)
        else:
            _output_failures(
                build_and_test(warehouse, args.as_of, args.full_refresh), args
            )
    return OK


def _test(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data tests on their own."""
    with warehouse.exclusive():
        outcome = run_data_tests(warehouse)
    _output_failures(outcome, args)
    return OK if outcome.passed else CHECK_FAILED


def _freshness(warehouse: Warehouse, args: Namespace) -> int:
    """Check the age of the newest market snapshot."""
    now = datetime.now(UTC)
    relations = Relations.of_warehouse(warehouse, now.date())
    freshness_df = freshness(
        {name: relations[name] for name in MONITORED_RELATIONS}, now
    )
    _output_result(freshness_df, args)
    return OK if freshness_df.where("status = 'warn'").isEmpty() else CHECK_FAILED


def _compact(warehouse: Warehouse, _args: Namespace) -> int:
    """Rewrite the landed price history to one trusted row per key."""
    with warehouse.exclusive():
        compact_history(warehouse)
    return OK


def _unused(warehouse: Warehouse, _args: Namespace) -> int:
    """List the data folders that no table uses any more. Nothing is deleted."""
    with warehouse.exclusive():
        print(*warehouse.unused_folders(), sep="\n")
    return OK


def _status(warehouse: Warehouse, _args: Namespace) -> int:
    """Say whether a run is active, and how the last build and tests went."""
    active_run = warehouse.active_run()
    print(f"active run: {active_run or 'none'}")
    print(f"built as of: {warehouse.last_built_as_of() or 'never'}")
    print(
        f"data tests: {warehouse.table('audit', 'data_tests').notes.get('outcome', 'never run')}"
    )
    return BUSY if active_run else OK


def _tables(warehouse: Warehouse, args: Namespace) -> int:
    """List the relations with their row counts."""
    return _output_result(catalog.list_relations(warehouse), args)


def _report(warehouse: Warehouse, args: Namespace) -> int:
    """Print or save a report."""
    return _output_result(serve_report(warehouse, args.name), args)


def _analyse(warehouse: Warehouse, args: Namespace) -> int:
    """Run an analysis or an audit, and print or save its result."""
    return _output_result(
        ANALYSES[args.name](warehouse.spark, warehouse.location), args
    )


def _score(warehouse: Warehouse, args: Namespace) -> int:
    """Apply a stored model to the current prices."""
    return _output_result(SCORERS[args.model](warehouse), args)


def _publish(warehouse: Warehouse, _args: Namespace) -> int:
    """Give every relation a SQL name in the session's catalog, which then follows all later builds."""
    print(*publish_names(warehouse), sep="\n")
    return OK


def _sql(warehouse: Warehouse, args: Namespace) -> int:
    """Run a Spark SQL query over names such as gold.dim_coin."""
    return _output_result(run_query(warehouse, args.statement), args)


def _export(warehouse: Warehouse, args: Namespace) -> int:
    """Write the reports, and the result of a query, to files; print their row counts and control totals."""
    return _output_result(
        export_results(warehouse, args.folder, args.sql, args.control), args
    )


def _read_responses(warehouse: Warehouse, args: Namespace) -> dict[str, DataFrame]:
    return {
        feed: read_input(warehouse.spark, args.responses, feed)
        for feed in landing.FEEDS
    }


def _output_result(df: DataFrame, args: Namespace) -> int:
    """Write a result to Parquet, or print it one partition at a time."""
    if args.output:
        df.write.parquet(args.output)
        return OK
    display_df = (df if args.rows is None else df.limit(args.rows)).toDF(
        *map(str, range(len(df.columns)))
    )
    text_df = display_df.select(
        *(
            coalesce(col(name).cast("string"), lit("NULL"))
            for name in display_df.columns
        )
    )
    for values in chain([df.columns], text_df.toLocalIterator()):
        print(f"| {' | '.join(values)} |")
    return OK


def _output_failures(outcome: Outcome, args: Namespace) -> None:
    print(f"{outcome.failed_tests} of {outcome.tests} data tests failed")
    if not outcome.passed:
        _output_result(outcome.results.where("status = 'fail'"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="mintmark", description=__doc__)
    parser.add_argument(
        "warehouse",
        help="the warehouse's folder, on any file system that Spark can reach",
    )
    parser.add_argument(
        "--grain",
        choices=PARTITION_GRAINS,
        default="month",
        help="the period by which merged tables are filed",
    )
    parser.add_argument(
        "--rows", type=int, help="print only the first rows of a result; default: all"
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    ingest_options = ArgumentParser(add_help=False)
    ingest_options.add_argument(
        "responses", help="the input folder that holds the three response tables"
    )
    ingest_options.add_argument(
        "--only-tracked",
        action="store_true",
        help="land only the tracked coins and currencies",
    )
    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output",
        help="a new folder to save the result in, as Parquet, instead of printing it",
    )
    date_options = ArgumentParser(add_help=False)
    date_options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    build_options = ArgumentParser(add_help=False, parents=[date_options])
    build_options.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the incremental facts from scratch",
    )

    add_command("init", _init).add_argument(
        "--copy-of",
        help="an input folder with landed tables, holdings and tracked lists",
    )
    add_command("run", _run, ingest_options, build_options).add_argument(
        "--holdings", help="a new portfolio file"
    )
    ingest_parser = add_command("ingest", _ingest, ingest_options)
    for name, feed in landing.FEEDS.items():
        ingest_parser.add_argument(
            f"--{feed.schema_name}",
            dest=name,
            choices=list(Disposition),
            default=feed.disposition,
        )
    add_command("holdings", _holdings).add_argument("file")
    track_parser = add_command("track", _track)
    track_parser.add_argument("--coins", nargs="+", default=[], metavar="SLUG")
    track_parser.add_argument("--currencies", nargs="+", default=[], metavar="CODE")
    track_parser.add_argument(
        "--lists", help="an input folder whose tracked_lists are used instead"
    )
    add_command("plan", _plan, date_options, output_options)
    scope_group = add_command(
        "build", _build, build_options
    ).add_mutually_exclusive_group()
    scope_group.add_argument(
        "--gated",
        action="store_true",
        help="skip whatever depends on a relation that fails its tests",
    )
    scope_group.add_argument(
        "--select",
        nargs="+",
        choices=MODELS,
        metavar="RELATION",
        help="build only these, untested",
    )
    add_command("test", _test)
    add_command("freshness", _freshness)
    add_command("status", _status)
    add_command("tables", _tables)
    add_command("report", _report, output_options).add_argument("name", choices=REPORTS)
    add_command("analyse", _analyse, output_options).add_argument(
        "name", choices=ANALYSES
    )
    add_command("score", _score, output_options).add_argument("model", choices=SCORERS)
    add_command("publish", _publish)
    add_command("sql", _sql, output_options).add_argument("statement")
    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "folder", help="where to make one new Parquet folder per result"
    )
    export_parser.add_argument("--sql", help="a query whose result is exported too")
    export_parser.add_argument("--control", help="the column of that result to total")
    add_command("compact", _compact)
    add_command("unused", _unused)
    return parser
