"""The landing job: write the rows of fetched responses to the landed tables, then commit their loads."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, when

from mintmark.execution import cached, run_concurrently
from mintmark.functions.dates import day_of_millis
from mintmark.models import bronze
from mintmark.operators.basics import union_all
from mintmark.sources import holdings_file
from mintmark.sources import responses as parsing
from mintmark.sources.schemas import COLUMNS
from mintmark.sources.tracking import filter_tracked
from mintmark.storage.table import Table
from mintmark.storage.warehouse import Warehouse
from mintmark.storage.writes import Disposition, merge, write

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """Landing configuration for one type of response.

    ``tracked_as`` is the type of tracked list to filter by, and the column to match against its entries.
    ``filed_by`` names an epoch-millisecond column to partition by.
    """

    schema_name: str
    body: parsing.BodySchema
    rows: Callable[[DataFrame], DataFrame]
    table: str
    disposition: Disposition
    tracked_as: tuple[str, str]
    key: tuple[str, ...] = ()
    filed_by: str | None = None


# Snapshots are appended. Prices and rates are fetched in overlapping windows and get restated, so they are upserted.
FEEDS = {
    "market_responses": Feed(
        "markets",
        parsing.MARKET_BODY,
        parsing.snapshot_rows,
        "coins_markets_raw",
        Disposition.APPEND,
        ("coins", "id"),
    ),
    "chart_responses": Feed(
        "history",
        parsing.CHART_BODY,
        parsing.price_rows,
        "coin_market_chart_raw",
        Disposition.MERGE,
        ("coins", "coin_id"),
        parsing.PRICE_KEY,
        filed_by="price_ts_ms",
    ),
    "fx_responses": Feed(
        "rates",
        parsing.FX_BODY,
        parsing.rate_rows,
        "fx_rates_raw",
        Disposition.MERGE,
        ("currencies", "quote"),
        parsing.RATE_KEY,
    ),
}


@dataclass
class FeedReport:
    """Landing metrics for one feed. ``set_aside`` counts the rejected responses by reason."""

    usable: int = 0
    set_aside: dict[str, int] = field(default_factory=dict)
    unreadable_numbers: int | None = None


@dataclass(frozen=True)
class UncommittedLanding:
    """A fully written landing awaiting commit. ``loads`` has each ``load_id``, ``schema_name`` and latest ``run_ts``."""

    loads: DataFrame
    reports: dict[str, FeedReport]


def land(
    warehouse: Warehouse,
    responses: Mapping[str, DataFrame],
    dispositions: Mapping[str, Disposition] | None = None,
    only_tracked: bool = False,
) -> dict[str, FeedReport]:
    """Land ``responses``, keyed by feed name, and commit their loads once every row is written.

    ``dispositions`` overrides how a feed is written; a skipped feed is not read. If any write fails, no load is
    committed, and a rerun finishes the job. Responses from completed loads are never landed again. With
    ``only_tracked``, rows for coins and currencies not on the tracked lists are dropped, but their loads still commit.
    """
    dispositions = dispositions or {}
    pending = {
        name: df
        for name, df in responses.items()
        if dispositions.get(name) != Disposition.SKIP
    }
    if not pending:
        return {}
    with written(warehouse, pending, dispositions, only_tracked) as landing:
        if any(report.usable for report in landing.reports.values()):
            commit_loads(warehouse.table("landed", "load_ledger"), landing.loads)
    log.info("Landed %s", landing.reports)
    return landing.reports


@contextmanager
def written(
    warehouse: Warehouse,
    responses: Mapping[str, DataFrame],
    dispositions: Mapping[str, Disposition] | None = None,
    only_tracked: bool = False,
) -> Iterator[UncommittedLanding]:
    """Run the write phase of a landing for all feeds. The caller is responsible for committing the loads."""
    write_modes = {
        name: Disposition((dispositions or {}).get(name, FEEDS[name].disposition))
        for name in responses
    }
    for name, disposition in write_modes.items():
        if disposition == Disposition.MERGE and not FEEDS[name].key:
            raise ValueError(f"{name} has no key to merge on")
    completed = bronze.completed_loads(warehouse.read_base("load_ledger"))
    validated = {
        name: parsing.validate_responses(df, FEEDS[name].body, completed)
        for name, df in responses.items()
    }
    with cached(*validated.values()):
        tasks = [
            partial(
                _land_feed,
                warehouse,
                name,
                validated[name],
                write_modes[name],
                only_tracked,
            )
            for name in validated
        ]
        yield UncommittedLanding(
            get_usable_loads(validated),
            dict(zip(validated, run_concurrently(warehouse.spark, tasks))),
        )


def get_usable_loads(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Return the loads that have at least one valid response, even an empty one, in the given feeds."""
    loads = union_all(
        df.where("reason IS NULL").selectExpr(
            "load_id", f"'{FEEDS[name].schema_name}' AS schema_name", "run_ts"
        )
        for name, df in validated.items()
    )
    return loads.groupBy("load_id").agg(
        expr("min(schema_name) AS schema_name"), expr("max(run_ts) AS run_ts")
    )


def commit_loads(ledger: Table, loads: DataFrame) -> None:
    """Atomically upsert loads into the ledger as completed, which makes their rows visible downstream."""
    entries = loads.selectExpr(
        "load_id",
        "schema_name",
        f"bigint({bronze.LOAD_STATUS_COMPLETED}) AS status",
        "current_timestamp() AS inserted_at",
    )
    merge(ledger, entries, ["load_id"])


def set_aside(table: Table, validated: DataFrame) -> None:
    """Append rejected responses to a quarantine table, once each, keeping the first rejection reason.

    Responses from completed loads are stored without their body; otherwise a rerun would copy all the landed data.
    """
    body = when(col("reason") != parsing.ALREADY_COMPLETED, col("body"))
    rejected = (
        validated.where("reason IS NOT NULL").drop("payload").withColumn("body", body)
    )
    if table.exists:
        rejected = rejected.join(table.read(), ["response_id", "load_id"], "left_anti")
    table.append(rejected.hint("rebalance"))


def load_holdings(warehouse: Warehouse, lines: DataFrame) -> None:
    """Replace the stored holdings with the accepted lines of a portfolio file, and quarantine the rejected ones."""
    validated = holdings_file.validate_lines(lines)
    with cached(validated):
        rejected = validated.where("reason IS NOT NULL").select(
            "line_no", "line_text", "reason"
        )
        warehouse.table("quarantine", "holdings_csv_lines").replace(rejected)
        accepted = validated.where("reason IS NULL").select(*holdings_file.FIELDS)
        warehouse.table("gold", "portfolio_holdings").replace(accepted)


def write_feed_rows(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, disposition: Disposition
) -> int | None:
    """Write a feed's rows to its landed table. Returns the count of unparseable numbers, if the feed reports it."""
    table = warehouse.table("landed", feed.table)
    columns = list(COLUMNS[feed.table])
    if disposition == Disposition.APPEND:
        rows = _exclude_already_appended(
            rows, table.read(), warehouse.read_base("load_ledger")
        )
        columns.append("_response_id")
    observation = (
        Observation()
        if "_unreadable_numbers" in rows.columns and disposition != Disposition.SKIP
        else None
    )
    if observation:
        rows = rows.observe(
            observation, expr("coalesce(sum(_unreadable_numbers), 0) AS unreadable")
        )
    partitioning = (
        warehouse.filing(day_of_millis(feed.filed_by)) if feed.filed_by else None
    )
    write(table, rows.selectExpr(*columns), disposition, feed.key, partitioning)
    return observation.get["unreadable"] if observation else None


def _land_feed(
    warehouse: Warehouse,
    name: str,
    validated: DataFrame,
    disposition: Disposition,
    only_tracked: bool,
) -> FeedReport:
    feed = FEEDS[name]
    counts_by_reason = dict(validated.groupBy("reason").count().collect())
    report = FeedReport(
        usable=counts_by_reason.pop(None, 0), set_aside=counts_by_reason
    )

    def write_accepted() -> None:
        if report.usable:
            rows = feed.rows(validated)
            if only_tracked:
                rows = filter_tracked(
                    rows, warehouse.read_base("tracked_lists"), *feed.tracked_as
                )
            report.unreadable_numbers = write_feed_rows(
                warehouse, feed, rows, disposition
            )

    def quarantine_rejected() -> None:
        if report.set_aside:
            set_aside(warehouse.table("quarantine", name), validated)

    run_concurrently(warehouse.spark, [write_accepted, quarantine_rejected])
    return report


def _exclude_already_appended(
    rows: DataFrame, existing: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Exclude rows from responses that an interrupted attempt already appended.

    Appended rows keep their ``_response_id`` for this purpose. Matching on load id alone is not enough: a failed load
    may have left different rows behind, and more responses for a load may have arrived since.
    """
    if "_response_id" not in existing.columns:
        return rows
    join_keys = ["_load_id", "_response_id"]
    uncommitted = bronze.untrusted(existing, bronze.completed_loads(ledger))
    return rows.join(uncommitted.select(*join_keys).distinct(), join_keys, "left_anti")
