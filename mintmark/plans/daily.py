"""The daily job: land fetched responses, update the warehouse and run the data tests."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from mintmark.execution import collect_all
from mintmark.plans.build import build, build_and_test
from mintmark.plans.landing import land, load_holdings
from mintmark.plans.relations import MODELS, Relations, upstream
from mintmark.quality.suite import Outcome, run_data_tests
from mintmark.storage.warehouse import BASE_TABLES, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per stage, including the first, and the delay between attempts."""

    attempts: int = 3
    pause_seconds: float = 10.0


def run_daily(
    warehouse: Warehouse,
    as_of: date,
    responses: Mapping[str, DataFrame],
    holdings_lines: DataFrame | None = None,
    full_refresh: bool = False,
    retry: RetryPolicy = RetryPolicy(),
    only_tracked: bool = False,
) -> Relations:
    """Land ``responses``, load a new portfolio file if there is one, build as of ``as_of`` and run the data tests.

    An empty location is initialized as a new warehouse. Only one run can be active per warehouse. A stage that exhausts
    its retries aborts the run, so nothing is built after a failed landing. The next run skips the stages that already
    completed, unless their input has changed. Data test failures are recorded but do not fail the run. With
    ``only_tracked``, only rows for the coins and currencies on the warehouse's tracked lists are landed.
    """
    load_stages = {
        "land": (responses, lambda: land(warehouse, responses, None, only_tracked))
    }
    if holdings_lines is not None:
        load_stages["load holdings"] = (
            {"lines": holdings_lines},
            lambda: load_holdings(warehouse, holdings_lines),
        )

    with warehouse.exclusive():
        warehouse.create_base_tables()
        run_journal = warehouse.journal("runs")
        completed_stages = run_journal.latest.get("awaiting_build", {})
        for stage, (inputs, run_stage) in load_stages.items():
            checksums = _compute_checksums(inputs)
            if completed_stages.get(stage) == [
                checksums,
                _get_stage_version(warehouse, stage),
            ]:
                log.warning(
                    "Skipping stage '%s', which an interrupted run finished on the same input",
                    stage,
                )
                continue
            _run_with_retries(stage, run_stage, retry)
            completed_stages[stage] = [checksums, _get_stage_version(warehouse, stage)]
            run_journal.append({"awaiting_build": completed_stages})
        _run_with_retries(
            "build", lambda: build_and_test(warehouse, as_of, full_refresh), retry
        )
        run_journal.append({"built": as_of.isoformat()})
    return Relations.of_warehouse(warehouse)


def replace_portfolio(warehouse: Warehouse, lines: DataFrame) -> Outcome:
    """Load an edited portfolio file into a built warehouse, value it over the whole history, and run the data tests.

    Nothing is landed, and only models downstream of the holdings are rebuilt. Safe to rerun after a failure.
    """
    downstream_models = [
        name for name in MODELS if "portfolio_holdings" in upstream(name)
    ]
    with warehouse.exclusive():
        as_of = Relations.of_warehouse(warehouse).as_of
        load_holdings(warehouse, lines)
        build(warehouse, as_of, downstream_models)
        return run_data_tests(warehouse)


def _compute_checksums(inputs: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return an order-independent checksum of each input's rows."""
    hash_sums = collect_all(
        [df.agg(F.sum(xxhash64("*").cast("decimal(20,0)"))) for df in inputs.values()]
    )
    return {name: str(row[0]) for name, row in zip(inputs, hash_sums)}


def _get_stage_version(warehouse: Warehouse, stage: str) -> int:
    """Return the version of the last table a stage writes, used to detect later writes by other jobs."""
    table_name = "load_ledger" if stage == "land" else "portfolio_holdings"
    return warehouse.table(BASE_TABLES[table_name], table_name).version


def _run_with_retries(
    stage: str, run_stage: Callable[[], object], retry: RetryPolicy
) -> None:
    for attempt in range(1, retry.attempts):
        try:
            run_stage()
            return
        except Exception:
            log.exception(
                "Attempt %d of %d at stage '%s' failed", attempt, retry.attempts, stage
            )
            time.sleep(retry.pause_seconds)
    run_stage()
