"""The transform job: publish the views and write the tables of a warehouse in dependency order."""

import logging
from collections.abc import Collection
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mintmark.execution import create_literal_dataframe
from mintmark.plans.catalog import count_rows
from mintmark.plans.incremental import INCREMENTAL_UPDATERS
from mintmark.plans.relations import (
    MODELS,
    PRICE_FACT,
    SNAPSHOT_FACT,
    Relations,
    upstream,
)
from mintmark.quality.suite import DATA_TESTS, Outcome, evaluate_tests, record_results
from mintmark.session import new_scratch_path
from mintmark.settings import DEFAULT_AS_OF
from mintmark.storage.warehouse import BASE_TABLES, Warehouse

log = logging.getLogger(__name__)

_GATE_RESULTS_SCHEMA = (
    "relation string, status string, failed_tests int, row_count bigint"
)

# Right after a full refresh, each of these fact tables has exactly one row per row of its staging view.
_FACT_BY_VIEW = {
    "stg_coin_prices_daily": PRICE_FACT,
    "stg_coin_snapshots": SNAPSHOT_FACT,
}


def build(
    warehouse: Warehouse,
    as_of: date,
    select: Collection[str] = MODELS.keys(),
    full_refresh: bool = False,
    loads_until: datetime | None = None,
) -> Relations:
    """Build the selected relations from the warehouse's landed tables, which are never modified.

    The two coin fact tables are updated incrementally unless ``full_refresh`` is set; other tables are overwritten. An
    unselected input is read from storage, or computed on the fly if it was never stored. Loads that completed after
    ``loads_until`` are ignored, which reproduces a build as it ran at that time.
    """
    if unknown := set(select) - MODELS.keys():
        raise ValueError(f"Unknown relations: {', '.join(sorted(unknown))}")
    relations = Relations.of_warehouse(warehouse, as_of)
    if loads_until:
        relations["load_ledger"] = relations["load_ledger"].where(
            col("inserted_at") <= lit(loads_until)
        )
    _publish_all(warehouse, relations, select, full_refresh)
    warehouse.record_build(as_of)
    return relations


def build_and_test(
    warehouse: Warehouse, as_of: date, full_refresh: bool = False
) -> Outcome:
    """Build every relation and run the data tests. Test failures are recorded but do not fail the build."""
    relations = build(warehouse, as_of, full_refresh=full_refresh)
    return record_results(warehouse, evaluate_tests(relations, DATA_TESTS))


def build_with_quality_gates(
    warehouse: Warehouse, as_of: date, full_refresh: bool = False
) -> DataFrame:
    """Build with quality gates: test each relation once it is built, and skip everything downstream of a failure.

    A skipped table keeps its previous version. Stores and returns each relation's ``status`` (passed, failed or
    skipped) with its ``failed_tests`` and ``row_count``.
    """
    relations = Relations.of_warehouse(warehouse, as_of)
    failed_tests: dict[str, int] = {}
    results = []
    for level in _group_by_dependency_level():
        runnable = [
            name
            for name in level
            if all(failed_tests.get(source) == 0 for source in MODELS[name].inputs)
        ]
        _publish_all(warehouse, relations, runnable, full_refresh)
        tests = [
            test
            for test in DATA_TESTS
            if test.relation in runnable and test.parent in (None, *failed_tests)
        ]
        results += evaluate_tests(relations, tests)
        for name in runnable:
            failed_tests[name] = sum(
                row.relation == name and row.failures > 0 for row in results
            )
    row_counts = count_rows(relations, list(failed_tests))
    warehouse.record_build(as_of)
    record_results(warehouse, results)

    status = dict.fromkeys(MODELS, "skipped") | {
        name: "failed" if n else "passed" for name, n in failed_tests.items()
    }
    report = [
        (name, status[name], failed_tests.get(name), row_counts.get(name))
        for name in MODELS
    ]
    audit_table = warehouse.table("audit", "build_gates")
    audit_table.replace(
        create_literal_dataframe(warehouse.spark, report, _GATE_RESULTS_SCHEMA).hint(
            "rebalance"
        )
    )
    return audit_table.read()


def create_scratch_warehouse(
    spark: SparkSession, input_folder: str | None = None
) -> Warehouse:
    """Create a warehouse in the shared scratch folder, either empty or with copies of the tables in ``input_folder``."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if input_folder:
        warehouse.create_base_tables(input_folder)
    return warehouse


def resolve_output_warehouse(
    spark: SparkSession, folder: str, target: str | None = None
) -> Warehouse:
    """Return the output warehouse for a job on ``folder``: ``target``, else ``folder`` if it is a built warehouse.

    Input folders are read-only, so in that case a scratch warehouse is created and its location is logged.
    """
    warehouse = Warehouse(spark, target or folder)
    if not target and not warehouse.last_built_as_of():
        warehouse = create_scratch_warehouse(spark)
        log.info("Tables made from %s are stored in %s", folder, warehouse.location)
    return warehouse


def build_from_folder(
    spark: SparkSession, folder: str, *select: str, as_of: date = DEFAULT_AS_OF
) -> Relations:
    """Build the selected relations into a scratch warehouse, using only the tables they need from an input folder."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.create_base_tables(
        folder, BASE_TABLES.keys() & set(select).union(*map(upstream, select))
    )
    return build(warehouse, as_of, select, full_refresh=True)


def _group_by_dependency_level() -> list[tuple[str, ...]]:
    """Group models into topological levels, each after its inputs and the parents in its referential integrity tests."""
    sorter = TopologicalSorter({name: model.inputs for name, model in MODELS.items()})
    for test in DATA_TESTS:
        if test.parent:
            sorter.add(test.relation, test.parent)
    sorter.prepare()
    levels = []
    while level := sorter.get_ready():
        levels.append(level)
        sorter.done(*level)
    return levels


def _publish_all(
    warehouse: Warehouse,
    relations: Relations,
    select: Collection[str],
    full_refresh: bool,
) -> None:
    """Publish each selected relation as soon as its selected inputs are ready, so independent writes run concurrently.

    A view re-cleans its landed rows on every read, so when its fact table is fully refreshed, other tables read that.
    """
    overrides = {
        view: fact
        for view, fact in _FACT_BY_VIEW.items()
        if full_refresh and fact in select
    }
    sources = Relations(
        warehouse.spark,
        lambda name: relations[overrides.get(name, name)],
        relations.as_of,
    )

    def get_dependencies(name: str) -> frozenset[str]:
        source_names = {overrides.get(source, source) for source in MODELS[name].reads}
        return upstream(name).union(source_names).intersection(select) - {name}

    def publish_after(name: str, dependencies: list[Future]) -> None:
        for dependency in dependencies:
            dependency.result()
        _publish(warehouse, relations, sources, name, full_refresh)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(MODELS)) as pool:
        for name in TopologicalSorter(
            {name: get_dependencies(name) for name in select}
        ).static_order():
            dependencies = [futures[source] for source in get_dependencies(name)]
            futures[name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(publish_after),
                name,
                dependencies,
            )
    for future in futures.values():
        future.result()


def _publish(
    warehouse: Warehouse,
    relations: Relations,
    sources: Relations,
    name: str,
    full_refresh: bool,
) -> None:
    model = MODELS[name]
    if model.kind == "VIEW":
        warehouse.publish_view(model.layer, name, relations[name])
        return
    table = warehouse.table(model.layer, name)
    if name in INCREMENTAL_UPDATERS:
        INCREMENTAL_UPDATERS[name](table, relations, full_refresh)
    elif model.compute:
        table.replace(sources.compute_for_writing(name))
    elif table.borrows_files:
        table.replace(table.read())
    relations[name] = table.read(dated_by=model.dated_by)
    log.info("%s.%s is at version %d", model.layer, name, table.version)
