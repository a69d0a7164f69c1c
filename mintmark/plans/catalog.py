"""List the tables and views in a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mintmark.execution import run_concurrently, create_literal_dataframe
from mintmark.plans.relations import MODELS, Relations
from mintmark.storage.warehouse import Warehouse

MODELLED_LAYERS = ("bronze", "silver", "gold")


def count_rows(relations: Relations, names: Sequence[str]) -> dict[str, int]:
    """Return the exact row count of each named relation."""
    return dict(
        zip(
            names,
            run_concurrently(
                relations.spark, [relations[name].count for name in names]
            ),
        )
    )


def list_relations(warehouse: Warehouse) -> DataFrame:
    """Return the ``layer``, name, ``kind`` and exact ``row_count`` of every bronze, silver and gold relation."""
    relations, entries = _discover_relations(warehouse)
    row_counts = count_rows(relations, [name for _, name, _ in entries])
    rows = [(layer, name, kind, row_counts[name]) for layer, name, kind in entries]
    return create_literal_dataframe(
        warehouse.spark,
        rows,
        "layer string, relation string, kind string, row_count bigint",
    )


def _discover_relations(
    warehouse: Warehouse,
) -> tuple[Relations, list[tuple[str, str, str]]]:
    relations = Relations.of_warehouse(warehouse)
    entries = [
        (layer, name, kind)
        for layer in MODELLED_LAYERS
        for name, kind in warehouse.contents(layer).items()
    ]
    for layer, name, _ in entries:
        if name not in MODELS:
            relations[name] = warehouse.table(layer, name).read()
    return relations, entries
