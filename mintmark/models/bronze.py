"""Bronze layer: landed rows from completed loads.

A load writes its rows first and its ledger entry last, so rows without a completed entry belong to a failed or
in-progress load.
"""

from pyspark.sql import DataFrame

LOAD_STATUS_COMPLETED = 0


def completed_loads(ledger: DataFrame) -> DataFrame:
    """Return the completed loads with their completion timestamps."""
    completed = ledger.where(f"status = {LOAD_STATUS_COMPLETED}")
    return completed.selectExpr(
        "load_id", "schema_name", "inserted_at AS load_completed_at"
    )


def trusted(landed: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the landed rows that belong to one of the completed ``loads``, unchanged."""
    return landed.join(loads, landed["_load_id"] == loads["load_id"], "left_semi")


def untrusted(landed: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the landed rows that do not belong to any of the completed ``loads``."""
    return landed.join(loads, landed["_load_id"] == loads["load_id"], "left_anti")


def with_trusted_flag(landed: DataFrame, loads: DataFrame) -> DataFrame:
    """Add an ``is_trusted`` column indicating whether each landed row belongs to one of the completed ``loads``."""
    joined = landed.join(
        loads.selectExpr("load_id AS _load_id", "true AS is_listed"), "_load_id", "left"
    )
    return joined.selectExpr(*landed.columns, "is_listed IS NOT NULL AS is_trusted")
