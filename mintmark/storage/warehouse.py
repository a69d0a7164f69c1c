"""A single-writer, file-based warehouse of tables and views organised into layers."""

import logging
import threading
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from mintmark.execution import run_concurrently
from mintmark.session import configure
from mintmark.sources.files import input_path
from mintmark.sources.schemas import COLUMNS, LANDED_TABLES, to_ddl
from mintmark.storage.folders import qualify_path, list_subfolders
from mintmark.storage.journal import ConflictError, Journal
from mintmark.storage.table import Table
from mintmark.storage.writes import PARTITION_GRAINS, Filing

log = logging.getLogger(__name__)

LAYERS = (
    "settings",
    "landed",
    "bronze",
    "silver",
    "gold",
    "live",
    "models",
    "quarantine",
    "audit",
)

# The source tables that all other relations are derived from, mapped to their layers.
BASE_TABLES = dict.fromkeys(LANDED_TABLES, "landed") | {
    "portfolio_holdings": "gold",
    "tracked_lists": "settings",
}

# A lease expires after this long without a heartbeat, and another run can then acquire the lock.
LEASE_SECONDS = 300.0

# Name of the view that records which warehouse owns a catalog database.
_OWNER_PROPERTY = "published_from"


class WarehouseBusyError(RuntimeError):
    """Another run is active in the warehouse."""


class Warehouse:
    """A collection of tables stored at ``<location>/<layer>/<name>``.

    ``grain`` is the partition granularity of merged tables, and therefore the smallest unit a merge scans. Choose
    ``day`` once a day of data fills several files; it can be changed at any time.
    """

    def __init__(self, spark: SparkSession, location: str, grain: str = "month"):
        if grain not in PARTITION_GRAINS:
            raise ValueError(f"The grain must be one of {', '.join(PARTITION_GRAINS)}")
        self.spark = configure(spark)
        self.location = location.rstrip("/")
        self.grain = grain
        self._lease_lost = threading.Event()

    def table(self, layer: str, name: str) -> Table:
        """Open a table at its current version. It need not exist yet."""
        self._require_lease()
        return Table(
            self.spark,
            f"{self.location}/{layer}/{name}",
            partial(self.point_name, layer, name),
        )

    def claim_database(self, layer: str) -> None:
        """Take ownership of the catalog database ``layer``, so its views are refreshed on every commit."""
        location_hex = qualify_path(self.spark, self.location).encode().hex()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{_OWNER_PROPERTY} AS SELECT string(X'{location_hex}') AS location"
        )

    def point_name(self, layer: str, name: str, table: Table) -> None:
        """Register this table version as the view ``layer.name``, if this warehouse owns the database."""
        if self._owns_database(layer):
            columns = COLUMNS[name] if BASE_TABLES.get(name) == layer else None
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {layer}.`{name}` AS {table.as_sql(columns)}"
            )

    def point_build_day(self) -> None:
        """Expose the last build's as-of date as ``settings.last_build``, if this warehouse owns the database."""
        if self._owns_database("settings"):
            query = f"SELECT DATE '{self.last_built_as_of()}' AS as_of"
            self.spark.sql(f"CREATE OR REPLACE VIEW settings.last_build AS {query}")

    def _owns_database(self, layer: str) -> bool:
        catalog = self.spark.catalog
        owner_view = f"{layer}.{_OWNER_PROPERTY}"
        has_owner = catalog.databaseExists(layer) and catalog.tableExists(owner_view)
        return has_owner and self.spark.table(
            owner_view
        ).first().location == qualify_path(self.spark, self.location)

    def create_base_tables(
        self, copy_of: str | None = None, names: Collection[str] = BASE_TABLES.keys()
    ) -> None:
        """Create missing base tables, either empty or as shallow clones of those in the input folder ``copy_of``."""

        def create_table(name: str) -> None:
            self.table(BASE_TABLES[name], name).create(
                to_ddl(COLUMNS[name]), copy_of and input_path(copy_of, name)
            )

        run_concurrently(self.spark, [partial(create_table, name) for name in names])

    def read_base(self, name: str) -> DataFrame:
        """Read the declared columns of one of the ``BASE_TABLES``."""
        return self.table(BASE_TABLES[name], name).read().selectExpr(*COLUMNS[name])

    def filing(self, date_column: Column) -> Filing:
        """Return the partition spec for ``date_column`` at this warehouse's grain."""
        return Filing(date_column, self.grain)

    def publish_view(self, layer: str, name: str, df: DataFrame) -> None:
        """Register ``df`` as the temp view ``<layer>_<name>`` and record it for later sessions. No data is copied."""
        df.createOrReplaceTempView(f"{layer}_{name}")
        self.journal(f"{layer}/{name}/view").append({"schema": to_ddl(dict(df.dtypes))})

    def record_build(self, as_of: date) -> None:
        """Record the build's as-of date, so later sessions can recreate the views as the build defined them."""
        self._require_lease()
        self.journal("builds").append({"as_of": as_of.isoformat()})
        self.point_build_day()

    def last_built_as_of(self) -> date | None:
        """Return the as-of date of the last completed build, or None if there is none."""
        build = self.journal("builds").latest
        return date.fromisoformat(build["as_of"]) if build else None

    def contents(self, layer: str) -> dict[str, str]:
        """Map each existing relation in a layer to its type, TABLE or VIEW."""
        relations = {}
        for name in list_subfolders(self.spark, f"{self.location}/{layer}"):
            if self.table(layer, name).exists:
                relations[name] = "TABLE"
            elif self.journal(f"{layer}/{name}/view").latest:
                relations[name] = "VIEW"
        return relations

    def unused_folders(self) -> list[str]:
        """List data folders left by earlier table versions and interrupted writes. The library never deletes them."""
        return [
            folder
            for layer in LAYERS
            for name in list_subfolders(self.spark, f"{self.location}/{layer}")
            for folder in self.table(layer, name).unused_folders()
        ]

    def journal(self, name: str) -> Journal:
        """Open a journal inside the warehouse."""
        return Journal(self.spark, f"{self.location}/{name}")

    def active_run(self) -> str | None:
        """Return the ID of the Spark application that holds the lock, or None if the warehouse is unlocked."""
        return _get_lock_holder(self.journal("lock"))

    @contextmanager
    def exclusive(self, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
        """Hold the warehouse's lock for a ``with`` block, or raise ``WarehouseBusyError``. Readers need no lock.

        If the lease cannot be renewed in time, the same error is raised the next time the run opens a table.
        """
        lock = self.journal("lock")
        if holder := _get_lock_holder(lock):
            raise WarehouseBusyError(f"{holder} is running in {self.location}")
        try:
            lock.append(
                {
                    "holder": self.spark.sparkContext.applicationId,
                    "lease_seconds": lease_seconds,
                }
            )
        except ConflictError as error:
            raise WarehouseBusyError(
                f"Another run has just started in {self.location}"
            ) from error

        released = threading.Event()

        def renew_lease() -> None:
            renewed_at = time.monotonic()
            while (
                not released.wait(lease_seconds / 5) and not self._lease_lost.is_set()
            ):
                try:
                    if self.journal("lock").number != lock.number:
                        self._lease_lost.set()
                    lock.touch()
                    renewed_at = time.monotonic()
                except Exception:
                    log.exception("Could not renew the lock of %s", self.location)
                    if time.monotonic() - renewed_at > lease_seconds * 3 / 4:
                        self._lease_lost.set()

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
            self._require_lease()
        finally:
            released.set()
            heartbeat.join()
            self._lease_lost.clear()
            with suppress(ConflictError):
                lock.append({"holder": None})

    def _require_lease(self) -> None:
        if self._lease_lost.is_set():
            raise WarehouseBusyError(f"This run has lost its lock on {self.location}")


def _get_lock_holder(lock: Journal) -> str | None:
    holder = lock.latest.get("holder")
    return (
        holder
        if holder and lock.idle_seconds() < lock.latest["lease_seconds"]
        else None
    )
