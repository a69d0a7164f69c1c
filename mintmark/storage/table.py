"""A versioned Parquet table with atomic commits and snapshot isolation."""

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from mintmark.execution import cached, create_literal_dataframe
from mintmark.operators.basics import union_all
from mintmark.operators.joins import filter_by_keys
from mintmark.operators.places import (
    ROW_POSITION,
    list_marked_files,
    build_position_bitmaps,
    exclude_marked_rows,
)
from mintmark.sources.schemas import to_ddl
from mintmark.storage.expansion import Expansion
from mintmark.storage.folders import qualify_path, list_subfolders
from mintmark.storage.journal import Journal

# Writes are partitioned by this column when it is present. The column itself is not stored in the data files.
PARTITION = "filed_under"

# Wide decimals are mostly leading zeros, which even the fastest Zstandard level compresses far better than Snappy.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class _Part:
    """A folder of Parquet files, either under the table path or, if ``is_borrowed``, in a shallow clone's source.

    ``dropped`` lists logically deleted files by relative path. A merge has rewritten their remaining rows elsewhere.
    """

    folder: str
    partition: str = ""
    is_borrowed: bool = False
    dropped: Sequence[str] = ()

    def overlaps(self, partitions: Collection[str] | None) -> bool:
        return partitions is None or any(
            name.startswith(self.partition) or self.partition.startswith(name)
            for name in partitions
        )


class Table:
    """A table where each write goes to a new folder and is committed by one journal record listing the active folders.

    Spark's built-in overwrite deletes before it writes. Here, an interrupted write only leaves an orphan folder, a job
    can read the table it is rewriting, and a DataFrame keeps reading the snapshot it was created from. A ``Table`` sees
    the version that was current when it was opened, and its write fails if another writer has committed since.

    Partitions are matched by prefix, so ``2024-02`` and ``2024-02-27`` overlap, and unpartitioned data overlaps every
    partition. A table can therefore migrate to a finer partition grain incrementally as its parts are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._on_commit = on_commit
        self._versions = Journal(spark, f"{path}/versions")

    @property
    def version(self) -> int:
        """The number of writes committed so far."""
        return self._versions.number

    @property
    def exists(self) -> bool:
        """Whether anything has been committed yet."""
        return self.version > 0

    @property
    def borrows_files(self) -> bool:
        """Whether the table is a shallow clone that still references its source's files."""
        return any(part.is_borrowed for part in self._parts)

    @property
    def notes(self) -> dict:
        """The commit metadata recorded by the writer of this version."""
        return self._versions.latest.get("notes", {})

    @property
    def partitions(self) -> list[str]:
        """The distinct partition values, sorted."""
        return sorted({part.partition for part in self._parts})

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's data folders, optionally limited to the parts that overlap ``partitions``."""
        return [
            self._location(part) for part in self._parts if part.overlaps(partitions)
        ]

    def read(
        self, partitions: Collection[str] | None = None, dated_by: str | None = None
    ) -> DataFrame:
        """Read the whole table, or all rows of the parts that overlap ``partitions``.

        If the table is partitioned by the month of the ``dated_by`` column, a single-day filter prunes other months.
        """
        if not self.exists:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        parts = [part for part in self._parts if part.overlaps(partitions)]
        schema = self._versions.latest["schema"]
        if not (
            dated_by
            and parts
            and all(re.fullmatch(r"\d{4}-\d\d", part.partition) for part in parts)
        ):
            return self._scan(parts, schema)
        reader = self.spark.read.schema(f"{schema}, {PARTITION} date")
        df = reader.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        ).parquet(*self._paths(parts))
        # This predicate is always true, but lets Spark infer a partition filter from a query's date filter.
        return df.where(f"{PARTITION} = trunc({dated_by}, 'MM')").drop(PARTITION)

    def as_sql(self, columns: Collection[str] | None = None) -> str:
        """Build a Spark SQL query that reads this table version, or only ``columns``, directly from its files."""
        dtypes = {
            name: dtype
            for name, dtype in self.read().dtypes
            if columns is None or name in columns
        }
        select = "SELECT " + ", ".join(
            f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in dtypes.items()
        )
        owned_paths = [
            path.removeprefix(f"{self.path}/")
            for path in self._paths(p for p in self._parts if not p.is_borrowed)
        ]
        scans = (
            [f"{select} FROM parquet.`{self.path}/{{{','.join(owned_paths)}}}`"]
            if owned_paths
            else []
        )
        for part in (part for part in self._parts if part.is_borrowed):
            files = self._files(part) if part.dropped else {}
            filters = [
                f'NOT endswith(_metadata.file_path, "{_strip_scheme_and_host(files[name])}")'
                for name in part.dropped
            ]
            scans.append(
                f"{select} FROM parquet.`{part.folder}` WHERE {' AND '.join(filters) or 'true'}"
            )
        null_columns = ", ".join(f"NULL AS `{name}`" for name in dtypes)
        return (
            " UNION ALL ".join(scans)
            or f"{select} FROM (SELECT {null_columns}) WHERE false"
        )

    def create(self, schema: str, copy_of: str | None = None) -> None:
        """Create the table if it does not exist, either empty or as a shallow clone of the Parquet data at ``copy_of``.

        A clone references the source files until their rows are rewritten, and never modifies them.
        """
        if not self.exists:
            self._commit(
                schema,
                (
                    [_Part(qualify_path(self.spark, copy_of), is_borrowed=True)]
                    if copy_of
                    else []
                ),
            )

    def replace(self, df: DataFrame | Expansion, notes: dict | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self.rewrite(None, df, notes)

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append ``df`` without modifying existing files."""
        self.rewrite((), df, notes)

    def rewrite(
        self,
        partitions: Collection[str] | None,
        df: DataFrame | Expansion,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the parts that overlap ``partitions`` with ``df``, leaving the other parts unchanged."""
        self._commit(
            _get_stored_schema(df),
            self._parts_outside(partitions) + self._write(df),
            notes,
        )

    def upsert(
        self, df: DataFrame, key: Sequence[str], label: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``df`` by ``key``, rewriting only the files that contain a matching row.

        The new rows are written first and read back, so they are computed only once, their folders identify the
        partitions to scan, and the planner knows their size. ``label`` adds the partition column before each write.
        The new and rewritten files are committed atomically.
        """
        schema = _get_stored_schema(df)
        new_parts = self._write(label(df))
        if self.exists and not new_parts:
            return
        keys_df = self._scan(new_parts, schema).select(*key)
        affected_partitions = [part.partition for part in new_parts]
        retained_parts = self._parts_outside(affected_partitions)
        if candidate_parts := [
            part for part in self._parts if part.overlaps(affected_partitions)
        ]:
            existing_df = self._scan(candidate_parts, schema, *ROW_POSITION)
            deletes_df = build_position_bitmaps(
                filter_by_keys(existing_df, keys_df, "left_semi")
            )
            with cached(deletes_df):
                unchanged_parts, stale_parts = self._split(
                    candidate_parts, list_marked_files(existing_df, deletes_df)
                )
                retained_parts += unchanged_parts
                if stale_parts:
                    retained_parts += self._write(
                        label(
                            exclude_marked_rows(
                                self._scan(stale_parts, schema, *ROW_POSITION),
                                deletes_df,
                            )
                        )
                    )
        self._commit(schema, retained_parts + new_parts)

    def unused_folders(self) -> list[str]:
        """List folders and files not referenced by the current version. Delete them only once no job can use them."""
        referenced = set(self.folders())
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        parts_with_deletes = [
            part for part in self._parts if part.dropped and not part.is_borrowed
        ]
        unused = [
            self._location(part) + name
            for part in parts_with_deletes
            for name in self._files(part)
            if name in part.dropped
        ]
        for write_dir in (
            f"{self.path}/data/{name}"
            for name in list_subfolders(self.spark, f"{self.path}/data")
        ):
            candidates = (
                [
                    f"{write_dir}/{name}"
                    for name in list_subfolders(self.spark, write_dir)
                ]
                if write_dir in referenced_parents
                else [write_dir]
            )
            unused += [folder for folder in candidates if folder not in referenced]
        return unused

    @property
    def _parts(self) -> list[_Part]:
        return [_Part(**part) for part in self._versions.latest.get("parts", [])]

    def _parts_outside(self, partitions: Collection[str] | None) -> list[_Part]:
        return [part for part in self._parts if not part.overlaps(partitions)]

    def _split(
        self, parts: Sequence[_Part], urls: Iterable[str]
    ) -> tuple[list[_Part], list[_Part]]:
        """Split ``parts`` into unchanged parts that exclude the given files and stale parts that contain only them."""
        stale_paths = {unquote(_strip_scheme_and_host(url)) for url in urls}
        unchanged_parts = []
        stale_parts = []
        for part in parts:
            root = _strip_scheme_and_host(
                qualify_path(self.spark, self._location(part))
            )
            if not (
                stale_files := {
                    file.removeprefix(root)
                    for file in stale_paths
                    if f"{file}/".startswith(f"{root}/")
                }
            ):
                unchanged_parts.append(part)
                continue
            other_files = self._files(part).keys() - stale_files
            stale_parts.append(replace(part, dropped=sorted(other_files)))
            if other_files.difference(part.dropped):
                unchanged_parts.append(
                    replace(part, dropped=sorted(stale_files.union(part.dropped)))
                )
        return unchanged_parts, stale_parts

    def _location(self, part: _Part) -> str:
        return part.folder if part.is_borrowed else f"{self.path}/{part.folder}"

    def _files(self, part: _Part) -> dict[str, str]:
        """Map the relative path of each file in a part's folder to its URL, including dropped files."""
        root = _strip_scheme_and_host(qualify_path(self.spark, self._location(part)))
        urls = (
            self.spark.read.schema("unread int")
            .parquet(self._location(part))
            .inputFiles()
        )
        return {
            unquote(_strip_scheme_and_host(url)).removeprefix(root): url for url in urls
        }

    def _paths(self, parts: Iterable[_Part]) -> list[str]:
        def list_active_subpaths(part: _Part) -> list[str]:
            return (
                sorted(self._files(part).keys() - part.dropped)
                if part.dropped
                else [""]
            )

        return [
            self._location(part) + subpath
            for part in parts
            for subpath in list_active_subpaths(part)
        ]

    def _scan(
        self, parts: Sequence[_Part], schema: str, *extra_exprs: str
    ) -> DataFrame:
        """Read ``parts``, scanning each external folder separately since it may have its own partition columns."""
        scans = []
        if owned_paths := self._paths(part for part in parts if not part.is_borrowed):
            scans.append(self.spark.read.schema(schema).parquet(*owned_paths))
        for part in (part for part in parts if part.is_borrowed):
            options = {"basePath": part.folder} if part.dropped else {}
            scans.append(
                self.spark.read.schema(schema)
                .options(**options)
                .parquet(*self._paths([part]))
            )
        columns = [f"`{name}`" for name in StructType.fromDDL(schema).names]
        if not scans:
            return create_literal_dataframe(self.spark, [], schema)
        return union_all(scan.selectExpr(*columns, *extra_exprs) for scan in scans)

    def _write(self, df: DataFrame | Expansion) -> list[_Part]:
        folder = f"data/{self.version + 1}-{uuid.uuid4().hex[:12]}"
        location = f"{self.path}/{folder}"
        writer = df.write.options(**COMPRESSION, **_get_statistics_options(df))
        if PARTITION not in df.columns:
            writer.parquet(location)
            return [_Part(folder)]
        # Non-local file systems need the Hadoop configuration and credentials, which only Spark's writer has.
        if isinstance(df, Expansion) and (
            url := qualify_path(self.spark, location)
        ).startswith("file:"):
            df.write_files(
                _strip_scheme_and_host(url), PARTITION, _get_wide_decimal_columns(df)
            )
        else:
            writer.partitionBy(PARTITION).parquet(location)
        return [
            _Part(f"{folder}/{name}", name.partition("=")[2])
            for name in list_subfolders(self.spark, location)
        ]

    def _commit(
        self, schema: str, parts: Sequence[_Part], notes: dict | None = None
    ) -> None:
        self._versions.append(
            {"schema": schema, "parts": list(map(asdict, parts)), "notes": notes or {}}
        )
        if self._on_commit:
            self._on_commit(self)


def _strip_scheme_and_host(location: str) -> str:
    """Remove the URI scheme and host, which Spark and Hadoop format differently."""
    return re.sub(r"^[\w+.-]+:(//[^/]*)?", "", location)


def _get_wide_decimal_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.dataType.precision > 18
    ]


def _get_statistics_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that disable Parquet statistics with a per-value cost and little data skipping benefit.

    Parquet computes min/max for wide decimals byte by byte, and no table is sorted by an amount column.
    """
    wide_columns = _get_wide_decimal_columns(df)
    options = [
        "parquet.size.statistics.enabled",
        *(f"parquet.column.statistics.enabled#{name}" for name in wide_columns),
    ]
    return dict.fromkeys(options, "false")


def _get_stored_schema(df: DataFrame) -> str:
    return to_ddl({name: dtype for name, dtype in df.dtypes if name != PARTITION})
