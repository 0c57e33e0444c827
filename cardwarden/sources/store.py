"""A Parquet table store with atomic multi-table commits.

Every write goes to a new folder, ``<table>/write=<id>/[<day column>=<day>/]``, and nothing is
overwritten or deleted. A versioned commit file in ``_commits`` lists the folders that make up each
table. Readers use the latest commit, so they see all of a load or none of it, and a failed load
leaves only unreferenced folders. Small control tables, such as the watermarks, are stored inline
in the commit file.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from copy import deepcopy
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.model import Table
from cardwarden.session import PARQUET_CODEC, create_work_folder
from cardwarden.sources.folders import Folder
from cardwarden.sources.frames import constant_frame, empty_frame

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Days = Collection[date | None]


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer commits first. Retry from the latest snapshot."""


def commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _stored_types(table: Table) -> dict[str, str]:
    return table.types | ({table.day_column: "date"} if table.day_column else {})


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class Store:
    """The tables under one root folder. Defaults to a new store in the working folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or create_work_folder(spark, "store"))
        self.root = self.folder.location

    def version(self) -> int:
        """Return the latest commit version, found by binary search, or 0 if there is none."""
        low, high = 0, 1
        while self.folder.exists(commit_file_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.exists(commit_file_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the snapshot at a version (default: latest). Later commits do not affect it."""
        version = self.version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {"folders": {}, "control": {}, "progress": {}})
        return self.recorded(commit_file_path(version), version)

    def recorded(self, path: str, version: int = 0) -> "Snapshot":
        """Load a snapshot from a commit file or a file written by ``Draft.record_state``."""
        return Snapshot(self, version, json.loads(self.folder.read_text(path)))

    def begin(self) -> "Draft":
        """Begin a transaction on top of the latest commit."""
        snapshot = self.snapshot()
        return Draft(self, snapshot.version, snapshot.record)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def unused_folders(self) -> list[str]:
        """List write folders unreferenced by the latest commit: superseded, failed or in progress.

        The store never deletes data. This list is intended for an external retention job.
        """
        return [
            f"{self.root}/{table_name}/{write_dir}"
            for table_name, folders in self.snapshot().folders.items()
            for write_dir in sorted(
                set(self.folder.names(table_name)) - {f.split("/")[0] for f in folders}
            )
        ]

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace one table in its own commit and return the stored rows."""
        draft = self.begin()
        draft.replace(table, df)
        return draft.commit().read(table)


class Snapshot:
    """A consistent view of a store, including the progress metadata recorded by its writer."""

    def __init__(self, store: Store, version: int, record: dict):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.record = record
        self.folders: dict[str, list[str]] = record["folders"]
        self.progress: dict = record["progress"]

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table, or only the given date partitions. A table never written is empty."""
        if table.name in self.record["control"]:
            return constant_frame(self.spark, table, self.control_rows(table))
        folders = self.folders.get(table.name, [])
        if days is not None:
            requested_days = set(days)
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in requested_days
            ]
        return self.scan(table, folders)

    def has(self, table: Table) -> bool:
        return table.name in self.folders or table.name in self.record["control"]

    def control_rows(self, table: Table) -> list[list[str | None]]:
        """Return a control table's rows as strings, without running a Spark job."""
        return self.record["control"].get(table.name, [])

    def days(self, table: Table) -> set[date | None]:
        """Return a table's partition dates."""
        return {
            _parse_partition_date(folder) for folder in self.folders.get(table.name, [])
        }

    def changed_days(self, table: Table, since: "Snapshot") -> set[date | None]:
        """Return the partition dates with folders added since an earlier snapshot."""
        added_folders = set(self.folders.get(table.name, [])) - set(
            since.folders.get(table.name, [])
        )
        return set(map(_parse_partition_date, added_folders))

    def location(self, name: str) -> str:
        """Return the current path of an artifact registered with ``Draft.new_folder``."""
        return f"{self.store.root}/{name}/{self.folders[name][0]}"

    def scan(self, table: Table, paths: list[str]) -> DataFrame:
        """Read the given folders or files of a table."""
        if not paths:
            return empty_frame(self.spark, table)
        base_path = f"{self.store.root}/{table.name}"
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _stored_types(table).items()
        )
        reader = self.spark.read.schema(f"{schema}, write string").option(
            "basePath", base_path
        )
        return reader.parquet(*[f"{base_path}/{path}" for path in paths]).selectExpr(
            *table.columns
        )


class Draft(Snapshot):
    """An open transaction whose changes are visible only to its writer until ``commit``.

    Each write returns the rows that it stored. Different tables may be written from different
    threads.
    """

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        new_folders = self._write(table, df)
        self.folders[table.name] = self.folders.get(table.name, []) + new_folders
        return self.scan(table, new_folders)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self.folders[table.name] = self._write(table, df)
        return self.read(table)

    def replace_days(self, table: Table, df: DataFrame, days: Days = ()) -> DataFrame:
        """Replace the date partitions present in ``df``, and clear any others in ``days``."""
        new_folders = self._write(table, df)
        self.forget_days(table, {*days, *map(_parse_partition_date, new_folders)})
        self.folders[table.name] += new_folders
        return self.scan(table, new_folders)

    def split_days(
        self, tables: Sequence[Table], df: DataFrame, days: Days
    ) -> list[DataFrame]:
        """Replace date partitions of several tables in one pass, routing rows by ``target``."""
        write_dir = f"write={uuid.uuid4().hex}"
        folder = self.store.folder
        staging_dir = f"{tables[0].name}/{write_dir}"
        new_folders = {}
        partition_columns = ["target", tables[0].day_column]
        df.write.parquet(
            f"{self.store.root}/{staging_dir}",
            partitionBy=partition_columns,
            compression=PARQUET_CODEC,
        )
        for table in tables:
            source_dir = f"{staging_dir}/target={table.name}"
            partitions = [name for name in folder.names(source_dir) if "=" in name]
            for name in partitions:
                folder.move(f"{source_dir}/{name}", f"{table.name}/{write_dir}/{name}")
            new_folders[table] = [f"{write_dir}/{name}" for name in partitions]
            days = {*days, *map(_parse_partition_date, partitions)}
        for table in tables:
            self.forget_days(table, days)
            self.folders[table.name] += new_folders[table]
        return [self.scan(table, new_folders[table]) for table in tables]

    def replace_control_rows(self, table: Table, rows: Iterable[Sequence]) -> None:
        serialized_rows = [
            [None if value is None else str(value) for value in row] for row in rows
        ]
        self.record["control"][table.name] = serialized_rows

    def forget(self, table: Table) -> None:
        """Logically drop a table. Its files are retained for readers of earlier commits."""
        self.folders.pop(table.name, None)

    def forget_days(self, table: Table, days: Days) -> None:
        days, folders = set(days), self.folders.get(table.name, [])
        self.folders[table.name] = [
            name for name in folders if _parse_partition_date(name) not in days
        ]

    def forget_files(self, table: Table, paths: Collection[str]) -> None:
        """Logically remove individual files from an unpartitioned table.

        Each affected folder entry is replaced by entries for its remaining files.
        """
        removed_paths = set(paths)
        entries = self.folders.get(table.name, [])
        affected_dirs = {path.split("/")[0] for path in removed_paths}.intersection(
            entries
        )
        listed_paths = [
            f"{w}/{name}"
            for w in affected_dirs
            for name in self.store.folder.names(f"{table.name}/{w}")
        ]
        data_files = [path for path in listed_paths if path.endswith(".parquet")]
        self.folders[table.name] = sorted(
            {*entries, *data_files} - affected_dirs - removed_paths
        )

    def new_folder(self, name: str) -> str:
        """Replace a non-table artifact, such as a model, and return the path to write it to."""
        self.folders[name] = [f"write={uuid.uuid4().hex}"]
        return self.location(name)

    def record_state(self) -> str:
        """Save the current state without committing it, and return the file's relative path."""
        path = f"_states/{uuid.uuid4().hex}.json"
        self.store.folder.publish_text(path, json.dumps(self.record, indent=1))
        return path

    def commit(self, **progress) -> Snapshot:
        """Atomically commit all changes, together with the given progress metadata."""
        record = deepcopy(self.record | {"progress": self.progress | progress})
        version = self.version + 1
        try:
            self.store.folder.publish_text(
                commit_file_path(version), json.dumps(record, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.store.root} has a commit {version}"
            ) from error
        return Snapshot(self.store, version, record)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        write_dir = f"write={uuid.uuid4().hex}"
        target_dir = f"{table.name}/{write_dir}"
        df.selectExpr(*_stored_types(table)).write.parquet(
            f"{self.store.root}/{target_dir}",
            partitionBy=table.day_column,
            compression=PARQUET_CODEC,
        )
        if table.day_column is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self.store.folder.names(target_dir)
            if "=" in name
        ]
