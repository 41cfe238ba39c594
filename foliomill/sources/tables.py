"""Versioned output tables in plain Parquet or CSV, with atomic commits."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.distributed.joins import skew_join, semi_join, anti_join
from foliomill.storage.locations import Location
from foliomill.storage.versions import Commit, Versions
from foliomill.storage.workspace import allocate_folder, materialize

log = logging.getLogger(__name__)

# Once a partition has this many folders at the same compaction level, they are compacted into one.
FOLDERS_PER_COMPACTION = 8

_RFC_4180 = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _RFC_4180}
# With a null marker that never occurs, an unquoted empty field is null and "" is an empty string.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_RFC_4180, "multiLine": True, "nullValue": "\x1f"},
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


class Table:
    """A versioned table whose current commit lists its data folders.

    A version may reference folders of earlier versions, so appending or overwriting partitions
    writes only the new rows. A write with the same ``batch_id`` as the current version is a
    micro-batch replayed after a restart, and is skipped.
    """

    def __init__(
        self,
        root: Location,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        if file_format not in _WRITE_OPTIONS:
            raise ValueError(f"The format must be parquet or csv, not {file_format!r}")
        self.root = root
        self.partition_by = partition_by
        self.file_format = file_format
        self._versions = Versions(root)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._versions.current() is not None

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it."""
        commit = self._versions.require_current()
        return self._scan(
            commit, self._folders_of(commit.details["folders"], partitions)
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows that the current version added."""
        commit = self._versions.require_current()
        folders = commit.details["folders"]
        return self._scan(
            commit, [name for name in folders if name.startswith(commit.folder.name)]
        )

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions, as strings."""
        folders = self._versions.require_current().details["folders"]
        return {folder.rpartition("=")[2] for folder in folders}

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct partition values in ``df``. Assumes few, such as hours or feeds."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Any] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``."""
        base = self._versions.current()
        if _is_replay(base, batch_id):
            return
        existing_folders = base.details["folders"] if base else []
        self._swap(base, self._folders_of(existing_folders, partitions), df, batch_id)

    def _swap(
        self,
        base: Commit | None,
        replaced_folders: Collection[str],
        df: DataFrame,
        batch_id: int | None,
        level: int = 0,
    ) -> None:
        """Commit ``df`` in place of ``replaced_folders``, at the given compaction ``level``."""
        retained = (
            sorted(set(base.details["folders"]) - set(replaced_folders)) if base else []
        )
        levels = {name: _get_compaction_level(base, name) for name in retained}
        folder = self._versions.next_folder()
        added = self._save(df, folder)
        if self._versions.current() != base:
            raise RuntimeError(
                f"Another writer has changed {self.root}; run the job again"
            )
        self._versions.commit(
            folder,
            format=self.file_format,
            schema=df.schema.jsonValue(),
            folders=retained + added,
            levels=levels | dict.fromkeys(added, level),
            batch_id=batch_id,
        )
        log.info("Published %s", folder)

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Compaction keeps the folder count logarithmic in the number of appends."""
        level = 0
        while not _is_replay(base := self._versions.current(), batch_id):
            folders_to_compact = _find_folders_to_compact(base, level) if base else []
            if not folders_to_compact:
                return self._swap(base, [], df, batch_id)
            level += 1
            compacted = self._scan(base, folders_to_compact).hint("rebalance")
            self._swap(
                base, folders_to_compact, compacted, base.details["batch_id"], level
            )

    def replace_matching(self, df: DataFrame, keys: DataFrame) -> None:
        """Delete rows matching ``keys`` and insert ``df``. If none match, nothing is rewritten."""
        if self.exists() and not semi_join(self.read(), keys, keys.columns).isEmpty():
            self.replace(anti_join(self.read(), keys, keys.columns).unionByName(df))
        else:
            self.append(df)

    def new_among(
        self, df: DataFrame, key: list[str], scan_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table. A key must always map to one partition.

        Keys mostly increase over time, so only those up to the stored maximum are looked up. If
        these candidates are few enough to broadcast, neither ``df`` nor the table is shuffled.
        ``scan_filter`` enables file skipping, and must hold for every stored duplicate.
        """
        if not self.exists():
            return df
        leading_key = F.col(key[0])
        existing = self.read(self.partitions_of(df) if self.partition_by else None)
        existing = (
            existing if scan_filter is None else existing.where(scan_filter)
        ).select(*key)
        max_key = F.lit(existing.agg(F.max(leading_key)).first()[0])
        candidate_keys = materialize(
            df.where(leading_key <= max_key).select(*key).distinct()
        )
        matched_keys = materialize(
            skew_join(existing, candidate_keys, key, "left_semi").distinct()
        )
        return anti_join(df, matched_keys, key)

    def append_new(
        self, df: DataFrame, key: list[str], batch_id: int | None = None
    ) -> None:
        """Append the rows whose key is not in the table yet."""
        self.append(self.new_among(df, key), batch_id)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``updates``; ``merge_fn`` reduces existing and updated rows to one per key.

        Only the affected partitions are read and rewritten. If the table does not exist yet, the
        updates are written as they are.
        """
        partitions = None
        if self.exists():
            partitions = self.partitions_of(updates) if self.partition_by else None
            updates = merge_fn(self.read(partitions).unionByName(updates))
        self.replace(updates, partitions, batch_id)

    def obsolete_folders(self) -> list[str]:
        """List earlier version folders that are now unreferenced, for a retention job to expire."""
        commit = self._versions.require_current()
        referenced = {folder.partition("/")[0] for folder in commit.details["folders"]}
        earlier_versions = (
            name for name in self._versions.names() if name < commit.folder.name
        )
        return [
            f"{self.root}/{name}" for name in earlier_versions if name not in referenced
        ]

    @staticmethod
    def _folders_of(
        folders: list[str], partitions: Collection[Any] | None
    ) -> list[str]:
        if partitions is None:
            return folders
        partition_values = {str(value) for value in partitions}
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def _scan(self, commit: Commit, folders: list[str]) -> DataFrame:
        spark = self.root.spark
        schema = StructType.fromJson(commit.details["schema"])
        if not folders:
            return create_empty_df(spark, schema)
        file_format = commit.details["format"]
        paths = [f"{self.root.pattern}/{folder}" for folder in folders]
        options = {"basePath": str(self.root), **_READ_OPTIONS[file_format]}
        return spark.read.load(paths, file_format, schema, **options).select(
            *schema.names
        )

    def _save(self, df: DataFrame, folder: Location) -> list[str]:
        """Write ``df`` to a version folder, and return the data folders written."""
        options = _WRITE_OPTIONS[self.file_format]
        if self.partition_by:
            # Rebalance to avoid one file per task and partition. Large partitions are still split.
            df = df.hint("rebalance", self.partition_by)
        df.write.save(
            str(folder), self.file_format, partitionBy=self.partition_by, **options
        )
        if not self.partition_by:
            return [folder.name]
        partition_folders = folder.names_descending(f"{self.partition_by}=")
        return [f"{folder.name}/{name}" for name in partition_folders]


def _is_replay(base: Commit | None, batch_id: int | None) -> bool:
    return (
        base is not None
        and batch_id is not None
        and base.details["batch_id"] == batch_id
    )


def _get_compaction_level(commit: Commit, folder: str) -> int:
    return commit.details.get("levels", {}).get(folder, 0)


def _find_folders_to_compact(commit: Commit, level: int) -> list[str]:
    """Return the folders at ``level`` in partitions that have reached the compaction threshold."""
    by_partition = defaultdict(list)
    for folder in commit.details["folders"]:
        if _get_compaction_level(commit, folder) == level:
            by_partition[folder.partition("/")[2]].append(folder)
    groups = (
        group for group in by_partition.values() if len(group) >= FOLDERS_PER_COMPACTION
    )
    return [folder for group in groups for folder in group]


class Outputs:
    """A job's output folder. Defaults to a new folder inside the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.root = (
            Location(spark, folder) if folder else allocate_folder(spark, "output")
        )

    def table(
        self, name: str, partition_by: str | None = None, file_format: str = "parquet"
    ) -> Table:
        """Return the named table. The partition column and format are not needed to read it."""
        return Table(self.root / name, partition_by, file_format)

    def versions(self, name: str) -> Versions:
        """Return the version store for a non-table output, such as a model."""
        return Versions(self.root / name)

    def committed(self, name: str) -> Outputs:
        """Return the current version of outputs published together, such as an advice run."""
        return Outputs(
            self.root.spark, str(self.versions(name).require_current().folder)
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the named table with ``df``, and read it back."""
        table = self.table(name, partition_by, file_format)
        table.replace(df)
        return table.read()
