"""Versioned Parquet tables with atomic commits.

A job writes its tables to a new directory and then commits by renaming a marker into place. Readers only see
committed versions, so an interrupted job leaves the previous state readable. A commit marker is named by version
number alone, so only one concurrent writer can commit a given version. Data is never overwritten or deleted::

    ROOT/00000000-<id>-full/TABLE/part-*.parquet
    ROOT/00000001-<id>-changes/TABLE/part-*.parquet
    ROOT/_commits/00000000/00000000-<id>-full
    ROOT/_commits/00000001/00000001-<id>-changes
"""

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from touchline.operators.joins import join_null_safe
from touchline.runtime import run_in_parallel, materialize

_FULL, _CHANGES = "full", "changes"
# Glob up to this many versions by name; beyond that, listing all versions is cheaper.
_MAX_EXPLICIT_PATHS = 64


class VersionConflictError(RuntimeError):
    """Raised when another writer committed the same version first. The failed write is not visible to readers."""


@dataclass(frozen=True)
class Store:
    """Versioned storage for a group of tables that are committed together.

    After ``compact_after`` upserts, the table is compacted into a full snapshot to bound read amplification.
    """

    spark: SparkSession
    root: str
    compact_after: int = 32

    def versions(self) -> set[int]:
        """Return the committed version numbers."""
        return set(map(_parse_version, self._folders()))

    def last_version(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        return max(self.versions(), default=None)

    def holds(self, version: int = 0) -> bool:
        """Return whether ``version`` or a later one is committed. By default, check for any commit."""
        latest_version = self.last_version()
        return latest_version is not None and version <= latest_version

    def commit(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> "Store":
        """Write the tables as the next version.

        Streaming jobs pass their batch ID as ``version`` to make batch replays idempotent.
        """
        return self._write(tables, version, _FULL)

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        version: int | None = None,
        along_with: Mapping[str, DataFrame] | None = None,
    ) -> "Store":
        """Upsert one row per changed key, replacing all existing rows for that key. See ``upserted``."""
        active_folders = self._since_full()
        commit_type = (
            _CHANGES if 0 < len(active_folders) <= self.compact_after else _FULL
        )
        if active_folders and commit_type == _FULL:
            # Materialize the changes: they are read twice, and a stateful micro-batch must be computed only once.
            changes_df = _replace(
                self.upserted(name, keys), materialize(changes_df), keys
            )
        return self._write(
            {name: changes_df, **(along_with or {})}, version, commit_type
        )

    def latest(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table that is fully rewritten in every version."""
        self._require_version()
        return self.spark.read.parquet(f"{self.root}/{self._folders()[-1]}/{name}")

    def appended(
        self,
        name: str,
        schema: StructType | str | None = None,
        versions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read an append-only table across all or selected ``versions``. With a ``schema``, it may be empty."""
        paths = self.paths(name, versions)
        if schema is None:
            self._require_version()
            return self.spark.read.parquet(*paths)
        return self.spark.read.schema(schema).parquet(*paths)

    def paths(self, name: str, versions: Collection[int] | None = None) -> list[str]:
        """Return the table's path in each committed version containing it, optionally filtered by ``versions``."""
        folders = [
            folder
            for folder in self._folders()
            if versions is None or _parse_version(folder) in versions
        ]
        pattern = (
            "{" + ",".join(folders) + "}"
            if 0 < len(folders) <= _MAX_EXPLICIT_PATHS
            else "*"
        )
        matched_folders = {
            path.split("/")[-2] for path in self._matching(f"{pattern}/{name}")
        }
        return [
            f"{self.root}/{folder}/{name}"
            for folder in folders
            if folder in matched_folders
        ]

    def superseded(self, name: str) -> list[str]:
        """Return table paths that ``latest`` and ``upserted`` no longer read, for a retention job to delete."""
        return self.paths(
            name, self.versions() - set(map(_parse_version, self._since_full()))
        )

    def upserted(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Read the table's latest full snapshot and merge in all subsequent upserts."""
        self._require_version()
        base_df, *change_dfs = (
            self.spark.read.parquet(f"{self.root}/{f}/{name}")
            for f in self._since_full()
        )
        if len(change_dfs) > 1:
            indexed_dfs = (
                df.withColumn("_step", lit(i)) for i, df in enumerate(change_dfs)
            )
            window = Window.partitionBy(*keys).orderBy(desc("_step"))
            ranked_df = reduce(DataFrame.unionByName, indexed_dfs).withColumn(
                "_age", row_number().over(window)
            )
            change_dfs = [ranked_df.filter(col("_age") == 1).drop("_step", "_age")]
        return _replace(base_df, change_dfs[0], keys) if change_dfs else base_df

    def _write(
        self, tables: Mapping[str, DataFrame], version: int | None, commit_type: str
    ) -> "Store":
        if version is None:
            latest_version = self.last_version()
            version = 0 if latest_version is None else latest_version + 1
        elif self.holds(version):
            return self
        folder = f"{version:08d}-{uuid.uuid4().hex[:12]}-{commit_type}"
        run_in_parallel(
            self.spark,
            lambda name: tables[name].write.parquet(f"{self.root}/{folder}/{name}"),
            tables,
        )
        self._publish(folder)
        return self

    def _publish(self, folder: str) -> None:
        """Commit a version by renaming its staged marker directory into place.

        If the marker already exists, the rename either fails or nests the directory inside it, where readers ignore it.
        """
        fs = self._file_system()
        marker_path = f"{self.root}/_commits/{_parse_version(folder):08d}"
        staging_path = f"{self.root}/_commits/_draft-{folder}"
        fs.create(self._path(f"{staging_path}/{folder}"), False).close()
        fs.rename(self._path(staging_path), self._path(marker_path))
        if not fs.exists(self._path(f"{marker_path}/{folder}")):
            raise VersionConflictError(
                f"Version {_parse_version(folder)} of {self.root} has another writer."
            )

    def _folders(self) -> list[str]:
        return sorted(
            path.split("/")[-1] for path in self._matching("_commits/[0-9]*/[0-9]*")
        )

    def _matching(self, pattern: str) -> list[str]:
        """Return paths under the root that match a glob pattern, using a single file system call."""
        escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.root)
        statuses = self._file_system().globStatus(
            self._path(f"{escaped_root}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def _since_full(self) -> list[str]:
        folders = self._folders()
        start = max(
            (i for i, folder in enumerate(folders) if folder.endswith(_FULL)), default=0
        )
        return folders[start:]

    def _require_version(self) -> None:
        if not self.holds():
            raise FileNotFoundError(f"No finished output in {self.root}.")

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self):
        return self._path(self.root).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


def _parse_version(folder: str) -> int:
    return int(folder.split("-")[0])


def _replace(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_null_safe(
        base_df, changes_df.select(*keys), keys, "left_anti"
    ).unionByName(changes_df)
