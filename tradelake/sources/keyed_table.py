"""Atomic upserts on plain Parquet, which does not support ``MERGE``.

Each write goes to a new versioned folder and is committed once Spark writes ``_SUCCESS`` there::

    00000001-full-200/        a snapshot: the full table, in 200 buckets by key
    00000002-changes/         a change set: only the rows written by one upsert
    00000009-combined/        change sets 2 to 9 merged into one
    00000016-compacted-200/   a compacted snapshot of the table as of version 16

The table is a merge-on-read view over the latest snapshot and subsequent change sets. Write volume scales with
the change rather than the table, and looking up existing keys never shuffles the bulk of the data. Concurrent
writers are not supported. Nothing is deleted here; ``superseded_folders`` lists what a retention job can remove.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tradelake import schemas
from tradelake.operators.joins import build_key_range_filter
from tradelake.session import get_shuffle_partitions
from tradelake.sources import folders
from tradelake.sources.catalog import (
    SUCCESS_MARKER_SETTING,
    Namespace,
    conform_to_schema,
)

_FOLDER_PATTERN = re.compile(r"(\d{8})-(changes|combined|compacted|full)(?:-(\d+))?")
# Rewrite the snapshot only when the pending change sets reach this fraction of its size.
_REWRITE_THRESHOLD = 0.2


class _Commit(NamedTuple):
    """A snapshot or change set folder. Commits with the same version sort in write order."""

    version: int
    kind: str
    buckets: int = 0

    @property
    def is_snapshot(self) -> bool:
        return self.kind in ("full", "compacted")

    @property
    def folder(self) -> str:
        return f"{self.version:08d}-{self.kind}" + (
            f"-{self.buckets}" if self.is_snapshot else ""
        )


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one row per ``key``. Reads always merge fewer than ``max_change_sets`` change sets.

    Snapshots have one bucket per shuffle partition by default; small tables can set ``buckets`` instead. They can
    also be partitioned by ``partition_by`` to speed up reads, but keys are always matched across all partitions.
    ``generated`` returns the expressions for generated columns, which are computed on every write.
    """

    namespace: Namespace
    name: str
    schema: StructType
    key: str
    max_change_sets: int = 8
    buckets: int | None = None
    partition_by: str | None = None
    generated: Callable[[], Mapping[str, Column]] = dict

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def path(self) -> str:
        return self.namespace.path(self.name)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        commits = self._parts()
        return commits[-1].version if commits else 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self.spark.sql(self._select(self._parts(version)))

    def matching(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Return stored rows whose key is in ``df``. The semi join is pushed down to use the snapshot's buckets."""
        keys_df = df.select(self.key).distinct()
        return (
            self.read(version)
            .join(keys_df, self.key, "left_semi")
            .select(self.schema.names)
        )

    def matching_few(self, df: DataFrame) -> DataFrame:
        """Like ``matching``, but for a batch that is small relative to the table and cheap to read repeatedly.

        Key range filters are pushed down to the scan, which skips buckets and sorted pages outside those ranges.
        """
        return self.matching(df).filter(build_key_range_filter(df, self.key))

    def attach(self) -> str:
        """Create or replace the catalog view over the latest version and return its qualified name."""
        view_name = f"{self.namespace.name}.{self.name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {self._select(self._parts())}"
        )
        return view_name

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing ``df`` as a full snapshot."""
        self._publish_snapshot(
            df.withColumns(self.generated()), self.version() + 1, "full"
        )

    def upsert(
        self, df: DataFrame, removed: Column | None = None, version: int | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the rows as stored.

        Keys whose rows match the ``removed`` condition are deleted instead. A derived table can pass its source
        table's ``version`` to record the last version it processed.
        """
        current_version = self.version()
        if version is not None and version <= current_version:
            raise ValueError(
                f"{self.name} is at version {current_version} and cannot go back to {version}"
            )
        changes_df = df.withColumns(
            {
                **self.generated(),
                "_removed": F.lit(False) if removed is None else removed,
            }
        )
        if not current_version:
            self._publish_snapshot(
                changes_df.filter("NOT _removed"), version or 1, "full"
            )
            return self.read()

        commit = _Commit(version or current_version + 1, "changes")
        self._writer(
            conform_to_schema(changes_df, self._schema_of(commit)), commit
        ).save()
        self.attach()
        upserted_df = self.spark.sql(self._select([commit]))
        self._tidy()
        return upserted_df

    def compact(self) -> None:
        """Compact pending change sets into a new snapshot without changing the table's data or version."""
        commits = self._parts()
        if commits and not commits[-1].is_snapshot:
            self._publish_snapshot(self.read(), commits[-1].version, "compacted")

    def difference(self, since: int, until: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of rows affected by versions in ``(since, until]``."""
        commits = self._writes_between(since, until)
        if any(commit.kind == "full" for commit in commits):
            return self.read(since), self.read(until)
        change_sets = [commit for commit in commits if commit.kind == "changes"]
        after_df = self.spark.sql(self._select(change_sets))
        changes_df = (
            self.spark.sql(self._select_changes(change_sets))
            if change_sets
            else after_df
        )
        return self.matching(changes_df, since), after_df

    def written(self, since: int, until: int) -> DataFrame:
        """Return all rows written by versions in ``(since, until]``, including those later overwritten."""
        commits = [
            commit
            for commit in self._writes_between(since, until)
            if commit.kind in ("full", "changes")
        ]
        return self.spark.sql(
            " UNION ALL ".join(self._select([commit]) for commit in commits)
            or self._select([])
        )

    def superseded_folders(self, oldest_needed: int | None = None) -> list[str]:
        """Return the folders not needed to read version ``oldest_needed`` (default: latest) or any later version."""
        retained = self._parts(oldest_needed)
        return [
            self._folder(commit)
            for commit in self._writes()
            if retained and commit < retained[-1] and commit not in retained
        ]

    def _tidy(self) -> None:
        """Compact at the change set limit, combining small change sets instead of rewriting a large snapshot."""
        snapshot, *change_sets = self._parts()
        if len(change_sets) < self.max_change_sets:
            return
        if sum(map(self._size, change_sets)) >= _REWRITE_THRESHOLD * self._size(
            snapshot
        ):
            self.compact()
            return
        combined = _Commit(change_sets[-1].version, "combined")
        latest_df = self.spark.sql(self._select_newest(change_sets))
        self._writer(
            conform_to_schema(latest_df, self._schema_of(combined)), combined
        ).save()
        self._switch_from(change_sets)

    def _switch_from(self, superseded: list[_Commit]) -> None:
        self.attach()
        for commit in superseded:
            self.namespace.detach(self._part_name(commit))

    def _size(self, commit: _Commit) -> int:
        return folders.size(self.spark, self._folder(commit))

    def _writes(self) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _FOLDER_PATTERN.fullmatch, folders.list_children(self.spark, self.path)
            ),
        )
        return [
            _Commit(int(match[1]), match[2], int(match[3] or 0)) for match in matches
        ]

    def _writes_between(self, since: int, until: int) -> list[_Commit]:
        return [
            commit
            for commit in self._writes()
            if since < commit.version <= until and self._finished(commit)
        ]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _finished(self, commit: _Commit) -> bool:
        return folders.exists(self.spark, f"{self._folder(commit)}/_SUCCESS")

    def _parts(self, version: int | None = None) -> list[_Commit]:
        """Return the commits needed to read ``version``: its latest snapshot, if any, and subsequent change sets."""
        commits = []
        for commit in reversed(self._writes()):
            is_too_new = version is not None and commit.version > version
            is_superseded = (
                commits and commits[-1].kind == "combined" and not commit.is_snapshot
            )
            if not is_too_new and not is_superseded and self._finished(commit):
                commits.append(commit)
                if commit.is_snapshot:
                    break
        return commits[::-1]

    def _schema_of(self, commit: _Commit) -> StructType:
        return (
            self.schema
            if commit.is_snapshot
            else schemas.schema(self.schema, _removed=BooleanType())
        )

    def _part_name(self, commit: _Commit) -> str:
        return f"{self.name}_{commit.folder.replace('-', '_')}"

    def _attach_part(self, commit: _Commit) -> str:
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {commit.buckets} BUCKETS"
        name = self._part_name(commit)
        layout_clause = bucket_clause if commit.is_snapshot else ""
        table_name = f"{self.namespace.name}.{name}"
        if not self.spark.catalog.tableExists(table_name):
            partition_clause = (
                f" PARTITIONED BY ({self.partition_by})"
                if commit.is_snapshot and self.partition_by
                else ""
            )
            self.namespace.attach(
                name,
                self._folder(commit),
                self._schema_of(commit),
                layout_clause + partition_clause,
            )
            if partition_clause:
                self.spark.catalog.recoverPartitions(table_name)
        return table_name

    def _select_changes(self, change_sets: list[_Commit]) -> str:
        return " UNION ALL ".join(
            f"SELECT *, {commit.version} AS _version FROM {self._attach_part(commit)}"
            for commit in change_sets
        )

    def _select_newest(self, change_sets: list[_Commit]) -> str:
        """Build the SQL that selects the latest change per key, including tombstones."""
        changes_sql = self._select_changes(change_sets)
        if len(change_sets) == 1:
            return changes_sql
        value_columns = ", ".join(
            f"`{name}`" for name in (*self.schema.names, "_removed") if name != self.key
        )
        latest_sql = f"SELECT {self.key}, max_by(struct({value_columns}), _version) AS newest FROM ({changes_sql}) GROUP BY {self.key}"
        return f"SELECT {self.key}, newest.* FROM ({latest_sql})"

    def _select(self, commits: list[_Commit]) -> str:
        """Build the merge-on-read SQL for ``commits``."""
        if not commits:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        snapshot_sql = (
            f"SELECT {columns} FROM {self._attach_part(commits[0])}"
            if commits[0].is_snapshot
            else None
        )
        change_sets = commits[1:] if snapshot_sql else commits
        if not change_sets:
            return snapshot_sql
        upserts_sql = f"SELECT {columns} FROM ({self._select_newest(change_sets)}) WHERE NOT _removed"
        if not snapshot_sql:
            return upserts_sql
        return f"{snapshot_sql} ANTI JOIN ({self._select_changes(change_sets)}) USING ({self.key}) UNION ALL {upserts_sql}"

    def _publish_snapshot(self, df: DataFrame, version: int, kind: str) -> None:
        superseded = self._parts()
        commit = _Commit(
            version, kind, self.buckets or get_shuffle_partitions(self.spark)
        )
        writer = self._writer(
            conform_to_schema(df, self.schema).repartition(commit.buckets, self.key),
            commit,
        )
        bucketed_writer = writer.bucketBy(commit.buckets, self.key).sortBy(self.key)
        if self.partition_by:
            bucketed_writer = bucketed_writer.partitionBy(self.partition_by)
        bucketed_writer.saveAsTable(f"{self.namespace.name}.{self._part_name(commit)}")
        self._switch_from(superseded)

    def _writer(self, df: DataFrame, commit: _Commit) -> DataFrameWriter:
        """Build the writer for ``commit``. Overwrite mode only replaces partial output from an earlier attempt."""
        self.namespace.detach(self._part_name(commit))
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", self._folder(commit))
        )
        return writer.option(SUCCESS_MARKER_SETTING, True)
