"""A versioned Parquet table with exactly-once batch upserts."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from gridloom.functions.numeric import integer_divide
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import create_local_frame
from gridloom.sources.folders import (
    glob_escape,
    get_filesystem_and_path,
    glob_paths,
    replacing,
)
from gridloom.sources.sharded import partitioned_writer

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_RANGE_COLUMN = "key_range"
_MAX_RANGES = 1024

# Commit directories written by this process. Only these are ever deleted.
_session_commits: set[str] = set()


class KeyRanges(NamedTuple):
    """Ranges of ``width`` values of an integer ``column``, mapped round-robin to 1024 partitions."""

    column: str
    width: int

    def number(self) -> Column:
        return pmod(integer_divide(self.column, self.width), lit(_MAX_RANGES)).cast(
            "int"
        )


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table made up of its latest snapshot and the change batches after it.

    An upsert writes only the changed rows and is committed once Spark writes the ``_SUCCESS``
    marker: an interrupted write is invisible to readers, and retrying a committed one is a no-op.
    Once a snapshot is committed, earlier commits are deleted if this process wrote them; see
    ``superseded``.

    ``merge`` resolves rows with the same key, and its result must not depend on batch boundaries.
    Without it, the table is append-only. Files are partitioned by ``ranges`` so that key lookups
    can use partition pruning. Only a single writer is supported.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    ranges: KeyRanges | None = None
    compact_every: int = 16

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Apply a batch with one row per key, unless the table has already reached ``version``.

        The batch's ``changes`` and the previous version remain readable until the next upsert.
        """
        prior_commits = self._live_parts()
        if prior_commits and prior_commits[-1][0] >= version:
            return
        self._write(changes, version, _CHANGES)
        if len(prior_commits) >= self.compact_every:
            self.compact(prior_commits[-1][0])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the old data until the write commits."""
        self._write(df, self.next_version(), _SNAPSHOT)

    def compact(self, version: int | None = None) -> None:
        """Compact all changes, or those up to ``version``, into a fully merged snapshot."""
        commits = self._live_parts(version)
        if len(commits) > 1:
            self._write(self.read(version), commits[-1][0], _SNAPSHOT)

    def read(
        self,
        version: int | None = None,
        matching: DataFrame | None = None,
        is_whole_key: bool = False,
    ) -> DataFrame:
        """Return the current rows, or the rows as of ``version``.

        ``matching`` holds distinct values of some key columns, including the ``ranges`` column.
        Only matching rows are merged and returned. Set ``is_whole_key`` if it has all key columns:
        a full key has at most one row per commit, so the scan for skewed keys can be skipped.
        """
        commits = self._live_parts(version)
        df = self._scan(commits, matching)
        if matching is not None:
            max_rows_per_key = len(commits) if is_whole_key else None
            matched = lookup_join(
                df, matching, matching.columns, "left_semi", max_rows_per_key
            )
            df = matched.select(*df.columns)
        is_compacted = [kind for _, kind in commits] == [_SNAPSHOT]
        return df if self.merge is None or is_compacted else self.merge(df)

    def read_near(self, version: int, keys: DataFrame) -> DataFrame:
        """Read an append-only table as of ``version``, pruned to the partitions for ``keys``."""
        return self._scan(self._live_parts(version), keys)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the upsert at ``version``, which should be the latest."""
        return self._scan([(version, _CHANGES)])

    def next_version(self) -> int:
        """Return the version after the latest commit, or 0 if there are no commits."""
        commits = self._live_parts()
        return commits[-1][0] + 1 if commits else 0

    def superseded(self) -> list[str]:
        """List obsolete commit directories from earlier runs, for the table's owner to clean up."""
        commits = self._complete_parts()
        return [
            self._folder(*commit) for commit in commits[: _last_snapshot_index(commits)]
        ]

    def _complete_parts(self) -> list[tuple[int, str]]:
        markers = glob_paths(self.spark, f"{glob_escape(self.path)}/commit=*/_SUCCESS")
        matches = (
            re.search(r"commit=(\d+)-(\w+)/_SUCCESS$", marker) for marker in markers
        )
        return sorted((int(match[1]), match[2]) for match in matches)

    def _live_parts(self, max_version: int | None = None) -> list[tuple[int, str]]:
        """Return the latest committed snapshot and the committed changes after it, oldest first."""
        commits = [
            commit
            for commit in self._complete_parts()
            if max_version is None or commit[0] <= max_version
        ]
        return commits[_last_snapshot_index(commits) :]

    def _scan(
        self, commits: list[tuple[int, str]], keys: DataFrame | None = None
    ) -> DataFrame:
        if not commits:
            return create_local_frame(self.spark, [], self.schema)
        schema = f"{self.schema}, {_RANGE_COLUMN} int"
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(self._folder(*commit) for commit in commits))
        if self.ranges and keys is not None:
            range_ids = keys.select(self.ranges.number()).distinct().collect()
            df = df.filter(
                col(_RANGE_COLUMN).isin([range_id for (range_id,) in range_ids])
            )
        return df.select(*self._columns())

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        partition_cols = {_RANGE_COLUMN: self.ranges.number()} if self.ranges else {}
        writer = partitioned_writer(
            df.select(*self._columns()).withColumns(partition_cols),
            list(partition_cols),
        )
        with replacing(self.spark, self._folder(version, kind)) as staging_path:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(staging_path)
        _session_commits.add(self._folder(version, kind))
        if kind == _SNAPSHOT:
            for commit_dir in _session_commits.intersection(self.superseded()):
                fs, hadoop_path = get_filesystem_and_path(self.spark, commit_dir)
                fs.delete(hadoop_path, True)
                _session_commits.remove(commit_dir)

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/commit={version:010d}-{kind}"

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


def _last_snapshot_index(commits: list[tuple[int, str]]) -> int:
    return max(
        (index for index, (_, kind) in enumerate(commits) if kind == _SNAPSHOT),
        default=0,
    )
