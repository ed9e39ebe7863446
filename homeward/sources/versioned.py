"""Parquet tables that write each update to a new directory, so that a failed write never affects readers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from homeward.runtime.folders import Folder, ManagedFolder, escape_glob
from homeward.runtime.lineage import literal_table

_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d+)-[0-9a-f]+")
_BATCHES_FOLDER_PATTERN = re.compile(r"batches=(\d+)-(\d+)-[0-9a-f]+")


class VersionedTable:
    """A table stored as numbered Parquet directories under one path. Supports one writer at a time.

    A version becomes visible once its write has committed. Each attempt writes to its own directory, so
    partial output from a failed attempt is ignored and nothing is ever overwritten or deleted. Use
    :meth:`read` if each version is a full snapshot, and :meth:`read_all` if each appends rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self._empty = literal_table(spark, [], schema)
        self._partition_by = list(partition_by)
        self._complete: dict[int, str] = {}

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        for name in self._folder.names():
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if (
                match
                and int(match[1]) not in self._complete
                and (self._folder / name).is_complete()
            ):
                self._complete[int(match[1])] = name
        return sorted(self._complete)

    def latest(self) -> int | None:
        return max(self.versions(), default=None)

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version, by default the next, and return that version's rows.

        If a version is written twice, as when a stream replays a batch, only one attempt is read.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        attempt_dir = ManagedFolder(self._folder, f"version={version:08d}")
        _commit(df.select(*self._empty.columns), attempt_dir, self._partition_by)
        self._complete.setdefault(version, attempt_dir.name)
        return self._scan([version])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version. By default, read the latest, or return an empty DataFrame if there is none."""
        versions = self.versions()
        if version is None:
            return self._scan(versions[-1:])
        if version not in versions:
            raise FileNotFoundError(
                f"{self._folder.path} has no complete version {version}"
            )
        return self._scan([version])

    def read_all(self, after_version: int | None = None) -> DataFrame:
        """Read all versions, or only those later than ``after_version``."""
        return self._scan(
            version
            for version in self.versions()
            if after_version is None or version > after_version
        )

    def _scan(self, versions: Iterable[int]) -> DataFrame:
        return _scan(
            self._folder, [self._complete[version] for version in versions], self._empty
        )


class CompactingTable:
    """A table that ingests batches, numbered consecutively from 0, without a full rewrite for each batch.

    Compaction is tiered: every ``compact_every`` directories with the same batch count are merged into one. Both the
    directory count and write amplification therefore grow logarithmically with the number of batches. A superseded
    directory is retained for readers until the next compaction, and is then deleted if this instance wrote it.

    ``merge`` reduces any combination of rows to one per key. Without it, the table keeps all rows from all batches.
    Each directory is partitioned by ``partition_by``, and each file is sorted by ``sort_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_every: int = 4,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self._empty = literal_table(spark, [], schema)
        self._merge = merge
        self._compact_every = compact_every
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._written: list[ManagedFolder] = []

    def batches(self) -> int:
        """Return the number of committed batches."""
        return max((batch_range.stop for batch_range in self._live()), default=0)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a batch, by default as the next, and return its stored rows. Rewriting the same batch is idempotent."""
        batch_id = self.batches() if batch_id is None else batch_id
        compaction_size = 1
        batch_dir = self._write(df, range(batch_id, batch_id + 1))
        while (batch_id + 1) % (compaction_size * self._compact_every) == 0:
            compaction_size *= self._compact_every
        compaction_range = range(batch_id + 1 - compaction_size, batch_id + 1)
        live_dirs = self._live()
        dirs_to_compact = [
            name
            for batch_range, name in live_dirs.items()
            if batch_range.start in compaction_range
        ]
        if len(dirs_to_compact) > 1:
            for folder in [
                folder
                for folder in self._written
                if folder.name not in (batch_dir, *live_dirs.values())
            ]:
                folder.remove()
                self._written.remove(folder)
            self._write(
                self._merge(_scan(self._folder, dirs_to_compact, self._empty)),
                compaction_range,
            )
        return _scan(self._folder, [batch_dir], self._empty)

    def read(self) -> DataFrame:
        return self._merge(_scan(self._folder, self._live().values(), self._empty))

    def _write(self, df: DataFrame, batch_range: range) -> str:
        attempt_dir = ManagedFolder(
            self._folder, f"batches={batch_range[0]:08d}-{batch_range[-1]:08d}"
        )
        self._written.append(attempt_dir)
        sorted_df = (
            df.sortWithinPartitions(*self._partition_by, *self._sort_by)
            if self._sort_by
            else df
        )
        _commit(sorted_df.select(*self._empty.columns), attempt_dir, self._partition_by)
        return attempt_dir.name

    def _live(self) -> dict[range, str]:
        """Return the smallest set of committed directories that covers each batch exactly once, keyed by batch range."""
        matches = filter(
            None, map(_BATCHES_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        live_dirs, next_batch_id = {}, 0
        for match in sorted(matches, key=lambda match: (int(match[1]), -int(match[2]))):
            if (
                int(match[1]) >= next_batch_id
                and (self._folder / match[0]).is_complete()
            ):
                next_batch_id = int(match[2]) + 1
                live_dirs[range(int(match[1]), next_batch_id)] = match[0]
        return live_dirs


def _commit(df: DataFrame, output_dir: Folder, partition_by: list[str]) -> None:
    df.write.parquet(output_dir.path, partitionBy=partition_by)
    if not output_dir.is_complete():
        output_dir.mark_complete()


def _scan(
    table_dir: Folder, dir_names: Iterable[str], empty_df: DataFrame
) -> DataFrame:
    paths = [escape_glob(f"{table_dir.path}/{name}") for name in dir_names]
    if not paths:
        return empty_df
    return (
        table_dir.spark.read.schema(empty_df.schema)
        .option("basePath", table_dir.path)
        .parquet(*paths)
        .select(*empty_df.columns)
    )
