"""A Parquet table whose upsert cost scales with the size of the changes, not of the table."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.operators.joins import join_dimension
from gigledger.schemas import Columns, to_ddl
from gigledger.sources import files
from gigledger.sources.tables import create_empty_df

MARKER, INDEX = "_COMMITTED", "_index.json"

# For file pruning, lookup values are bucketed into at most this many min/max ranges.
SEARCH_RANGES = 1 << 16


class DataFile(NamedTuple):
    """A data file with its row count and the min/max of the table's sort key."""

    name: str
    rows: int
    low: int
    high: int


class Commit(NamedTuple):
    """A folder containing the rows changed by upserts ``first`` through ``number``."""

    first: int
    number: int
    folder: str
    parts: list[DataFile]

    @property
    def rows(self) -> int:
        return sum(file.rows for file in self.parts)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where later commits override earlier ones.

    Each commit is an immutable, numbered folder that becomes visible once its marker exists, so
    an interrupted write leaves the previous version readable. A new commit compacts preceding
    commits of similar size. This keeps the number of commits logarithmic, and a large commit is
    rewritten only once later changes reach half its size.

    Files cover ranges of the sort key ``order``, an integer expression that must never change for
    a given key, so that ``matching`` can prune them. Set ``append_only`` if keys never repeat, to
    skip deduplication on read. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    columns: Columns
    order: str | None = None
    partition_by: Sequence[str] = ()
    append_only: bool = False
    rows_per_file: int = 1_000_000
    _own_folders: set[str] = field(default_factory=set, init=False, repr=False)

    def live_commits(self) -> list[Commit]:
        """Return the commits that have not been compacted into a later one, oldest first."""
        commits: list[Commit] = []
        for commit_number, folder in sorted(self._folders().items(), reverse=True):
            if not commits or commit_number < commits[-1].first:
                index = json.loads(files.read_text(self.spark, f"{folder}/{INDEX}"))
                data_files = [DataFile(*entry) for entry in index["parts"]]
                commits.append(
                    Commit(index["first"], commit_number, folder, data_files)
                )
        return commits[::-1]

    def superseded_folders(self) -> list[str]:
        """Return obsolete folders. A writer deletes its own; the rest need manual cleanup."""
        live_folders = {commit.folder for commit in self.live_commits()}
        return sorted(set(self._folders().values()) - live_folders)

    def next_number(self) -> int:
        return max(self._folders(), default=-1) + 1

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._overlay([self._read(commit) for commit in self.live_commits()])

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose sort key appears in ``lookup_df``, using file pruning."""
        commits, sort_keys_df = (
            self.live_commits(),
            lookup_df.select(self._place()).distinct(),
        )
        if sum(commit.rows for commit in commits) > self.rows_per_file:
            commits = _prune_files(commits, sort_keys_df)
        df = self._overlay([self._read(commit) for commit in commits])
        if not any(commit.parts for commit in commits):
            return df
        keyed_df = df.select("*", self._place())
        # If the sort key is the primary key or its hash, it is unique per row, so there is no skew.
        spread_by = self.keys if self.order and [self.order] != list(self.keys) else ()
        return join_dimension(
            keyed_df, sort_keys_df, ["_place"], "left_semi", spread_by=spread_by
        ).drop("_place")

    def upsert(
        self, df: DataFrame, commit_number: int, *, in_ranges: bool = False
    ) -> None:
        """Upsert ``df``, which must have one row per key.

        This is a no-op unless ``commit_number`` is higher than that of the latest commit. Set
        ``in_ranges`` if ``df`` is already range-partitioned by the sort key, to avoid a shuffle.
        """
        commits = self.live_commits()
        if commits and commits[-1].number >= commit_number:
            return
        # Cleanup is deferred until now to give readers a grace period of one commit.
        for folder in self._own_folders - {commit.folder for commit in commits}:
            files.remove_owned_folder(self.spark, folder)
            self._own_folders.discard(folder)

        to_compact = _select_commits_to_compact(commits)
        commit_dfs = [self._read(commit) for commit in to_compact]
        folder = self._folder(commit_number)
        sort_columns = [*self.partition_by, self._place()]
        df = self._overlay([*commit_dfs, df.select(*self.columns)])
        sort = df.sortWithinPartitions if in_ranges and not to_compact else df.orderBy
        (
            sort(*sort_columns, *self.keys)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", self.rows_per_file)
            .partitionBy(*self.partition_by)
            .parquet(folder)
        )
        index = {
            "first": to_compact[0].first if to_compact else commit_number,
            "parts": self._parts(folder),
        }
        files.write_text(self.spark, f"{folder}/{INDEX}", json.dumps(index))
        files.mark(self.spark, f"{folder}/{MARKER}")
        self._own_folders.add(folder)

    def _folder(self, commit_number: int) -> str:
        return f"{self.path}/{commit_number:010d}-changes"

    def _folders(self) -> dict[int, str]:
        markers = files.matching(self.spark, f"{self.path}/[0-9]*/{MARKER}")
        commit_numbers = [
            int(marker.split("/")[-2].partition("-")[0]) for marker in markers
        ]
        return {number: self._folder(number) for number in commit_numbers}

    def _place(self) -> Column:
        sort_key = (
            F.expr(self.order).cast("bigint") if self.order else F.xxhash64(*self.keys)
        )
        return F.coalesce(sort_key, F.lit(0)).alias("_place")

    def _parts(self, folder: str) -> list[DataFile]:
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -1 - len(self.partition_by)
        )
        df = self.spark.read.schema(to_ddl(self.columns)).parquet(folder)
        stats_df = df.groupBy(relative_path).agg(
            F.count("*"), F.min(self._place()), F.max(self._place())
        )
        return [DataFile(*row) for row in stats_df.collect()]

    def _read(self, commit: Commit) -> DataFrame:
        if not commit.parts:
            return create_empty_df(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", commit.folder
        )
        paths = [f"{commit.folder}/{file.name}" for file in commit.parts]
        return reader.parquet(*paths).selectExpr(*self.columns)

    def _overlay(self, commit_dfs: list[DataFrame]) -> DataFrame:
        if len(commit_dfs) <= 1 or self.append_only:
            return reduce(
                DataFrame.union,
                commit_dfs or [create_empty_df(self.spark, self.columns)],
            )
        base_df, *delta_dfs = commit_dfs
        versioned_dfs = [
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(delta_dfs)
        ]
        changed_df = reduce(DataFrame.unionByName, versioned_dfs)
        unchanged_df = base_df.join(
            changed_df.select(*self.keys), list(self.keys), "left_anti"
        )
        if len(delta_dfs) > 1:
            latest_row = F.max_by(F.struct(*self.columns), "_layer").alias("row")
            changed_df = changed_df.groupBy(*self.keys).agg(latest_row).select("row.*")
        return changed_df.select(*self.columns).unionByName(unchanged_df)


def _select_commits_to_compact(commits: list[Commit]) -> list[Commit]:
    """Return all commits starting at the first whose successors total at least half its rows."""
    for start, commit in enumerate(commits[:-1]):
        if commit.rows <= 2 * sum(later.rows for later in commits[start + 1 :]):
            return commits[start:]
    return []


def _prune_files(commits: list[Commit], sort_keys_df: DataFrame) -> list[Commit]:
    """Return the commits with only the files whose min/max range may contain a given sort key."""
    min_key = min(file.low for commit in commits for file in commit.parts)
    max_key = max(file.high for commit in commits for file in commit.parts)
    ranges = sorted(
        sort_keys_df.filter(F.col("_place").between(min_key, max_key))
        .groupBy(F.expr(f"_place DIV {(max_key - min_key) // SEARCH_RANGES + 1}"))
        .agg(F.min("_place").alias("low"), F.max("_place").alias("high"))
        .collect()
    )

    def overlaps_any_range(file: DataFile) -> bool:
        index = bisect_left(ranges, file.low, key=lambda key_range: key_range.high)
        return index < len(ranges) and ranges[index].low <= file.high

    return [
        commit._replace(parts=list(filter(overlaps_any_range, commit.parts)))
        for commit in commits
    ]
