"""Versioned storage with atomic overwrites and appends.

Each write goes to a new subfolder and is committed by creating an empty marker file of the same
name in `_finished`. Nothing is modified in place, so an interrupted write leaves the previous
snapshot readable. Concurrent writers to the same folder are not supported.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.sources.filesystem import list_folder_names, touch
from mailwinnow.sources.tables import create_small_table

# Version kinds: a full snapshot, a delta, or all deltas compacted since a version (e.g. "since8").
FULL, CHANGES, SINCE = "full", "changes", "since"

# Compaction fan-in: the number of similarly sized appended parts that are merged into one.
_MERGED_PARTS = 4


class Version(NamedTuple):
    """A committed write."""

    number: int
    kind: str
    path: str

    @property
    def first(self) -> int:
        """The earliest version number that this version covers."""
        if self.kind == CHANGES:
            return self.number
        return 0 if self.kind == FULL else int(self.kind.removeprefix(SINCE))


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions of a model, a table or any other result."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        committed = []
        for name in list_folder_names(self.spark, f"{self.path}/_finished"):
            number, kind, _ = name.split("-")
            committed.append(Version(int(number), kind, f"{self.path}/{name}"))
        return sorted(committed)

    def current(self, before: int | None = None) -> list[Version]:
        """Return the versions in the current snapshot, or the one preceding version `before`."""
        active_versions = []
        for version in reversed(self.versions()):
            if before is None or version.number < before:
                active_versions.append(version)
                before = version.first
        return active_versions[::-1]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        return self._require_current()[-1].path

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which a retention policy can expire."""
        return [
            version.path
            for version in sorted(set(self.versions()) - set(self.current()))
        ]

    def publish(
        self,
        write_fn: Callable[[str], object],
        number: int | None = None,
        kind: str = FULL,
    ) -> str:
        """Call `write_fn` with a new version path, commit the version and return its path.

        The write is skipped if `number` is already committed, which makes retrying a streaming
        batch idempotent.
        """
        committed_paths = {version.number: version.path for version in self.versions()}
        if number is None:
            number = max(committed_paths, default=-1) + 1
        if number in committed_paths:
            return committed_paths[number]
        name = f"{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.path}/{name}")
        touch(self.spark, f"{self.path}/_finished/{name}")
        return f"{self.path}/{name}"

    def _require_current(self, before: int | None = None) -> list[Version]:
        versions = self.current(before)
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return versions


@dataclass(frozen=True)
class StoredTable(VersionedFolder):
    """A versioned Parquet table that supports overwrites and appends.

    If `sorted_by` is set, files are sorted by that column so that filters on it can skip most
    Parquet pages.
    """

    sorted_by: str | None = field(default=None, kw_only=True)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version `before`."""
        return self.spark.read.parquet(*[v.path for v in self._require_current(before)])

    def read_or_empty(self, schema: str, before: int | None = None) -> DataFrame:
        """Like `read`, but return an empty DataFrame with `schema` if there is no version yet."""
        return (
            self.read(before)
            if self.current(before)
            else create_small_table(self.spark, [], schema)
        )

    def replace(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return them read back from storage."""
        return self.spark.read.schema(rows.schema).parquet(
            self._write(rows, number, FULL)
        )

    def append(
        self,
        rows: DataFrame,
        number: int | None = None,
        compaction_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows with size-tiered compaction.

        Once enough recent parts of similar size accumulate, they are merged with the new rows.
        The part count and write amplification therefore grow logarithmically with the number of
        appends. `compaction_filter` selects which rows to retain from the compacted parts.
        """
        versions, to_compact, n_writes = self.current(), [], 1
        while len(candidates := versions[1 - _MERGED_PARTS :]) == _MERGED_PARTS - 1:
            if (
                candidates[0].kind == FULL
                or candidates[0].number - candidates[0].first >= n_writes
            ):
                break
            versions, to_compact = versions[: -len(candidates)], candidates + to_compact
            n_writes *= _MERGED_PARTS
        if to_compact:
            existing_rows = self.spark.read.parquet(
                *[version.path for version in to_compact]
            )
            rows = compaction_filter(existing_rows).unionByName(rows)
            rows = rows if self.sorted_by else rows.hint("rebalance")
        self._write(
            rows, number, f"{SINCE}{to_compact[0].first}" if to_compact else CHANGES
        )

    def _write(self, rows: DataFrame, number: int | None, kind: str) -> str:
        """Write a version. Deltas sort within partitions; only larger writes justify a shuffle."""
        if self.sorted_by:
            rows = (rows.sortWithinPartitions if kind == CHANGES else rows.orderBy)(
                self.sorted_by
            )
        return self.publish(rows.write.parquet, number, kind)


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A merge-on-read table with a unique, non-null key. Newer rows replace older ones.

    An upsert writes only the changed rows. The table is fully compacted once it reaches
    `max_versions` parts, which bounds read amplification.
    """

    key: str
    max_versions: int = 32

    def read(self, before: int | None = None) -> DataFrame:
        return self._newest(self._parts(self._require_current(before)))

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        versions = self.current()
        if len(versions) < self.max_versions:
            self._write(rows, number, CHANGES)
        else:
            self.replace(self._newest([*self._parts(versions), rows]), number)

    def _parts(self, versions: list[Version]) -> list[DataFrame]:
        base = self.spark.read.parquet(versions[0].path)
        return [
            base,
            *(
                self.spark.read.schema(base.schema).parquet(v.path)
                for v in versions[1:]
            ),
        ]

    def _newest(self, parts: list[DataFrame]) -> DataFrame:
        base, *deltas = parts
        if not deltas:
            return base
        changes = reduce(
            DataFrame.unionByName,
            (
                delta.withColumn("_part", F.lit(index))
                for index, delta in enumerate(deltas)
            ),
        )
        latest_changes = changes.groupBy(self.key).agg(
            F.max_by(F.struct(*base.columns), "_part").alias("_row")
        )
        unchanged = base.join(changes.select(self.key), self.key, "left_anti")
        return latest_changes.select("_row.*").unionByName(unchanged)
