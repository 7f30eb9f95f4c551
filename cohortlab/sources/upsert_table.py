"""A merge-on-read Parquet table with one current row per key, supporting upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.relational import (
    latest_per_key,
    hint_sort_merge_join,
    union_all,
)
from cohortlab.runtime.bounded import create_local_dataframe
from cohortlab.sources import folders
from cohortlab.sources.artifacts import read_json, write_json, write_table

BUCKET = "key_bucket"
BUCKETS = 16

# Fully compact a bucket once its deltas exceed this fraction of its base size. Until then, a bucket with too many
# parts only has its deltas compacted into one.
MAX_PENDING_SHARE = 0.25
MAX_PENDING_PARTS = 16

# Broadcast deltas only up to this size on disk; they are dozens of times larger in memory.
MAX_BROADCAST_FILE_BYTES = 2**19


class BucketPart(NamedTuple):
    """The directory and size in bytes of the data written to one bucket by one version."""

    folder: str
    size: int


class TableSnapshot(NamedTuple):
    """A table version, listing each bucket's base part followed by its deltas."""

    version: int
    columns: str
    buckets: list[list[BucketPart]]


@dataclass(frozen=True)
class UpsertTable:
    """A table stored at ``path`` and hash-bucketed by a non-null ``key``.

    The current row for a key is the last one sorted by ``order`` (nulls first), with the ``summed`` columns totaled
    across all its rows. Each version writes a new directory, then commits the active parts to ``log``. Committed
    files are immutable, so an interrupted job leaves the table unchanged. Concurrent writers are not supported.

    The first write fixes the number of ``buckets``. More buckets mean smaller compactions but more files.
    """

    spark: SparkSession
    path: str
    key: str
    order: Sequence[str]
    summed: Sequence[str] = ()
    buckets: int = BUCKETS

    def exists(self) -> bool:
        return (
            folders.get_latest_completed_dir(self.spark, f"{self.path}/log") is not None
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, which must already be deduplicated by key."""
        if self.exists():
            raise FileExistsError(f"There already is a table at {self.path}")
        self._commit(rows, 0, [[]] * self.buckets)

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Commit ``changes_df`` as ``version`` (default: the next). No-op if the table has reached that version."""
        snapshot = (
            self._state()
            if self.exists()
            else TableSnapshot(-1, "", [[]] * self.buckets)
        )
        version = snapshot.version + 1 if version is None else version
        if version <= snapshot.version:
            return
        retained = [_get_retained_parts(parts) for parts in snapshot.buckets]
        if to_compact := [
            p
            for parts, kept in zip(snapshot.buckets, retained, strict=True)
            for p in parts[len(kept) :]
        ]:
            changes_df = changes_df.unionByName(self._read(snapshot, to_compact))
        self._commit(self._merge(changes_df), version, retained)

    def read(self) -> DataFrame:
        """Return the current row per key. Each base is fully scanned once and joined only if it has deltas."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        snapshot = self._state()
        compacted_df = self._read(
            snapshot, (parts[0] for parts in snapshot.buckets if len(parts) == 1)
        )
        if not (
            changed_buckets := [parts for parts in snapshot.buckets if len(parts) > 1]
        ):
            return compacted_df
        base_df = self._read(snapshot, (parts[0] for parts in changed_buckets))
        delta_parts = [part for parts in changed_buckets for part in parts[1:]]
        changes_df = self._read(snapshot, delta_parts)
        if any(len(parts) > 2 for parts in changed_buckets):
            changes_df = self._merge(changes_df)
        inserts_df = changes_df.join(
            hint_sort_merge_join(base_df.select(self.key)), self.key, "left_anti"
        )
        if sum(part.size for part in delta_parts) > MAX_BROADCAST_FILE_BYTES:
            changes_df = hint_sort_merge_join(changes_df)
        return union_all([compacted_df, self._updated(base_df, changes_df), inserts_df])

    def superseded(self) -> list[str]:
        """List version directories the latest snapshot no longer references, for the caller to archive or delete."""
        active_versions = {
            part.folder.partition("/")[0]
            for parts in self._state().buckets
            for part in parts
        }
        versions = folders.list_completed_dirs(self.spark, f"{self.path}/log")
        return [
            f"{self.path}/{name}" for name in versions if name not in active_versions
        ]

    def _merge(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(
            rows, [self.key], self.order, **{name: F.sum(name) for name in self.summed}
        )

    def _updated(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        old, new = F.col("old"), F.col("new")
        joined_df = base_df.select(
            self.key, F.struct(*base_df.columns).alias("old")
        ).join(
            changes_df.select(self.key, F.struct(*base_df.columns).alias("new")),
            self.key,
            "left",
        )
        old_order, new_order = (
            F.struct(*(row[name] for name in self.order)) for row in (old, new)
        )
        latest = (
            F.when(new.isNotNull() & (new_order >= old_order), new)
            .otherwise(old)
            .alias("winner")
        )
        sums = [
            (old[name] + F.zeroifnull(new[name])).alias(name) for name in self.summed
        ]
        columns = (
            name if name in self.summed else f"winner.{name}"
            for name in base_df.columns
        )
        return joined_df.select(latest, *sums).select(*columns)

    def _state(self) -> TableSnapshot:
        version_dir = folders.get_latest_completed_dir(self.spark, f"{self.path}/log")
        schema_ddl, buckets = read_json(self.spark, f"{self.path}/log/{version_dir}")
        return TableSnapshot(
            int(version_dir),
            schema_ddl,
            [[BucketPart(*part) for part in parts] for parts in buckets],
        )

    def _read(self, snapshot: TableSnapshot, parts: Iterable[BucketPart]) -> DataFrame:
        if paths := [f"{self.path}/{part.folder}" for part in parts]:
            return self.spark.read.schema(snapshot.columns).parquet(*paths)
        return create_local_dataframe(self.spark, [], snapshot.columns)

    def _commit(
        self, rows: DataFrame, version: int, kept: list[list[BucketPart]]
    ) -> None:
        dirname = f"{version:010d}"
        write_table(
            rows.withColumn(BUCKET, F.pmod(F.hash(self.key), len(kept))),
            f"{self.path}/{dirname}",
            [BUCKET],
        )
        buckets = [list(parts) for parts in kept]
        for bucket_id, parts in enumerate(buckets):
            bucket_dir = f"{dirname}/{BUCKET}={bucket_id}"
            if folders.exists(self.spark, f"{self.path}/{bucket_dir}"):
                parts.append(
                    BucketPart(
                        bucket_dir,
                        folders.size_in_bytes(self.spark, f"{self.path}/{bucket_dir}"),
                    )
                )
        schema_ddl = ", ".join(
            f"{column} {sql_type}" for column, sql_type in rows.dtypes
        )
        write_json(self.spark, [schema_ddl, buckets], f"{self.path}/log/{dirname}")


def _get_retained_parts(parts: list[BucketPart]) -> list[BucketPart]:
    """Return the leading parts of a bucket that the next version will not compact."""
    if (
        parts
        and sum(part.size for part in parts[1:]) > MAX_PENDING_SHARE * parts[0].size
    ):
        return []
    return parts[:1] if len(parts) > MAX_PENDING_PARTS else parts
