"""Versioned tables stored as numbered, immutable Parquet folders.

A folder is visible only once its write is committed, so a job that fails midway leaves the previous
version readable, and replaying a step with the same version number is idempotent. Each table
assumes a single writer at a time. Superseded folders are left for the owner's retention policy.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator, Sequence
from itertools import chain, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, lit, pmod, xxhash64

from tagloom.frames import get_latest_rows, create_small_dataframe
from tagloom.schemas import Schema, conform_to_schema, to_ddl
from tagloom.sources.folders import Folder, writer_with_success_marker

MAX_PENDING_CHANGES = 16

_NUMBERED_FOLDER_PATTERN = re.compile("([0-9]+)-[0-9a-f]+")
_NUMBERS_PER_SHARD = 256
_N_TIERS = 4
# Rewrite the base snapshot only when pending changes reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25
_MAX_BUCKETS = 4096


class NumberedFolders:
    """Subfolders named with a version number and a random suffix, so that writes never collide.

    With ``shelved``, they are sharded into one parent folder per range of numbers. This keeps the
    directory listings needed to find the latest version short, however many versions exist.
    """

    def __init__(
        self, parent: Folder, last_table: str = ".", shelved: bool = False
    ) -> None:
        self._parent = parent
        self._last_table = last_table
        self._shelved = shelved

    def begun(self) -> Iterator[tuple[int, Folder]]:
        """Yield ``(number, folder)`` for every folder, committed or not, in descending order."""
        shards = (
            [self._parent / name for name in self._parent.names()]
            if self._shelved
            else [self._parent]
        )
        for shard in reversed(shards):
            for match in filter(
                None, map(_NUMBERED_FOLDER_PATTERN.fullmatch, reversed(shard.names()))
            ):
                yield int(match[1]), shard / match[0]

    def finished(self, max_version: int | None = None) -> Iterator[tuple[int, Folder]]:
        """Yield ``(number, folder)`` for each folder whose last table has been committed."""
        for number, folder in self.begun():
            if (max_version is None or number <= max_version) and (
                folder / self._last_table
            ).is_committed():
                yield number, folder

    def new(self, number: int) -> Folder:
        shard = (
            self._parent / f"{number // _NUMBERS_PER_SHARD:08d}"
            if self._shelved
            else self._parent
        )
        return shard / f"{number:010d}-{secrets.token_hex(4)}"


class Snapshots:
    """A table that stores a full snapshot on every write."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folders = NumberedFolders(Folder(spark, path), shelved=True)

    def latest(self, max_version: int | None = None) -> int | None:
        """Return the latest committed version number, no higher than ``max_version`` if given."""
        return next((number for number, _ in self._folders.finished(max_version)), None)

    def write(
        self, number: int, df: DataFrame, partition_expr: Column | None = None
    ) -> None:
        """Write a snapshot, optionally partitioned by ``partition_expr``, unless the version exists.

        The DataFrame is evaluated either way, because a replayed micro-batch commits its state only
        when it is fully consumed.
        """
        df = conform_to_schema(df, self._schema)
        if self.latest(number) == number:
            df.write.format("noop").mode("append").save()
        elif partition_expr is None:
            writer_with_success_marker(df).parquet(self._folders.new(number).path)
        else:
            partitioned_df = df.withColumn("part", partition_expr).repartition("part")
            writer_with_success_marker(partitioned_df).parquet(
                self._folders.new(number).path, partitionBy="part"
            )

    def append(self, df: DataFrame) -> None:
        """Write a snapshot with the next version number."""
        self.write((self.latest() or 0) + 1, df)

    def read(self, max_version: int | None = None) -> DataFrame:
        """Read the snapshot selected by ``latest``."""
        return self.scan([self.folder(max_version)]).drop("_source")

    def folder(self, max_version: int | None = None) -> Folder:
        """Return the folder of the snapshot selected by ``latest``."""
        for _, folder in self._folders.finished(max_version):
            return folder
        raise FileNotFoundError(f"{self._path} holds no finished snapshot")

    def between(
        self, after_version: int, max_version: int | None = None
    ) -> dict[int, Folder]:
        """Return the snapshot folders in the range ``(after_version, max_version]``, keyed by version."""
        return dict(
            takewhile(
                lambda entry: entry[0] > after_version,
                self._folders.finished(max_version),
            )
        )

    def read_all(self) -> DataFrame:
        """Read the rows of all snapshots."""
        return self.scan(list(self.between(-1).values())).drop("_source")

    def scan(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the given folders in a single scan, adding each row's folder name as ``_source``."""
        if not folders:
            return create_small_dataframe(
                self._spark, [], {**self._schema, "_source": "string"}
            )
        df = self._spark.read.schema(to_ddl(self._schema)).parquet(
            *(folder.path for folder in folders)
        )
        return df.select(
            *self._schema, expr("split_part(_metadata.file_path, '/', -2) AS _source")
        )


class KeyedTable:
    """A large merge-on-read table with upserts and deletes, whose write cost scales with the change.

    Each change set is stored separately and applied at read time. Reads join the base snapshot
    only to the changed keys, which Spark broadcasts when there are few enough of them.
    Every ``max_pending`` change sets are compacted into one in the next tier, so few stay pending.
    They are compacted into a new base snapshot only once they are large relative to it.

    With ``bucket_rows``, the base is hash-partitioned by key into buckets of about that many rows,
    and ``look_up`` reads only the buckets it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str] = ("id",),
        max_pending: int = MAX_PENDING_CHANGES,
        bucket_rows: int | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._max_pending = max_pending
        self._bucket_rows = bucket_rows
        self._bases = Snapshots(spark, f"{path}/base", schema)
        change_schema = {**schema, "is_deleted": "boolean"}
        self._tiers = [
            Snapshots(spark, f"{path}/changes-{tier}", change_schema)
            for tier in range(_N_TIERS)
        ]
        self._changes = self._tiers[0]

    def exists(self) -> bool:
        return self._bases.latest() is not None

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table at version 0, from ``df`` or empty. Do nothing if it already exists."""
        if not self.exists():
            initial_df = (
                create_small_dataframe(self._spark, [], self._schema)
                if df is None
                else df
            )
            self._write_base(0, initial_df)

    def state(self) -> int:
        """Return the version number of the latest change, or 0 for a new table."""
        return max(self._changes.latest() or 0, self._folded())

    def apply(self, changes: DataFrame, number: int | None = None) -> None:
        """Upsert one row per key, or delete it where ``is_deleted``. Reusing a ``number`` is a no-op."""
        number = self.state() + 1 if number is None else number
        if "is_deleted" not in changes.columns:
            changes = changes.withColumn("is_deleted", lit(False))
        self._changes.write(number, changes)
        self._compact(number)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._with_pending(self._bases.read(version), version)

    def look_up(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows that match ``keys`` as of ``version``, defaulting to the latest."""
        keys, base = keys.select(*self._key), self._bases.folder(version)
        folders = [base]
        if buckets := {
            name.removeprefix("part=")
            for name in base.names()
            if name.startswith("part=")
        }:
            n_buckets = int(min(buckets).partition("of")[2])
            required_buckets = {
                bucket
                for (bucket,) in keys.select(self._bucket(n_buckets))
                .distinct()
                .collect()
            }
            folders = [
                base / f"part={bucket}" for bucket in sorted(required_buckets & buckets)
            ]
        df = self._with_pending(self._bases.scan(folders).drop("_source"), version)
        return df.join(keys, self._key, "left_semi")

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows unchanged since ``version``, and the before and after images of changed rows."""
        keys, upserts = self._net_changes(list(self._changes.between(version).values()))
        unchanged_df = self.read(version).join(keys, self._key, "left_anti")
        return unchanged_df, self.look_up(keys, version), upserts

    def _folded(self, version: int | None = None) -> int:
        """Return the number of the last change compacted into the base snapshot as of ``version``."""
        base_version = self._bases.latest(version)
        if base_version is None:
            raise FileNotFoundError(f"the table {self._path} has not been created")
        return base_version

    def _bucket(self, n_buckets: int) -> Column:
        return format_string(
            f"%dof{n_buckets}", pmod(xxhash64(*self._key), lit(n_buckets))
        )

    def _write_base(self, number: int, df: DataFrame) -> None:
        n_buckets = (
            min(df.count() // self._bucket_rows, _MAX_BUCKETS)
            if self._bucket_rows
            else 0
        )
        self._bases.write(
            number, df, self._bucket(n_buckets) if n_buckets > 1 else None
        )

    def _pending(self, version: int | None) -> list[list[Folder]]:
        """Return each tier's change sets that are not yet compacted into the base or a higher tier."""
        compacted_version = self._folded(version)
        pending = []
        for tier in reversed(self._tiers):
            change_sets = tier.between(compacted_version, version)
            compacted_version = max(change_sets, default=compacted_version)
            pending.insert(0, list(change_sets.values()))
        return pending

    def _compact(self, number: int) -> None:
        for tier in range(_N_TIERS):
            pending = self._pending(number)
            if len(pending[tier]) < self._max_pending:
                return
            changed_bytes = sum(folder.n_bytes() for folder in chain(*pending))
            if (
                tier == _N_TIERS - 1
                or changed_bytes
                >= _COMPACTION_THRESHOLD * self._bases.folder(number).n_bytes()
            ):
                self._write_base(number, self.read(number))
            else:
                self._tiers[tier + 1].write(number, self._merged(pending[tier]))

    def _with_pending(self, base_df: DataFrame, version: int | None) -> DataFrame:
        if not (pending := list(chain(*self._pending(version)))):
            return base_df
        keys, upserts = self._net_changes(pending)
        return (
            base_df.join(keys, self._key, "left_anti")
            .select(*self._schema)
            .union(upserts)
        )

    def _merged(self, change_sets: Sequence[Folder]) -> DataFrame:
        changes = self._changes.scan(change_sets)
        return (
            get_latest_rows(changes, self._key, ["_source"])
            if len(change_sets) > 1
            else changes
        )

    def _net_changes(
        self, change_sets: Sequence[Folder]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the keys affected by the change sets and the net upserts for those keys."""
        upserts = (
            self._merged(change_sets).filter("NOT is_deleted").select(*self._schema)
        )
        return self._changes.scan(change_sets).select(*self._key), upserts
