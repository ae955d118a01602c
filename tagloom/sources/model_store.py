"""File-based store for versioned models.

The root folder may contain the three model tables, with any number of versions. Each save writes its
own three tables to ``versions/<version>/<attempt>``. Nothing is overwritten, and the labels table is
written last to commit the save, so an interrupted save is never treated as a complete model.
Saving an existing version supersedes it only once the new attempt is committed.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tagloom import schemas
from tagloom.frames import create_small_dataframe, union_parts
from tagloom.functions.arrays import sql_is_in
from tagloom.model import ModelTables, TagModel, Vocabulary
from tagloom.parallel import run_concurrently
from tagloom.settings import MAX_WEIGHTS
from tagloom.sources.folders import Folder, writer_with_success_marker
from tagloom.sources.snapshots import NumberedFolders
from tagloom.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

_TABLE_NAMES = _VOCABULARY, _LABELS, _WEIGHTS = (
    "model_vocabulary",
    "model_labels",
    "model_weights",
)
_REPORT = "training_report"
# Limits query plan size, which grows with each model applied.
_MAX_MODELS_AT_ONCE = 8
_VERSION_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.+-]*")


class ModelError(RuntimeError):
    """Raised when the store cannot load or save a model."""


def count_rows_by_version(tables: ModelTables) -> DataFrame:
    """Count each table's rows per version, and flag versions present in all three as complete."""
    combined_df = union_parts(
        df.selectExpr("model_version", f"{table_index} AS part")
        for table_index, df in enumerate(tables)
    )
    return combined_df.groupBy("model_version").agg(
        expr("count_if(part = 0) AS n_terms"),
        expr("count_if(part = 1) AS n_labels"),
        expr("count_if(part = 2) AS n_weight_rows"),
        expr("any(part = 0) AND any(part = 1) AND any(part = 2) AS is_complete"),
    )


def list_versions(tables: ModelTables) -> DataFrame:
    """Return each version's row counts and ``role``: current, previous, older or incomplete."""
    rank_expr = (
        "row_number() OVER (PARTITION BY is_complete ORDER BY model_version DESC)"
    )
    role_expr = """CASE WHEN NOT is_complete THEN 'incomplete'
        WHEN age = 1 THEN 'current' WHEN age = 2 THEN 'previous' ELSE 'older' END"""
    ranked_df = count_rows_by_version(tables).withColumn("age", expr(rank_expr))
    return ranked_df.withColumn("role", expr(role_expr)).drop("age", "is_complete")


class _ModelTables:
    """Reads and writes the three model tables in a folder. Reads reflect the state at first access."""

    def __init__(self, folder: Folder) -> None:
        self._spark = folder.spark
        self._path = folder.path

    @cached_property
    def tables(self) -> ModelTables:
        return ModelTables(*map(self._read, _TABLE_NAMES))

    @cached_property
    def complete(self) -> dict[str, Row]:
        """Row counts for each version present in all three tables."""
        if not self._has(_LABELS):
            return {}
        counts_df = count_rows_by_version(self.tables).filter("is_complete")
        return {row.model_version: row for row in counts_df.collect()}

    def report(self) -> DataFrame | None:
        path = table_path(self._path, _REPORT)
        return self._spark.read.parquet(path) if self._has(_REPORT) else None

    def write(self, tables: ModelTables) -> None:
        pre_commit_tables = {_VOCABULARY: tables.vocabulary, _WEIGHTS: tables.weights}
        run_concurrently(
            self._spark,
            [partial(self._write, *entry) for entry in pre_commit_tables.items()],
        )
        self.finish(tables.labels)

    def append(self, tables: dict[str, DataFrame]) -> None:
        run_concurrently(
            self._spark,
            [partial(self._write, *entry, "append") for entry in tables.items()],
        )

    def finish(self, labels_df: DataFrame) -> None:
        # The table is small (one row per label); write a single file so that it appears atomically.
        self._write(_LABELS, labels_df.coalesce(1))

    def load(self, version: str, label_range: range) -> TagModel:
        """Load a model containing only the version's labels in ``label_range``."""
        range_filter = (
            f"label_index >= {label_range.start} AND label_index < {label_range.stop}"
        )
        vocabulary_df, *per_label_dfs = self.tables.only(version)
        filtered_dfs = [
            vocabulary_df,
            *(df.filter(range_filter) for df in per_label_dfs),
        ]
        terms, labels, weights = run_concurrently(
            self._spark, [df.toArrow for df in filtered_dfs]
        )
        labels = labels.sort_by("label_index")
        weights = weights.sort_by("label_index")
        weight_vectors = weights["weights"].combine_chunks()
        if not (
            sorted(terms["term_index"].to_pylist()) == list(range(len(terms)))
            and labels["label_index"].to_pylist() == list(label_range)
            and weights["label_index"].to_pylist() == list(label_range)
            and set(weight_vectors.value_lengths().to_pylist()) == {len(terms)}
        ):
            raise ModelError(f"the tables of version {version} do not fit together")
        return TagModel(
            version,
            Vocabulary.from_arrow(terms),
            labels["tag"].to_pylist(),
            weight_vectors.flatten().to_numpy().reshape(len(labels), len(terms)),
            labels["intercept"].to_numpy(),
        )

    def _has(self, name: str) -> bool:
        return Folder(self._spark, table_path(self._path, name)).exists()

    def _read(self, name: str) -> DataFrame:
        if self._has(name):
            return read_table(self._spark, self._path, name)
        return create_small_dataframe(self._spark, [], schemas.TABLES[name])

    def _write(self, name: str, df: DataFrame, mode: str = "errorifexists") -> None:
        writer_with_success_marker(df).parquet(table_path(self._path, name), mode=mode)


class IncrementalModelWriter:
    """Writes a model version in batches of labels, so the full model never has to fit in memory."""

    def __init__(self, folder: Folder) -> None:
        self.n_labels = 0
        self._spark = folder.spark
        self._saved = _ModelTables(folder)
        self._labels: list[DataFrame] = []

    def add(self, shard: TagModel, report: DataFrame | None = None) -> None:
        """Append the next model shard and its optional training ``report``. All shards share a vocabulary."""
        if not (shard.labels and shard.vocabulary.terms):
            return
        vocabulary_df, labels_df, weights_df = shard.to_tables(
            self._spark, self.n_labels
        )
        to_append = {
            _VOCABULARY: None if self._labels else vocabulary_df,
            _WEIGHTS: weights_df,
            _REPORT: report,
        }
        self._saved.append(
            {name: df.coalesce(1) for name, df in to_append.items() if df is not None}
        )
        self._labels.append(labels_df)
        self.n_labels += len(shard.labels)

    def finish(self) -> None:
        if not self._labels:
            raise ModelError("a model without labels or without terms cannot be saved")
        self._saved.finish(union_parts(self._labels))


class ModelStore:
    """Saves and loads models. Versions are ordered lexicographically, so the greatest is the latest."""

    def __init__(
        self, spark: SparkSession, path: str, max_weights: int = MAX_WEIGHTS
    ) -> None:
        self.spark = spark
        self.path = path
        self.max_weights = max_weights
        self._saves = Folder(spark, path) / "versions"
        self._imported = _ModelTables(Folder(spark, path))

    def import_tables(self, tables: ModelTables) -> None:
        """Initialize the store with a copy of the three model tables."""
        self._imported = _ModelTables(Folder(self.spark, self.path))
        self._imported.write(tables)

    def save(self, model: TagModel, report: DataFrame | None = None) -> None:
        """Publish the model under its version, with an optional training ``report``."""
        with self.saving(model.version) as writer:
            writer.add(model, report)

    @contextmanager
    def saving(self, version: str) -> Iterator[IncrementalModelWriter]:
        """Yield a writer, and publish its output as ``version`` if the block exits without an error."""
        writer = IncrementalModelWriter(self.begin_attempt(version))
        yield writer
        writer.finish()
        logger.info("published version %s in %s", version, self.path)

    def copy_version(self, source: ModelStore, version: str | None = None) -> None:
        """Publish a version from another store, by default its latest. The copy runs on the executors."""
        version = version or source.newest_version()
        _ModelTables(self.begin_attempt(version)).write(source.version_tables(version))
        logger.info("copied version %s to %s", version, self.path)

    def begin_attempt(self, version: str) -> Folder:
        """Validate the version name and return a new folder for its next save attempt."""
        if not _VERSION_NAME.fullmatch(version):
            raise ModelError(
                f"a version may hold only letters, digits and _.+-, not {version!r}"
            )
        attempts = self._attempts(version)
        return attempts.new(
            1 + max((number for number, _ in attempts.begun()), default=0)
        )

    def versions(self) -> list[str]:
        """Return the complete versions, oldest first."""
        return sorted(self._newest_first())

    def newest_version(self, before: str | None = None) -> str:
        """Return the latest complete version, considering only those older than ``before`` if given."""
        for version in self._newest_first():
            if before is None or version < before:
                return version
        message_suffix = f" before {before}" if before else ""
        raise ModelError(f"{self.path} has no complete model version{message_suffix}")

    def load(self, version: str | None = None, before: str | None = None) -> TagModel:
        """Load a version, by default ``newest_version``, after checking its size against ``max_weights``."""
        version = version or self.newest_version(before)
        tables, (label_range, *remaining_ranges) = self._parts(version)
        if remaining_ranges:
            raise ModelError(
                f"version {version} has more than {self.max_weights} weights"
            )
        return tables.load(version, label_range)

    def load_in_parts(self, version: str | None = None) -> list[partial[TagModel]]:
        """Return loaders for a model of any size. Each loads one shard, covering a range of labels."""
        version = version or self.newest_version()
        tables, label_ranges = self._parts(version)
        return [
            partial(tables.load, version, label_range) for label_range in label_ranges
        ]

    def load_in_groups(self) -> list[partial[list[TagModel]]]:
        """Return loaders for all complete versions. Each loads as many models or shards as the limits allow."""
        groups = [[]]
        remaining_capacity = self.max_weights
        for version in self.versions():
            tables, label_ranges = self._parts(version)
            for label_range in label_ranges:
                n_weights = len(label_range) * tables.complete[version].n_terms
                if (
                    n_weights > remaining_capacity
                    or len(groups[-1]) == _MAX_MODELS_AT_ONCE
                ):
                    groups.append([])
                    remaining_capacity = self.max_weights
                groups[-1].append(partial(tables.load, version, label_range))
                remaining_capacity -= n_weights
        return [partial(run_concurrently, self.spark, loaders) for loaders in groups]

    def version_tables(self, version: str | None = None) -> ModelTables:
        """Return the tables of a complete version of any size, by default the latest."""
        version = version or self.newest_version()
        return self._holding(version).tables.only(version)

    def labels(self, version: str) -> list[str]:
        """Return the tags of a complete version of any size, ordered by label index."""
        return (
            self.version_tables(version)
            .labels.toArrow()
            .sort_by("label_index")["tag"]
            .to_pylist()
        )

    def report(self, version: str) -> DataFrame | None:
        """Return the training report saved with a version, if any."""
        committed = self._finished_save(version)
        return committed and committed.report()

    def tables(self) -> ModelTables:
        """Return the three tables across all versions, including partial output from uncommitted saves."""
        tables_by_version = {}
        for version in self._saves.names():
            attempts = [folder for _, folder in self._attempts(version).begun()]
            if committed := self._finished_save(version):
                tables_by_version[version] = committed.tables
            elif attempts and version not in self._imported.complete:
                uncommitted = _ModelTables(attempts[0]).tables
                tables_by_version[version] = uncommitted._replace(
                    labels=uncommitted.labels.filter("false")
                )
        not_superseded = f"NOT {sql_is_in('model_version', tables_by_version)}"
        imported_dfs = [df.filter(not_superseded) for df in self._imported.tables]
        return ModelTables(
            *map(union_parts, zip(imported_dfs, *tables_by_version.values()))
        )

    def _newest_first(self) -> Iterator[str]:
        imported_versions = self._imported.complete
        for version in sorted({*imported_versions, *self._saves.names()}, reverse=True):
            if version in imported_versions or self._finished_save(version):
                yield version

    def _attempts(self, version: str) -> NumberedFolders:
        return NumberedFolders(self._saves / version, f"{_LABELS}.parquet")

    def _finished_save(self, version: str) -> _ModelTables | None:
        return next(
            (_ModelTables(folder) for _, folder in self._attempts(version).finished()),
            None,
        )

    def _holding(self, version: str) -> _ModelTables:
        tables = self._finished_save(version) or self._imported
        if version not in tables.complete:
            raise ModelError(f"{self.path} has no complete model version {version}")
        return tables

    def _parts(self, version: str) -> tuple[_ModelTables, list[range]]:
        """Return the tables containing a version and its label ranges, each sized to fit ``max_weights``."""
        tables = self._holding(version)
        counts = tables.complete[version]
        labels_per_shard = self.max_weights // counts.n_terms
        if labels_per_shard == 0:
            raise ModelError(
                f"version {version} has more than {self.max_weights} terms"
            )
        label_indices = range(counts.n_labels)
        return tables, [
            label_indices[start : start + labels_per_shard]
            for start in label_indices[::labels_per_shard]
        ]
