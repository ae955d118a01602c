"""Table access for a data directory, and the parameters shared by the named queries."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagloom.frames import rebalance_scan
from tagloom.functions.lemmas import Lexicon
from tagloom.model import TagModel
from tagloom.operators.documents import prepare_text
from tagloom.operators.extract import is_selected
from tagloom.operators.labels import choose_labels, keep_top_tags
from tagloom.parallel import run_concurrently
from tagloom.settings import Selection, TrainingSettings
from tagloom.sources.lexicons import load_lexicon
from tagloom.sources.model_store import ModelStore
from tagloom.sources.scratch import create_scratch_folder
from tagloom.sources.tables import Source, read_table, table_path

# The questions table is a snapshot as of the first date; the update feed extends to the second.
SELECTION = Selection(as_of=date(2024, 1, 31))
LATER_SELECTION = Selection(as_of=date(2024, 2, 29))
VERSION = SELECTION.as_of.isoformat()
SETTINGS = TrainingSettings()
STAGING_PREFIX = "query-result"


class Dataset:
    """A directory with one Parquet table per name in ``schemas.TABLES``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.store = ModelStore(spark, folder)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def texts(self, name: str) -> DataFrame:
        """Read a table and rebalance its partitions for text processing."""
        return rebalance_scan(self.table(name))

    def source(self, name: str) -> Source:
        return Source(table_path(self.folder, name))

    def selected(self) -> DataFrame:
        """Return the raw questions that pass the recency, answer count and score filters."""
        return self.table("questions").filter(is_selected(SELECTION))

    def selected_texts(self) -> DataFrame:
        return rebalance_scan(self.selected())

    def labelled(self) -> DataFrame:
        """Return the selected questions that have a label, with ``tags`` as their label array."""
        return keep_top_tags(self.selected(), self.labels)

    def examples(self) -> DataFrame:
        """Return the labelled questions with their normalized ``text`` and ``terms``."""
        labelled, lexicon = run_concurrently(
            self.spark, [self.labelled, lambda: self.lexicon]
        )
        return prepare_text(rebalance_scan(labelled), lexicon)

    def lexicon_and_model(self) -> tuple[Lexicon, TagModel]:
        """Load the lexicon and model for scoring concurrently."""
        lexicon, model = run_concurrently(
            self.spark, [lambda: self.lexicon, lambda: self.model]
        )
        return lexicon, model

    def new_store(self) -> ModelStore:
        """Create an empty model store in a scratch directory."""
        return ModelStore(self.spark, create_scratch_folder(self.spark, "models"))

    def copy_of_store(self) -> ModelStore:
        """Copy the model tables to a scratch store that new versions can be published to."""
        scratch_store = self.new_store()
        scratch_store.import_tables(self.store.tables())
        return scratch_store

    @cached_property
    def labels(self) -> list[str]:
        return choose_labels(self.selected(), SETTINGS.n_labels)

    @cached_property
    def lexicon(self) -> Lexicon:
        return load_lexicon(self.spark, self.folder)

    @cached_property
    def model(self) -> TagModel:
        """The deployed model, which is the latest complete version."""
        return self.store.load()
