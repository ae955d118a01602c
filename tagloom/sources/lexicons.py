"""Build the English stop word and verb tables, and load stored lexicons."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas
from tagloom.frames import create_small_dataframe
from tagloom.functions.lemmas import Lexicon, LexiconTables
from tagloom.sources.tables import read_table, table_path, write_table

# Several times the size of a full English lexicon. Size depends on the language, not on data volume.
MAX_LEXICON_ROWS = 100_000

# Tokens produced by splitting English contractions at the apostrophe.
_CONTRACTION_FRAGMENTS = """
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma
    mightn mustn needn shan shouldn wasn weren won wouldn""".split()


def lexicon_entries(tables: LexiconTables) -> DataFrame:
    """Union the lexicon tables. ``kind`` is stop, verb or irregular; only irregular rows have a ``lemma``."""
    return (
        tables.stop_words.selectExpr("'stop' AS kind", "word", "string(NULL) AS lemma")
        .union(tables.verbs.selectExpr("'verb'", "lemma", "NULL"))
        .union(tables.irregular_verbs.selectExpr("'irregular'", "form", "lemma"))
    )


def collect_lexicon(
    stop_words: DataFrame,
    verbs: DataFrame,
    irregular_verbs: DataFrame,
    max_rows: int = MAX_LEXICON_ROWS,
) -> Lexicon | LexiconTables:
    """Collect the three lexicon tables into sets that fit in each task's memory.

    Above ``max_rows`` distinct rows, return the DataFrames instead, so text is normalized with joins.
    """
    tables = LexiconTables(stop_words, verbs, irregular_verbs)
    entries = lexicon_entries(tables).distinct().take(max_rows + 1)
    if len(entries) > max_rows:
        return tables
    return Lexicon(
        stop_words=frozenset(word for kind, word, _ in entries if kind == "stop"),
        verbs=frozenset(word for kind, word, _ in entries if kind == "verb"),
        irregular_verbs=frozenset(
            entry[1:] for entry in entries if entry.kind == "irregular"
        ),
    )


def load_lexicon(spark: SparkSession, folder: str) -> Lexicon | LexiconTables:
    """Load the lexicon from the ``stop_words``, ``verbs`` and ``irregular_verbs`` tables in a folder."""
    table_names = ("stop_words", "verbs", "irregular_verbs")
    return collect_lexicon(*(read_table(spark, folder, name) for name in table_names))


def english_stop_words() -> list[str]:
    """Return MLlib's English stop words, with contractions replaced by their fragments."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return words[: words.index("now") + 1] + _CONTRACTION_FRAGMENTS


def read_wordnet(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read verbs and irregular forms from WordNet's ``index.verb`` and ``verb.exc``."""

    def read_entries(file_name: str) -> DataFrame:
        # Skip the licence header, whose lines start with a space.
        lines_df = spark.read.text(f"{folder}/{file_name}").filter(
            "value RLIKE '^[^ ]'"
        )
        return lines_df.selectExpr("split(trim(value), ' +') AS words")

    lemma_expr = "explode(slice(words, 2, size(words))) AS lemma"
    verbs = read_entries("index.verb").selectExpr("words[0] AS lemma")
    return verbs, read_entries("verb.exc").selectExpr("words[0] AS form", lemma_expr)


def import_english_lexicon(
    spark: SparkSession,
    folder: str,
    verbs: DataFrame | None = None,
    irregular_verbs: DataFrame | None = None,
) -> LexiconTables:
    """Write the English stop words and the given verb tables to a new folder, and return the stored tables.

    Rows are deduplicated without normalizing spelling, and rows with nulls are dropped. An omitted
    table is written empty. A lexicon with only stop words is valid but performs no lemmatization.
    """

    def write_entries(name: str, df: DataFrame | None) -> DataFrame:
        schema = schemas.TABLES[name]
        entries_df = (
            create_small_dataframe(spark, [], schema)
            if df is None
            else schemas.conform_to_schema(df, schema)
        )
        return write_table(entries_df.dropna().distinct(), table_path(folder, name))

    stop_words = create_small_dataframe(
        spark, zip(english_stop_words()), schemas.TABLES["stop_words"]
    )
    return LexiconTables(
        *map(write_entries, LexiconTables._fields, (stop_words, verbs, irregular_verbs))
    )
