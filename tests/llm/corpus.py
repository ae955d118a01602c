"""Small test corpora. All texts are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score predicted kept digest content count salt node root row row_key length offset start ids "
    "sequence_id tie line site n_lines n_removed line_hash label fold features item_id contaminated"
).split()


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(n_words))


def word(word_id):
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[position % 5]
        for position, digit in enumerate(str(word_id))
    )


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate rows and a duplicate id."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, generate_text("no id", 30)),
        (None, None),
        (4, generate_text("twice", 30)),
        (4, generate_text("twice", 30)),
        (5, generate_text("one version", 30)),
        (5, generate_text("another version", 30)),
        (6, generate_text("long", 150_000)),
        (-7, "x" * 20_000),
        (2**62, "naïve 世界 🙂 a b"),
    ]


def documents(spark, rows, clashing=False):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else None, None) for row in rows
    ]
    df = spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)
    return (
        df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else df
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
