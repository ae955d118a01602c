"""Builders for small test DataFrames. All questions, requests and models are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np

from tagloom import schemas
from tagloom.frames import create_small_dataframe
from tagloom.functions.lemmas import Lexicon
from tagloom.model import TagModel, Vocabulary
from tagloom.settings import Selection

SELECTION = Selection(as_of=date(2024, 1, 31))
LEXICON = Lexicon(
    stop_words=frozenset({"i", "be", "do", "the", "a", "re", "this", "Spark", "don't"}),
    verbs=frozenset(
        {"be", "do", "run", "try", "use", "us", "parse", "warn", "join", "saw", "see"}
    ),
    irregular_verbs=frozenset(
        {
            ("was", "be"),
            ("done", "do"),
            ("running", "run"),
            ("saw", "see"),
            ("joined", "lost"),
        }
    ),
)


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def table(spark, rows, schema):
    return create_small_dataframe(spark, rows, schema).repartition(3)


def apply(spark, column_fn, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = table(spark, list(enumerate(values)), {"position": "int", "value": data_type})
    results = dict(df.select("position", column_fn(df["value"])).collect())
    return [results[position] for position in range(len(values))]


def question(number, **values):
    defaults = dict(
        title="A title", body="<p>A body</p>", tags="sql", answer_count=1, score=4
    )
    return {"id": number, **defaults, "creation_date": utc(2024, 1, 1), **values}


def questions(spark, *rows):
    return table(spark, [tuple(row.values()) for row in rows], schemas.QUESTIONS)


def update(update_id, question_id, minute, is_deleted=False, **values):
    _, *payload = question(question_id, **values).values()
    payload = [None] * len(payload) if is_deleted else payload
    return (
        update_id,
        question_id,
        utc(2024, 2, 1) + timedelta(minutes=minute),
        is_deleted,
        *payload,
    )


def updates(spark, *rows):
    return table(spark, rows, schemas.QUESTION_UPDATES)


def make_request(number, text, hour=0):
    return number, utc(2024, 1, 20, hour, 30), json.dumps({"question": text})


def requests(spark, *rows):
    return table(spark, rows, schemas.TAG_REQUESTS)


def model(version="2023-10-31", strength=5.0):
    """Build a model that predicts ``java`` for "class" or "jvm", ``sql`` for "join" or "table", and never ``old``."""
    vocabulary = Vocabulary(
        ["class", "join", "jvm", "table"], np.ones(4, int), np.ones(4)
    )
    weights = strength * np.array([[0.0, 1, 0, 1], [1, 0, 1, 0], [0, 0, 0, 0]])
    intercepts = np.array([-2.0, -2.0, -np.inf])
    return TagModel(version, vocabulary, ["sql", "java", "old"], weights, intercepts)


def generate_corpus(size, seed=0):
    """Generate questions whose words correlate with their tags."""
    topics = {
        "sql": "join table index",
        "java": "class jvm maven",
        "c#": "linq dotnet async",
    }
    filler = "help error please works slow output thanks".split()
    rng = random.Random(seed)
    rows = []
    for question_id in range(size):
        tags = rng.sample(sorted(topics), rng.choice([1, 1, 2]))
        words = [word for tag in tags for word in rng.choices(topics[tag].split(), k=3)]
        body = f"<p>{' '.join(words + rng.choices(filler, k=3))}</p>"
        rows.append(
            question(
                question_id, title=rng.choice(filler), body=body, tags="|".join(tags)
            )
        )
    return rows
