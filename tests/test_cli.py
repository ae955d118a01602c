"""End-to-end CLI tests, from raw questions to predictions."""

import pytest

from tagloom.cli import main
from tagloom.jobs import upkeep
from tagloom.sources.generations import resolve_current_folder
from tagloom.sources.lexicons import load_lexicon
from tagloom.sources.model_store import ModelStore
from tagloom.streaming import predict, updates
from tests import samples
from tests.comparing import rows_of


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to a test path."""
    samples.questions(spark, *samples.generate_corpus(60)).write.parquet(
        str(tmp_path / "questions")
    )
    requests_df = samples.requests(
        spark, samples.make_request(1, "Maven class on the JVM")
    )
    requests_df.write.json(str(tmp_path / "requests"))
    updates_df = samples.updates(
        spark, samples.update(1, 60, 0, body="jvm", tags="java")
    )
    updates_df.write.parquet(str(tmp_path / "updates"))

    def run_command(command):
        path_aliases = {"@lexicon": data_dir}
        main(
            [
                path_aliases.get(arg, arg.replace("@", f"{tmp_path}/"))
                for arg in command.split()
            ]
        )

    return run_command


MODEL_ARGS = "--lexicon @lexicon --models @models"
SELECTION_ARGS = "--questions @questions --as-of 2024-01-31"
REQUEST_ARGS = "--requests @requests --format json"


def test_extract_train_predict(spark, run, tmp_path, capsys):
    run(f"validate {SELECTION_ARGS} --output @problems")
    run(f"extract {SELECTION_ARGS} --output @staging")
    run(f"train --staging @staging {MODEL_ARGS} --version v1 --c 10 --rejects @rejects")
    run(f"refit {SELECTION_ARGS} {MODEL_ARGS} --version v2 --state @progress")
    run(f"predict {REQUEST_ARGS} {MODEL_ARGS} --version v1 --output @answers")
    predictions_df = spark.read.parquet(str(tmp_path / "answers"))
    assert rows_of(predictions_df, "model_version", "tags") == [("v1", "java")]

    capsys.readouterr()
    run("versions --models @models")
    assert [
        line
        for line in capsys.readouterr().out.splitlines()
        if "v2" in line and "current" in line
    ]


def test_refresh_and_tag(spark, run, tmp_path):
    run(
        f"refresh {SELECTION_ARGS} --staging @staging {MODEL_ARGS} --n-labels 2 --max-terms 8"
    )
    run(f"tag --questions @questions {MODEL_ARGS} --output @tagged")
    assert ModelStore(spark, str(tmp_path / "models")).load(
        "2024-01-31"
    ).weights.shape == (2, 8)
    assert (
        spark.read.parquet(
            resolve_current_folder(spark, str(tmp_path / "tagged"))
        ).count()
        == 60
    )


def test_merge_and_advance(spark, run, tmp_path):
    run("merge --questions @questions --updates @updates --state @merged")
    run(f"advance {SELECTION_ARGS} --updates @updates --state @kept --lexicon @lexicon")
    assert (
        upkeep.question_table(spark, str(tmp_path / "merged" / "questions"))
        .read()
        .count()
        == 61
    )
    term_stats_df = upkeep.term_stats_table(
        spark, str(tmp_path / "kept" / "term_stats")
    ).read()
    assert ("title", 1, 1) in rows_of(term_stats_df)


def test_request_streams(spark, run, store, tmp_path):
    run(f"stream-hourly-tags {REQUEST_ARGS} {MODEL_ARGS} --state @hourly")
    run(f"stream-health {REQUEST_ARGS} {MODEL_ARGS} --state @health")
    store.save(samples.model("2024-01-31", strength=0.0))
    run(
        f"stream-predict {REQUEST_ARGS} {MODEL_ARGS} --output @answers --checkpoint @done --version 2023-10-31"
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "answers")), "tags") == [("java",)]
    assert (
        predict.hourly_tags_table(spark, str(tmp_path / "hourly")).read().count() == 1
    )
    assert (
        predict.request_health_table(spark, str(tmp_path / "health")).read().count()
        == 6
    )


def test_question_and_update_streams(spark, run, store, tmp_path):
    run(f"stream-extract {SELECTION_ARGS} --output @staged --checkpoint @checkpoint")
    run(
        f"stream-top-tags {SELECTION_ARGS} --updates @updates --state @top --n-labels 2"
    )
    run(
        f"stream-retag --questions @questions --updates @updates {MODEL_ARGS} --state @retag"
    )
    run(f"stream-learn --updates @updates {MODEL_ARGS} --state @learning")
    assert spark.read.parquet(str(tmp_path / "staged")).count() == 60
    assert (
        updates.TagRanking(spark, str(tmp_path / "top"), samples.SELECTION, 2)
        .read()
        .count()
        == 2
    )
    assert (
        updates.predictions_table(spark, str(tmp_path / "retag")).read().count() == 61
    )
    assert len(store.versions()) == 2

    run(f"train-table --extract @staged {MODEL_ARGS} --version 2024-02-01")
    assert store.load().labels == ["c#", "java", "sql"]


def test_import_english_lexicon(spark, run, tmp_path):
    # Synthetic entries in WordNet format.
    (tmp_path / "index.verb").write_text(
        "  1 licence text\nrun v 1 0 1 0 001  \ntry v 1 0 1 0 002  \n"
    )
    (tmp_path / "verb.exc").write_text("ran run\nlay lie lay\n")
    run("import-lexicon --wordnet @ --lexicon @english")
    lexicon = load_lexicon(spark, str(tmp_path / "english"))
    assert lexicon.verbs == {"run", "try"}
    assert lexicon.irregular_verbs == {("ran", "run"), ("lay", "lie"), ("lay", "lay")}
    assert len(lexicon.stop_words) == 153
    assert {
        "the",
        "re",
        "ll",
    } <= lexicon.stop_words and "would" not in lexicon.stop_words

    run("import-lexicon --lexicon @plain")
    default_lexicon = load_lexicon(spark, str(tmp_path / "plain"))
    assert (
        default_lexicon.stop_words,
        default_lexicon.verbs,
        default_lexicon.irregular_verbs,
    ) == (lexicon.stop_words, set(), set())


def test_keyless_import_train_promote(spark, run, tmp_path):
    # The model trained on this synthetic extract shares no vocabulary with the sample questions.
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.csv").write_text(
        "title,tags\n" + "selecting rows,sql\nspring beans,java\n" * 10
    )
    (tmp_path / "verbs.json").write_text(
        '{"lemma": "select"}\n{"lemma": "select"}\n{"lemma": null}\n'
    )
    run("import-lexicon --verbs @verbs.json --format json --lexicon @english")
    run("import-keyless --staging @old --output @numbered")
    run(
        "train --staging @numbered --lexicon @english --models @models --version 2023-01-01"
    )
    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.load().vocabulary.terms == ["beans", "rows", "select", "spring"]

    run(f"promote {SELECTION_ARGS} --lexicon @english --models @models")
    assert store.versions() == ["2023-01-01", "2024-01-31"]


def test_named_query(spark, run, tmp_path):
    run("query --name top_tags --data @lexicon --output @top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 50


def test_missing_model_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="no complete model version"):
        run(f"predict {REQUEST_ARGS} {MODEL_ARGS} --output @answers")
