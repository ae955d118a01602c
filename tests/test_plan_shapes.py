"""Tests for the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest

from tagloom.frames import rebalance_scan
from tagloom.functions.lemmas import LexiconTables
from tagloom.operators import (
    changes,
    evaluation,
    extract,
    features,
    labels,
    requests,
    scoring,
)
from tagloom.operators.documents import add_content_words, add_lemmas, prepare_text
from tagloom.sources.folders import Folder
from tagloom.sources.lexicons import collect_lexicon
from tagloom.sources.scratch import get_checkpoint_root, materialize, temporary_folder
from tagloom.sources.tables import read_table
from tests import samples
from tests.comparing import rows_of
from tests.samples import LEXICON, SELECTION


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture(scope="module")
def questions(spark, data_dir):
    return read_table(spark, data_dir, "questions")


def test_extract_pushes_down_filters_without_shuffle_or_python_udf(plan_of, questions):
    plan = plan_of(extract.extract(questions, SELECTION))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert all(
        f"{name}," in pushed_filters
        for name in ("answer_count", "creation_date", "score")
    )
    assert set(parse_plan_nodes(plan)) <= {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_top_tags_prunes_columns_and_avoids_global_sort(plan_of, questions):
    plan = plan_of(labels.top_tags(questions, 50))
    assert "ReadSchema: struct<tags:string>" in plan
    assert (
        parse_plan_nodes(plan).count("Exchange"),
        parse_plan_nodes(plan).count("TakeOrderedAndProject"),
    ) == (1, 1)


def test_term_counts_and_vectorization_run_in_jvm_without_shuffle(plan_of, questions):
    documents_df = prepare_text(questions, LEXICON)
    vectors_df = features.vectorize(documents_df, samples.model().vocabulary)
    for df in (vectors_df, features.document_term_counts(documents_df)):
        assert not re.search("Exchange|Python", " ".join(parse_plan_nodes(plan_of(df))))


def test_tagging_runs_in_one_stage_with_one_python_udf(plan_of, questions):
    nodes = parse_plan_nodes(
        plan_of(scoring.tag_questions(questions, LEXICON, samples.model(), "id"))
    )
    assert (nodes.count("Exchange"), nodes.count("ArrowEvalPython")) == (0, 1)


def test_text_is_normalized_once_for_term_statistics(plan_of, questions):
    plan = plan_of(features.term_stats(prepare_text(questions, LEXICON)))
    assert (plan.count("collate("), parse_plan_nodes(plan).count("Exchange")) == (1, 1)


def test_payloads_are_parsed_once_and_never_shuffled(spark, plan_of, data_dir):
    raw_df = read_table(spark, data_dir, "tag_requests")
    plan = plan_of(
        requests.deduplicate_requests(
            requests.tag_requests(raw_df, LEXICON, samples.model())
        )
    )
    [shuffle_input] = re.findall(r"\) Exchange\nInput.*", plan)
    assert "payload" not in shuffle_input and "question" not in shuffle_input
    assert plan_of(requests.valid_requests(raw_df)).count("from_json(") == 1


def test_latest_updates_use_partial_aggregation_before_shuffle(
    spark, plan_of, data_dir
):
    plan = plan_of(
        changes.get_latest_updates(read_table(spark, data_dir, "question_updates"))
    )
    assert "partial_max_by" in plan and "Window" not in parse_plan_nodes(plan)


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=2 * parallelism)
    assert rebalance_scan(partitioned_df) is partitioned_df
    assert (
        rebalance_scan(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_large_lexicon_falls_back_to_joins_with_same_results(
    spark, data_dir, questions
):
    tables = [
        read_table(spark, data_dir, name)
        for name in ("stop_words", "verbs", "irregular_verbs")
    ]
    in_memory = collect_lexicon(*tables)
    distributed = collect_lexicon(*tables, max_rows=10)
    assert isinstance(distributed, LexiconTables)
    assert rows_of(prepare_text(questions, distributed)) == rows_of(
        prepare_text(questions, in_memory)
    )
    duplicates_df = spark.range(200_000).selectExpr("'the' AS word")
    assert collect_lexicon(duplicates_df, *tables[1:]).stop_words == {"the"}


@pytest.mark.parametrize("max_rows", [0, 100], ids=["joined", "held"])
def test_lemmatization_and_stop_word_removal_support_any_lexicon_size(spark, max_rows):
    lexicon = collect_lexicon(
        samples.table(spark, [("the",), ("do",)], {"word": "string"}),
        samples.table(spark, [("do",), ("warn",)], {"lemma": "string"}),
        samples.table(spark, [("done", "do")], {"form": "string", "lemma": "string"}),
        max_rows,
    )
    tokens_df = samples.table(
        spark,
        [([],), (["the", "warnings", "done", "the"],)],
        {"tokens": "array<string>"},
    )
    result_df = add_content_words(
        add_lemmas(tokens_df, "tokens", lexicon), "tokens", lexicon
    )
    assert rows_of(result_df, "lemmas", "words") == [
        ([], []),
        (["the", "warn", "do", "the"], ["warnings", "done"]),
    ]


def test_auc_shuffles_margins_once(spark, plan_of):
    scored_df = spark.range(9).selectExpr(
        "array(id / 9) AS margins", "array('sql') AS tags"
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", plan_of(evaluation.tag_auc(scored_df, ["sql"]))
    )
    assert sum("level" in columns for columns in shuffle_inputs) == 1


def test_materialize_writes_under_checkpoint_root(spark):
    checkpoint_root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(
        checkpoint_root in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert spark.conf.get("spark.checkpoint.dir", "") in get_checkpoint_root(spark)


def test_temporary_folder_cleanup_preserves_checkpoint_root(spark):
    with temporary_folder(spark, "test") as path:
        assert materialize(spark.range(3), path).count() == 3
    assert (
        not Folder(spark, path).exists()
        and Folder(spark, get_checkpoint_root(spark)).exists()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
