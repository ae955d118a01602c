"""Tests for question selection, data sources, and the extract and validation jobs."""

from datetime import date

import pytest

from tagloom import schemas
from tagloom.jobs.extract import run_extract, run_validation
from tagloom.jobs.train import load_staged
from tagloom.operators import extract
from tagloom.settings import Selection
from tagloom.sources import csv_folder
from tagloom.sources.tables import Source
from tests import samples
from tests.comparing import rows_of
from tests.samples import SELECTION, question, utc

BOUNDARY_CASES = [
    question(1, creation_date=utc(2022, 6, 10)),
    question(2, creation_date=utc(2022, 6, 9, 23, 59, 59, 999999)),
    question(3, answer_count=0),
    question(4, score=3),
    question(5, answer_count=None),
    question(6, creation_date=utc(2030, 1, 31, 23), title=None, body="<br>"),
    question(7, creation_date=None),
]


def write_source(spark, folder, *rows, source_format="parquet"):
    df = samples.questions(spark, *rows)
    if source_format == "csv":
        csv_folder.write_csv(df, str(folder))
    else:
        df.write.format(source_format).save(str(folder))
    return Source(str(folder), source_format)


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json", "csv"])
def test_extract_filters_and_cleans_questions(spark, tmp_path, source_format):
    source = write_source(
        spark, tmp_path / "in", *BOUNDARY_CASES, source_format=source_format
    )
    staged_df = run_extract(spark, source, str(tmp_path / "out"), SELECTION)
    assert rows_of(staged_df, "id", "title", "body") == [
        (1, "A title", "A body"),
        (6, None, ""),
    ]


def test_source_reads_catalog_table(spark):
    samples.questions(spark, *BOUNDARY_CASES).createOrReplaceTempView("posted")
    assert Source("posted", "table").read(spark, schemas.QUESTIONS).count() == len(
        BOUNDARY_CASES
    )


def test_extract_overwrites_previous_output(spark, tmp_path):
    source = write_source(spark, tmp_path / "in", *BOUNDARY_CASES)
    output = tmp_path / "out"
    lenient_selection = Selection(
        date(2024, 1, 31), max_age_days=601, answers_above=-1, score_above=0
    )
    assert run_extract(spark, source, str(output), lenient_selection).count() == 5
    assert run_extract(spark, source, str(output), SELECTION).count() == 2
    headers = {part.read_text().partition("\n")[0] for part in output.rglob("*.csv")}
    assert headers == {"id,body,answer_count,creation_date,tags,score,title"}
    assert (
        run_extract(spark, source, str(output), Selection(date(2040, 1, 1))).count()
        == 0
    )


def test_extract_supersedes_existing_files_without_deleting_them(spark, tmp_path):
    staging = tmp_path / "staging"
    output = staging / "run 1+é"
    existing_files = [
        output / "old.csv",
        output / "_old.csv",
        staging / "run 1+é2" / "other.csv",
    ]
    for record_id, file in enumerate(existing_files, 7):
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"id\n{record_id}\n")
    run_extract(
        spark, write_source(spark, tmp_path / "in", question(1)), str(output), SELECTION
    )
    assert all(file.exists() for file in existing_files)
    assert rows_of(csv_folder.read_csv(spark, str(output), schemas.EXTRACT), "id") == [
        (1,)
    ]
    assert rows_of(load_staged(spark, str(staging)), "id") == [(1,), (9,)]


def test_failed_write_preserves_existing_data(spark, tmp_path):
    source = write_source(spark, tmp_path, question(1), source_format="csv")
    with pytest.raises(Exception, match="disk is full"):
        csv_folder.write_csv(
            spark.range(1).selectExpr("string(raise_error('disk is full'))"),
            source.location,
        )
    assert rows_of(source.read(spark, schemas.QUESTIONS), "id") == [(1,)]


def test_extract_rejects_output_path_containing_source(spark, tmp_path):
    source = write_source(spark, tmp_path / "in", question(1))
    with pytest.raises(ValueError, match="holds the input"):
        run_extract(spark, source, str(tmp_path), SELECTION)


@pytest.mark.parametrize("job", [run_extract, run_validation])
def test_source_schema_mismatch_fails_job(spark, tmp_path, job):
    invalid_df = samples.questions(spark, question(1)).selectExpr(
        "* EXCEPT (tags, score)", "'4' score"
    )
    invalid_df.write.parquet(str(tmp_path / "in"))
    with pytest.raises(
        schemas.SchemaError, match="tags is missing; score is string, not bigint"
    ):
        job(spark, Source(str(tmp_path / "in")), str(tmp_path / "out"), SELECTION)
    assert not (tmp_path / "out").exists()


def test_validation_reports_each_problem_once(spark, tmp_path):
    source = write_source(
        spark,
        tmp_path / "in",
        question(1),
        question(2, title=None, body="<p>&nbsp;?!</p>", tags=""),
        question(3, title="\n", body=None, tags="a|a|a|| b"),
        question(4, tags="a|A|\tb"),
        question(5, tags=None, score=0),
    )
    assert rows_of(run_validation(spark, source, str(tmp_path / "out"), SELECTION)) == [
        *((2, problem) for problem in ("blank_body", "no_tags", "null_title")),
        *(
            (3, problem)
            for problem in ("blank_title", "null_body", "odd_tag", "repeated_tag")
        ),
    ]


def test_funnel_groups_by_utc_month(spark):
    assert rows_of(
        extract.extract_funnel(samples.questions(spark, *BOUNDARY_CASES), SELECTION)
    ) == [
        (None, 1, 1, 0, 1, 0),
        (date(2022, 6, 1), 2, 2, 1, 2, 1),
        (date(2024, 1, 1), 3, 1, 3, 2, 0),
        (date(2030, 1, 1), 1, 1, 1, 1, 1),
    ]
