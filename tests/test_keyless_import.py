"""Numbering staged records that have no id. The files are made up for the tests."""

import pytest

from tagloom.jobs.keyless import NUMBERED_EXTRACT, assign_record_ids, run_keyless_import
from tagloom.jobs.train import load_staged, rejects_table
from tagloom.sources import csv_folder, staged_files
from tests.comparing import rows_of
from tests.test_staging import listing, write_files

FILES = {
    "q/é.csv": "title\nlast\n",
    "q/a.csv": 'id,title,tags\nx,"two\nlines",sql\n\n7,short\n,same,\n,same,\n9,"cut,sql\n',
    "q/_hidden.csv": "title\r\nnull\r\n",
    "q/Z.csv": "tags,title\njava,first\n",
    "q/header.csv": "title\n",
    "other/b.csv": "title\nunread\n",
}
EXPECTED_NUMBERED_ROWS = [
    (0, "q/Z.csv", "first", "java"),
    (1, "q/_hidden.csv", "null", None),
    (2, "q/a.csv", "two\nlines", "sql"),
    (3, "q/a.csv", "same", None),
    (4, "q/a.csv", "same", None),
    (5, "q/é.csv", "last", None),
]


@pytest.mark.parametrize("form", ["listing", "folder"])
def test_valid_records_get_ids_in_file_and_line_order(spark, tmp_path, form):
    write_files(tmp_path / "in", FILES)
    source = listing(spark, FILES) if form == "listing" else f"{tmp_path}/in"
    extract_df, n_rejected = run_keyless_import(spark, source, "q", f"{tmp_path}/out")
    assert (
        rows_of(extract_df, "id", "source_file", "title", "tags")
        == EXPECTED_NUMBERED_ROWS
    )
    rejects_df = rejects_table(spark, f"{tmp_path}/out/rejects").read()
    assert rows_of(rejects_df, "file_name", "problem") == [
        ("q/a.csv", "field_count"),
        ("q/a.csv", "open_quote"),
    ]
    assert n_rejected == 2
    assert {
        name: (tmp_path / "in" / name).read_bytes().decode() for name in FILES
    } == FILES


def test_readers_see_only_latest_committed_run(spark, tmp_path):
    output = f"{tmp_path}/export"
    run_keyless_import(spark, listing(spark, FILES), "q", output)
    run_keyless_import(spark, listing(spark, FILES), "other", output)
    write_files(
        tmp_path,
        {"export/generations/0000000003-0123abcd/part-0.csv": "id,title\n0,stopped\n"},
    )
    for extract_df in (
        load_staged(spark, output),
        load_staged(spark, str(tmp_path), "exp"),
        csv_folder.read_csv(spark, output, NUMBERED_EXTRACT),
    ):
        assert rows_of(extract_df, "id", "title") == [(0, "unread")]


def test_file_split_across_tasks_preserves_record_order(spark, tmp_path):
    lines = [f'"line\n{i}"' + (",surplus" if i % 7 == 0 else "") for i in range(300)]
    write_files(
        tmp_path, {"a.csv": "title\nbefore\n", "b.csv": "\n".join(["title", *lines])}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    parsed_df = staged_files.parse_records(
        staged_files.read_folder_records(session, str(tmp_path), "", 100),
        needs_id=False,
    )
    numbered_df = assign_record_ids(
        staged_files.select_valid_records(parsed_df), stretch_records=4
    )
    assert rows_of(numbered_df, "id", "title") == list(
        enumerate(["before", *(f"line\n{i}" for i in range(300) if i % 7)])
    )


def test_empty_input_produces_empty_extract(spark, tmp_path):
    extract_df, n_rejected = run_keyless_import(
        spark, listing(spark, {}), "", str(tmp_path)
    )
    assert (extract_df.count(), n_rejected) == (0, 0)


@pytest.mark.parametrize("output", ["", "in", "in/q-numbered"])
def test_rejects_output_path_overlapping_source(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overlaps"):
        run_keyless_import(spark, f"{tmp_path}/in", "q", f"{tmp_path}/{output}")
