"""CSV folders and staged files. The damaged files are made up for the tests."""

import csv
import io
import random

import pytest

from tagloom import schemas
from tagloom.frames import union_parts
from tagloom.functions.dates import parse_iso_timestamp
from tagloom.jobs.train import load_staged, rejects_table
from tagloom.sources import csv_folder, staged_files
from tests import samples
from tests.comparing import assert_same_table, rows_of
from tests.samples import question, utc

EDGE_CASE_VALUES = [
    "a\nb",
    " pad \n",
    "",
    None,
    'say "x", y',
    "null",
    "NaN",
    "\\N",
    "\r",
    "a\r\nb\r",
    '"',
]
EDGE_CASE_VALUES += [
    '""',
    '\\"',
    "\\",
    "#",
    "\t",
    " ",
    "\x00",
    "\ufeffé🙂",
    ",",
    "\n\n",
    "x" * 1_200_000,
]

FILES = {
    "query-result/a.csv": 'id,title,tags\n1,"two\n\nlines, ""quoted""",sql\n\n2,null,\n1, x ,""\n',
    "query-result/deep/é +%20.csv": '"tags",remark,"id",score\r\njava,x,3,n/a\r\n\r\nc#,y,4,-7',
    "query-result-2/c.csv": 'id,title\n5\n5,a,b\n1x,a\n,a\n9223372036854775808,a\n6,ok\n7,"cut\n8,x\n',
    "query-result/bom.csv": "\ufeffid\n9\n",
    "query-result/header.csv": "id,body,answer_count,creation_date,tags,score,title\n",
    "query-result/empty.csv": "",
    "query-result/upper.CSV": "id\n90\n",
    "query-result/notes.txt": "id\n91\n",
    "scratch/query-result/d.csv": "id\n92\n",
}
EXPECTED_VALID_RECORDS = [
    (1, "query-result/a.csv", " x ", None, None),
    (1, "query-result/a.csv", 'two\n\nlines, "quoted"', "sql", None),
    (2, "query-result/a.csv", "null", None, None),
    (3, "query-result/deep/é +%20.csv", None, "java", None),
    (4, "query-result/deep/é +%20.csv", None, "c#", -7),
    (6, "query-result-2/c.csv", "ok", None, None),
    (9, "query-result/bom.csv", None, None, None),
]


def listing(spark, files=FILES):
    return samples.table(spark, list(files.items()), schemas.TABLES["extract_files"])


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())


def collect_in_file_order(records_df):
    sorted_rows = rows_of(
        records_df, "file_name", "chunk", "position", "header", "record"
    )
    return [(name, header, record) for name, _, _, header, record in sorted_rows]


def random_texts(count, seed):
    rng = random.Random(seed)
    fragments = ["a", " ", '"', ",", "\n", "\r\n", "\r", "\\", "é"]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(1, 12))) for _ in range(count)
    ]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    timestamp = utc(2024, 1, 1, 2, 3, 4, 567891)
    values = EDGE_CASE_VALUES + random_texts(500, seed=1)
    rows = [
        question(i, title=v, body=v, tags=v, creation_date=timestamp)
        for i, v in enumerate(values)
    ]
    original_df = samples.questions(
        spark, *rows, question(-1, score=None, creation_date=None)
    )
    output_dir = csv_folder.write_csv(original_df, str(tmp_path), records_per_file=100)
    (tmp_path / output_dir / "notes.txt").write_text("not a part\n")

    loaded_df = csv_folder.read_csv(spark, str(tmp_path), schemas.QUESTIONS)
    assert_same_table(loaded_df.toArrow(), original_df.toArrow())
    assert len(loaded_df.inputFiles()) >= 6


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    csv_folder.write_csv(
        samples.questions(spark, question(2**40, body="a\nb")), str(tmp_path)
    )
    dtypes = dict(csv_folder.read_csv(spark, str(tmp_path)).dtypes)
    assert dtypes == {**schemas.QUESTIONS, "answer_count": "int", "score": "int"}


def test_union_parts_matches_columns_by_name(spark):
    first_df = samples.table(
        spark, [(1, "a"), (1, "a")], {"id": "int", "title": "string"}
    )
    second_df = samples.table(spark, [("sql", 2)], {"tags": "string", "id": "int"})
    union_df = union_parts([first_df, second_df])
    assert rows_of(union_df) == [(1, "a", None), (1, "a", None), (2, None, "sql")]


@pytest.mark.parametrize("form", ["listing", "small files", "large files"])
def test_separates_valid_and_invalid_records(spark, tmp_path, form):
    if form == "listing":
        records_df = staged_files.read_listing_records(listing(spark), "query-result")
    else:
        write_files(tmp_path / "the store", FILES)
        max_whole_bytes = 1000 if form == "small files" else 20
        records_df = staged_files.read_folder_records(
            spark, f"{tmp_path}/the store/", "query-result", max_whole_bytes
        )

    parsed_df = staged_files.parse_records(records_df)
    valid_df = staged_files.select_valid_records(parsed_df)
    invalid_df = staged_files.select_invalid_records(parsed_df)
    assert (
        rows_of(valid_df, "id", "file_name", "title", "tags", "score")
        == EXPECTED_VALID_RECORDS
    )
    assert {row.file_name for row in invalid_df.collect()} == {"query-result-2/c.csv"}
    assert [
        (reason, record.strip())
        for reason, record in rows_of(invalid_df, "problem", "record")
    ] == [
        ("bad_id", ",a"),
        ("bad_id", "1x,a"),
        ("bad_id", "9223372036854775808,a"),
        ("field_count", "5"),
        ("field_count", "5,a,b"),
        ("open_quote", '7,"cut\n8,x'),
    ]


def test_load_staged_quarantines_invalid_records(spark, tmp_path, caplog):
    assert load_staged(
        spark, listing(spark), "query-result", str(tmp_path)
    ).count() == len(EXPECTED_VALID_RECORDS)
    assert rejects_table(spark, str(tmp_path)).read().count() == 6
    assert "6 of 13 staged records are bad" in caplog.text
    assert load_staged(spark, listing(spark, {})).count() == 0


@pytest.mark.parametrize("max_whole_bytes", [100, 10**6])
def test_records_are_preserved_across_input_splits(spark, tmp_path, max_whole_bytes):
    bodies = random_texts(400, seed=2) + ["line\n" * 500]
    content = io.StringIO()
    csv.writer(content).writerows([("id", "body"), *enumerate(bodies)])
    write_files(tmp_path, {"big.csv": content.getvalue()})

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    records_df = staged_files.read_folder_records(
        session, str(tmp_path), "", max_whole_bytes
    )
    parsed_df = staged_files.parse_records(records_df)
    assert rows_of(parsed_df, "id", "body", "problem") == [
        (*row, None) for row in enumerate(bodies)
    ]


@pytest.mark.parametrize(
    "max_whole_bytes, block_bytes", [(10**6, 10**6), (0, 300), (0, 1100)]
)
def test_unescaped_quotes_and_hidden_files_are_consistent_across_split_sizes(
    spark, tmp_path, max_whole_bytes, block_bytes
):
    unescaped_quote_csv = 'id,title\n0,a 5" disk\n' + "".join(
        f'{i},"two\nlines"\n' for i in range(1, 80)
    )
    random_csv = "id,title\n" + "".join(random_texts(300, seed=3)) + "\n"
    files = {
        "q/stray.csv": unescaped_quote_csv,
        "q/_noise.csv": random_csv,
        "q/.d.csv": 'id\n1\n"open\n2\n',
        "q/_old/_é 1/c.csv": "id\n3\n",
    }
    write_files(
        tmp_path,
        {
            **files,
            "q/_temporary/0/unfinished.csv": "id\n4\n",
            "_q/other.csv": "id\n5\n",
        },
    )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 1 + block_bytes // 500
    )
    folder_records = collect_in_file_order(
        staged_files.read_folder_records(session, str(tmp_path), "q", max_whole_bytes)
    )
    assert folder_records == collect_in_file_order(
        staged_files.read_listing_records(listing(spark, files), "q")
    )
    assert sum(name == "q/stray.csv" for name, *_ in folder_records) == 80


def test_reads_all_records_from_large_listing_row(spark):
    files_df = listing(
        spark,
        {"large.csv": "id,body\n" + f"1,{'x' * 1000}\n" * 5000, "small.csv": "id\n2\n"},
    )
    assert staged_files.read_listing_records(files_df, "").count() == 5001


def test_audit_reports_record_counts_and_missing_columns_per_file(spark):
    audit = {
        row[0]: row[1:]
        for row in rows_of(staged_files.audit_files(listing(spark), "query-"))
    }
    assert len(audit) == len(FILES)
    assert audit["query-result/a.csv"] == (
        True,
        3,
        0,
        2,
        "body,answer_count,creation_date,score",
    )
    assert audit["query-result-2/c.csv"][:4] == (True, 1, 6, 0)
    assert audit["query-result/header.csv"] == (True, 0, 0, 0, "")
    assert audit["query-result/empty.csv"] == (True, 0, 0, 0, ",".join(schemas.EXTRACT))
    assert audit["query-result/upper.CSV"] == (False, None, None, None, None)


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    cases = {
        "2018-03-04T05:06:07.089Z": utc(2018, 3, 4, 5, 6, 7, 89000),
        "2018-03-04T05:06+0100": utc(2018, 3, 4, 4, 6),
        "2018-03-04T05:06:07": utc(2018, 3, 4, 5, 6, 7),
        "2018-03-04": utc(2018, 3, 4),
        "2018-02-30T00:00:00Z": None,
        "now": None,
        "7": None,
    }
    parsed = samples.apply(spark, parse_iso_timestamp, list(cases))
    assert [timestamp and timestamp.astimezone() for timestamp in parsed] == list(
        cases.values()
    )
