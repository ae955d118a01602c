"""Tests for WARC fixity checks. The archives are synthetic and deliberately corrupted."""

import gzip
import hashlib
from itertools import accumulate

import pytest

from tagloom.llm.fixity import MerkleTree, locate_corruption
from tagloom.llm.warc import read_records
from tests.llm.corpus import sort_rows, generate_text, collect_sorted_rows


def record(record_id, content):
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(content)}\r\n\r\n"
    return header.encode() + content + b"\r\n\r\n"


def records(prefix, count):
    return [
        record(f"{prefix}{i}", generate_text(i, 400).encode()) for i in range(count)
    ]


def write_archive(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else b"".join(content)
        )
    return str(folder)


def build_merkle_tree(spark, folder, files):
    return MerkleTree.build(spark, write_archive(folder, files), f"{folder}-tree")


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_records_cover_whole_file_across_input_splits(spark, tmp_path, small_splits):
    edge_cases = [
        record("binary", bytes(range(256)) * 3000),
        record("empty", b""),
        record("nest", b"".join(records("in", 3))),
    ]
    parts = [
        b"junk",
        *records("a", 200),
        *edge_cases,
        record("last", b"speaks of WARC/1.0 files"),
    ]
    files = {
        "d/x.warc": parts,
        "x.warc.gz": gzip.compress(b"".join(parts)),
        "x.cdx": parts,
        "empty.warc": b"",
    }
    actual = (
        read_records(spark, write_archive(tmp_path / "a", files))
        .orderBy("offset")
        .collect()
    )

    assert {row.file for row in actual} == {"d/x.warc", "x.warc.gz"}
    expected_ids = [
        None,
        *(f"a{i}" for i in range(200)),
        "binary",
        "empty",
        "nest",
        "last",
    ]
    for rows in (actual[::2], actual[1::2]):
        assert [row.offset + row.length for row in rows] == list(
            accumulate(map(len, parts))
        )
        assert [row.record_id for row in rows] == expected_ids
        assert [row.digest for row in rows[1:-2]] == [
            hashlib.sha256(part).digest() for part in parts[1:-2]
        ]


def test_audit_identifies_corrupted_records(spark, tmp_path):
    to_alter = records("f", 60)
    to_drop = records("d", 4)
    to_truncate = records("c", 3)
    to_compress = records("z", 2)
    duplicates = [record("twin", b"\xff"), record("twin", b"\xff")]
    original_files = {
        "same.warc": records("s", 30),
        "flip.warc": to_alter,
        "drop.warc": to_drop,
        "cut.warc": to_truncate,
        "twins.warc": duplicates,
        "tail.warc": duplicates,
        "gone.warc": records("g", 1),
        "packed.warc.gz": gzip.compress(b"".join(to_compress)),
    }
    corrupted_files = {
        "same.warc": original_files["same.warc"],
        "flip.warc": [
            *to_alter[:40],
            to_alter[40][:-9] + b"#" + to_alter[40][-8:],
            *to_alter[41:],
        ],
        "drop.warc": [to_drop[0], to_drop[1], to_drop[3]],
        "cut.warc": [to_truncate[0], to_truncate[1][:500]],
        "twins.warc": [duplicates[0], record("twin", b"\xfe")],
        "tail.warc": [*duplicates, b"WARC/1."],
        "new.warc": records("n", 1),
        "packed.warc.gz": b"not gzip at all",
    }
    expected = build_merkle_tree(spark, tmp_path / "a", original_files)
    actual = build_merkle_tree(spark, tmp_path / "b", corrupted_files)
    findings = locate_corruption(expected, actual)

    assert expected.root() != actual.root()
    assert collect_sorted_rows(findings, "record_id", "status") == sort_rows(
        [
            *((record_id, "altered") for record_id in ("f40", "c1", "twin")),
            *((record_id, "missing") for record_id in ("d2", "c2", "g0", "z0", "z1")),
            *((record_id, "unexpected") for record_id in ("n0", None)),
            ("d3", "moved"),
        ]
    )
    assert collect_sorted_rows(
        findings.filter("record_id = 'f40'"), "actual_offset", "actual_length"
    ) == [(len(b"".join(to_alter[:40])), len(to_alter[40]))]
    assert locate_corruption(expected, expected).count() == 0


def test_empty_archive_has_no_merkle_root(spark, tmp_path):
    empty_tree = build_merkle_tree(spark, tmp_path / "a", {})
    assert (
        empty_tree.root() is None
        and locate_corruption(empty_tree, empty_tree).count() == 0
    )
