"""Tests for parallel CSV reads and per-line isolation of malformed records. All malformed input is synthetic."""

from __future__ import annotations

import csv
import gzip
import random

import pytest
from pyspark.errors import PySparkException
from riskloom.sources.files import read_table
from tests.support import spark_conf

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "8k"}
COLUMN_TYPES = {"id": "int", "amount": "double"}


def _make_payment_line(
    txn_id: int, category: str = "retail", amount: str = "9.5", last_field: str = "0"
) -> str:
    return ",".join(
        [
            str(txn_id),
            "7",
            "2025-01-01 10:00:00",
            amount,
            category,
            *[""] * 15,
            last_field,
        ]
    )


def _read(spark, path, **options) -> tuple[list[tuple], list[tuple]]:
    """Return the valid rows and the (line number, status) of each malformed row."""
    rows = read_table(
        spark, str(path), COLUMN_TYPES, damaged="damage", **options
    ).collect()
    malformed = sorted(
        (row.damage.line_no, row.damage.status) for row in rows if row.damage
    )
    return sorted(row[:-1] for row in rows if not row.damage), malformed


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_multiline_fields_are_parsed_across_splits(strained, tmp_path, line_end):
    rng = random.Random(0)
    tokens = ["\n", "\n", "\r\n", ",", '"', "a", "1,b,2\n"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3)]
        for _ in range(2000)
    ]
    rows[50:55] = [
        [",,\n", "a", "b"],
        ["\n,,", ",x", ",y"],
        ["\n,", ",\n,", ",,"],
        ["a", "b", "\n"],
        [",,", "\n", "b"],
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([["a", "b", "c"], *rows])
    with spark_conf(strained, SMALL_SPLITS_CONF):
        assert sorted(
            map(list, read_table(strained, f"{tmp_path}/notes.csv", {}).collect())
        ) == sorted(rows)


def test_closing_quote_line_does_not_start_new_record(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("note\n" + '"\n"\n' * 3)
    assert [
        row.note for row in read_table(spark, f"{tmp_path}/notes.csv", {}).collect()
    ] == ["\n"] * 3


def test_multiline_parsing_recovers_after_malformed_lines(spark, tmp_path):
    lines = ["id,note,amount", '1,"stray,1', "2,b,2", '3,"two', 'lines",3']
    lines += ['4,stray",4', '5,"x', "6,y,6", 'z",5', '7,"']
    (tmp_path / "notes.csv").write_text("\n".join(lines))
    assert _read(spark, tmp_path / "notes.csv", multi_line=True) == (
        [(2, "b", 2.0), (3, "two\nlines", 3.0), (5, "x\n6,y,6\nz", 5.0)],
        [(2, "bad_shape"), (6, "bad_shape"), (10, "bad_shape")],
    )


def test_strict_read_reports_malformed_line_and_allows_literal_quotes_and_blank_lines(
    spark, tmp_path
):
    def write_and_read(*lines):
        (tmp_path / "notes.csv").write_text("\n".join(["id,note,amount", *lines]))
        return sorted(
            map(
                tuple,
                read_table(spark, f"{tmp_path}/notes.csv", COLUMN_TYPES).collect(),
            )
        )

    assert write_and_read('1,5" disk,1', "", '2,3" disk,2') == [
        (1, '5" disk', 1.0),
        (2, '3" disk', 2.0),
    ]
    with pytest.raises(PySparkException, match=r"Line 3 of \S+notes.csv is damaged"):
        write_and_read("1,a,1", '2,"b,2', "3,c,3")


def test_directory_read_tracks_headers_and_line_numbers_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffid,note,amount\n1,a,1\nx,b,2\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"id,note,amount\n3,c\n4,,4\n"))
    assert _read(spark, tmp_path) == (
        [(1, "a", 1.0), (4, None, 4.0)],
        [(2, "bad_shape"), (3, "bad_value")],
    )
    (tmp_path / "c.csv").write_text("amount,note,id\n5,e,6\n")
    with pytest.raises(ValueError, match=r"c\.csv.* different headers"):
        _read(spark, tmp_path)
