"""Tests for table reads and writes, feed validation and fault-tolerant upserts."""

from __future__ import annotations

import random
import shutil
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from riskloom.plans.cases import (
    case_feedback_label_merge,
    investigation_outcome_summary,
)
from riskloom.plans.features import basic_payment_features, velocity_features
from riskloom.plans.ingestion import (
    payment_feed_ingest,
    payment_feed_upsert,
    table_csv_inventory,
)
from riskloom.sources.files import column_types, read_table, write_csv
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import Tables
from tests.support import START_TIME, assert_same_rows, make_payment, write_tables


def test_csv_round_trip_is_lossless(strained, tmp_path):
    rng = random.Random(0)
    fragments = [
        "",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "a",
        "é",
        "😀",
        "\\N",
        "\ufeff",
        "\0",
    ]
    texts = [
        None,
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(2000)),
    ]
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    column_values = [
        [None, 2**63 - 1],
        [None, 5e-324, 0.1 + 0.2],
        timestamps,
        [None, date(2024, 2, 29)],
        texts,
    ]
    rows = [(text, *map(rng.choice, column_values)) for text in texts]
    df = strained.createDataFrame(
        rows + rows[:9], "a string, b long, c double, d timestamp_ntz, e date, f string"
    )
    write_csv(df.limit(1), str(tmp_path))
    assert_same_rows(write_csv(df, str(tmp_path)), df, tolerance=0)
    assert_same_rows(
        read_table(strained, str(tmp_path), column_types(df)), df, tolerance=0
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_matched_by_name(spark, tmp_path, line_end):
    lines = [
        "amount,note,timestamp,transaction_id,account_id",
        "2500.5,x,2025-01-04 10:00:00,1,7",
        "",
    ]
    (tmp_path / "payments.csv").write_text(line_end.join(lines), newline="")
    row = basic_payment_features(spark, str(tmp_path)).first()
    assert (row.hour, row.dayofweek, row.is_weekend, row.customer_id) == (
        10,
        5,
        1,
        None,
    )
    assert row.high_amount_vs_turnover == 0.5


def test_outcome_summary_does_not_require_case_update_history(spark, tmp_path):
    lines = [
        "case_id,transaction_id,review_outcome,confirmed_loss",
        "1,5,substantiated,10",
        "2,6,substantiated,30",
    ]
    (tmp_path / "investigations.csv").write_text("\n".join(lines))
    summary = investigation_outcome_summary(spark, str(tmp_path)).first()
    assert (summary.n_cases, summary.mean_loss) == (2, 20.0)


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "payments.csv").write_text("transaction_id,account_id,event_time\n")
    with pytest.raises(ValueError, match="amount"):
        Tables(spark, str(tmp_path)).raw("payments")
    with pytest.raises(FileNotFoundError, match="alerts"):
        Tables(spark, str(tmp_path)).raw("alerts")


def test_keyed_table_upserts_idempotently_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    for step in range(6):
        updates = {step % 2: step, 10 + step: None}
        table.upsert(
            spark.createDataFrame(updates.items(), "key int, value int"), f"step-{step}"
        )
        table.upsert(spark.createDataFrame([(0, -1)], "key int, value int"), "step-0")
        expected |= updates
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert [
        len(list(generation.iterdir())) for generation in sorted(tmp_path.glob("0*"))
    ] == [3, 3]

    shutil.rmtree(tmp_path / "00000000")
    assert table.has_applied("step-0")
    table.upsert(spark.createDataFrame([(1, 99)], "key int, value int"))
    assert dict(table.read().collect()) == expected | {1: 99}


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    df = spark.range(4)
    table.upsert(df.withColumn("value", lit(0.0)))
    with pytest.raises(PySparkException):
        table.upsert(df.withColumn("value", expr("1 / (3 - id)")), "second")
    assert [row.value for row in table.read().collect()] == [0.0] * 4
    table.upsert(df.withColumn("value", lit(1.0)), "second")
    assert [row.value for row in table.read().collect()] == [1.0] * 4


def test_incremental_label_merge_applies_new_payments_and_reopened_cases(
    spark, tmp_path
):
    case = {"case_id": 9, "transaction_id": 1}
    closed_case = {
        **case,
        "case_status": "closed",
        "review_outcome": "substantiated",
        "updated_at": START_TIME,
    }
    reopened_case = {**case, "case_status": "open", "updated_at": datetime(2025, 2, 1)}

    def merge_labels(day, payments, case_updates):
        data_dir = write_tables(
            tmp_path / day, payments=payments, investigations=case_updates
        )
        return sorted(
            map(
                tuple,
                case_feedback_label_merge(
                    spark, data_dir, output_dir=f"{tmp_path}/out"
                ).collect(),
            )
        )

    first_payment = make_payment(1, label_fraud=0)
    second_payment = make_payment(2, label_fraud=1)
    assert merge_labels("monday", [first_payment], [closed_case]) == [
        (1, 0, 1, 9, True)
    ]
    assert merge_labels(
        "tuesday", [first_payment, second_payment], [closed_case, reopened_case]
    ) == [(1, 0, 0, None, False), (2, 1, 1, None, False)]
