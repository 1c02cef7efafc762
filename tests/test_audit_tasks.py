"""Tests for how the foreign key audit distributes work across tasks."""

from __future__ import annotations

from riskloom.operators.ordering import SLICE_ROWS_CONF
from riskloom.sources.quality import audit_foreign_keys
from riskloom.sources.tables import Tables
from tests.support import logged_tasks, make_payment, spark_conf, write_tables


def test_records_per_task_are_bounded_for_highly_compressible_keys(spark, tmp_path):
    payments = [make_payment(txn_id, txn_id % 2 * txn_id) for txn_id in range(20_000)]
    tables = Tables(
        spark, write_tables(tmp_path, payments=payments, accounts=[{"account_id": 0}])
    )
    with spark_conf(spark, {SLICE_ROWS_CONF: 256}), logged_tasks(
        spark, tmp_path / "audit-log"
    ) as stages:
        (audit_row,) = audit_foreign_keys(
            tables, {"payments.account_id": "accounts.account_id"}
        ).collect()
    assert tuple(audit_row) == ("payments.account_id", 20_000, 0, 0, 10_000, 10_000)
    records_read = (
        task["Shuffle Read Metrics"]["Total Records Read"]
        for tasks in stages.values()
        for task in tasks
    )
    assert max(records_read) < 4_096
