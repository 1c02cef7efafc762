"""Jobs that ingest, validate, split and export the tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, isnull, lit, when

from riskloom.functions.numeric import count_where
from riskloom.functions.time import split_name
from riskloom.operators.ordering import DistributedOrdering
from riskloom.operators.reshape import union_all
from riskloom.runtime import run_concurrently, materialize, resolve_output_folder
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.feed import (
    FEED_COLUMNS,
    accepted_records,
    as_unfed,
    feed_changes,
    parse_feed,
)
from riskloom.sources.files import write_csv, write_parquet
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.quality import profile_columns, audit_foreign_keys
from riskloom.sources.schemas import TABLES
from riskloom.sources.tables import Tables

# Maps each foreign key to the column it references.
FOREIGN_KEYS = {
    "payments.account_id": "accounts.account_id",
    "payments.counterparty_account_id": "accounts.account_id",
    "payments.device_id": "devices.device_id",
    "login_events.account_id": "accounts.account_id",
    "login_events.device_id": "devices.device_id",
    "accounts.customer_id": "customers.customer_id",
    "score_log.transaction_id": "payments.transaction_id",
    "alerts.entity_id": "payments.transaction_id",
    "investigations.transaction_id": "payments.transaction_id",
}

# Maps banking column names to their equivalents in the claims integrity domain.
CLAIMS_COLUMN_MAPPING = {
    "transaction_id": "service_event_id",
    "account_id": "claim_id",
    "customer_id": "client_id",
    "counterparty_account_id": "provider_id",
    "merchant_category": "provider_category",
    "merchant_risk": "provider_risk",
    "device_id": "linkage_signal_id",
    "event_time": "event_time",
    "amount": "amount",
    "label_fraud": "integrity_issue_confirmed",
}


def table_csv_inventory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the tables as CSV directories, read them back, and profile every column.

    The round trip is lossless, so `output_dir/csv` can serve as the `data_dir` of any other job.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)

    def export_and_profile(table_name: str) -> DataFrame:
        reloaded = write_csv(tables.raw(table_name), f"{output_root}/csv/{table_name}")
        return profile_columns(reloaded).select(
            lit(table_name).alias("table_name"), "*"
        )

    table_names = [name for name in TABLES if name != "payment_feed"]
    return union_all(
        run_concurrently(
            spark, *(partial(export_and_profile, name) for name in table_names)
        )
    )


def payment_feed_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate every line of the payment feed and return its status and parsed values.

    Writes typed records to `accepted`, rejected lines to `quarantine`, and per-file counts to `file_counts`.
    """
    feed_output_dir = f"{resolve_output_folder(spark, output_dir)}/payment_feed"
    parsed_lines = materialize(parse_feed(Tables(spark, data_dir).raw("payment_feed")))
    rejected = parsed_lines.filter("status != 'ok'").select(
        "line_id", "file_name", "line_no", "raw_line", "status"
    )
    file_counts = parsed_lines.groupBy("file_name").agg(
        count_where("status = 'ok'").alias("n_accepted"),
        count_where("status != 'ok'").alias("n_rejected"),
    )
    run_concurrently(
        spark,
        partial(
            write_parquet, accepted_records(parsed_lines), f"{feed_output_dir}/accepted"
        ),
        partial(write_parquet, rejected, f"{feed_output_dir}/quarantine"),
        partial(write_csv, file_counts, f"{feed_output_dir}/file_counts"),
    )
    return parsed_lines.select("line_id", "status", *FEED_COLUMNS)


def payment_feed_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's valid records into the payment table and return that table.

    The latest line for a payment overwrites every column except its first arrival time. Each row
    records its source line, so replaying the same or an older feed is a no-op.
    """
    tables = Tables(spark, data_dir)
    payment_table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/payment_table",
        ["transaction_id"],
    )
    _, valid_records = run_concurrently(
        spark,
        lambda: payment_table.insert_new(as_unfed(tables.distinct("payments"))),
        lambda: materialize(accepted_records(parse_feed(tables.raw("payment_feed")))),
    )
    payment_table.upsert(feed_changes(payment_table.read(), valid_records))
    return payment_table.read().select(
        "transaction_id",
        "account_id",
        "event_time",
        "amount",
        "merchant_category",
        "label_fraud",
        "label_ato",
        "received_at",
        "merge_result",
        "line_id",
    )


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, null keys and orphaned keys for every foreign key."""
    return audit_foreign_keys(Tables(spark, data_dir), FOREIGN_KEYS)


def claims_domain_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    column_mapping: Mapping[str, str] = CLAIMS_COLUMN_MAPPING,
) -> DataFrame:
    """Export payments with columns renamed by `column_mapping`, so another domain can reuse the detection logic."""
    tables = Tables(spark, data_dir)
    payment_columns = [
        name for name in column_mapping if name in TABLES["payments"].columns
    ]
    payments = tables.distinct("payments", "account_id", *payment_columns)
    renamed = (
        payments.join(tables.raw("accounts"), "account_id", "left")
        .select(*column_mapping)
        .toDF(*column_mapping.values())
    )
    return write_parquet(renamed, f"{resolve_output_folder(spark, output_dir)}/claims")


def ordered_payment_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless sequence numbers to payments, ordered by account (nulls last), event time and ID."""
    payments = Tables(spark, data_dir).distinct("payments", "account_id", "event_time")
    sort_columns = ["no_account", "account_id", "event_time", "transaction_id"]
    ordering = DistributedOrdering(
        payments.withColumn("no_account", isnull("account_id")), [], sort_columns
    )
    return ordering.numbered("sequence_no").drop("no_account")


def out_of_time_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the training, holdout and rejected (no account) payments, and summarise each split."""
    split = when(isnull("account_id"), "rejected").otherwise(
        split_name(settings.holdout_start)
    )
    payments = Tables(spark, data_dir).distinct("payments").withColumn("split", split)
    payment_splits = write_parquet(
        payments,
        f"{resolve_output_folder(spark, output_dir)}/payment_splits",
        ["split"],
    )
    return payment_splits.groupBy("split").agg(
        count("*").alias("n_payments"),
        count_distinct("account_id").alias("n_accounts"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        count_where("label_fraud = 1").alias("n_fraud"),
        count_where("label_ato = 1").alias("n_ato"),
        count_where("label_fraud IS NULL").alias("n_unlabelled"),
        avg("label_fraud").alias("fraud_rate"),
        avg("label_ato").alias("ato_rate"),
    )
