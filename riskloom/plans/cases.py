"""Jobs for alerts, investigation cases, and label feedback from case outcomes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, try_divide

from riskloom.decisions import cases
from riskloom.decisions.backlog import build_backlog_history
from riskloom.functions.money import money_sum
from riskloom.functions.time import month_start
from riskloom.operators.joins import first_per_key, lookup
from riskloom.runtime import materialize, resolve_output_folder
from riskloom.sources.files import write_csv, write_json
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import Tables

logger = logging.getLogger(__name__)


def alert_register_build(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a register with each alerted payment's first alert, review status and estimated recovery."""
    tables = Tables(spark, data_dir)
    alerts = tables.payment_alerts("event_time", "trigger_source", "model_score")
    alert_counts = alerts.groupBy("transaction_id").agg(count("*").alias("n_alerts"))
    investigated = (
        tables.raw("investigations")
        .selectExpr("transaction_id", "true AS has_case")
        .distinct()
    )
    fraud_payments = tables.distinct("payments", "amount", "label_fraud").filter(
        "label_fraud = 1"
    )
    register = (
        first_per_key(alerts, ["transaction_id"], "event_time", "alert_id")
        .join(alert_counts, "transaction_id")
        .join(investigated, "transaction_id", "left")
        .join(fraud_payments, "transaction_id", "left")
        .select(
            "transaction_id",
            "alert_id",
            "event_time",
            "trigger_source",
            "model_score",
            "n_alerts",
            cases.alert_priority(col("model_score")).alias("alert_priority"),
            expr("IF(has_case, 'investigated', 'pending') AS review_outcome"),
            cases.estimate_if_fraud(cases.ALERT_RECOVERY_PERCENT).alias(
                "recovery_amount"
            ),
        )
    )
    return write_csv(
        register, f"{resolve_output_folder(spark, output_dir)}/alert_register"
    )


def review_candidate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select confirmed fraud and account takeover payments for review, with standard loss and recovery estimates."""
    payments = Tables(spark, data_dir).distinct(
        "payments", "account_id", "amount", "label_fraud", "label_ato"
    )
    return cases.review_candidates(payments)


def case_feedback_label_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert case outcomes into the fraud label table, keeping the original label for audit.

    Only labels whose deciding case or outcome has changed are written. A label reverts to the original
    if its case is reopened. Deciding cases with no matching payment are counted in `label_merge_report`.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    label_table = KeyedTable(spark, f"{output_root}/label_table", ["transaction_id"])
    original_labels = tables.distinct("payments", "label_fraud").selectExpr(
        "transaction_id",
        "label_fraud AS old_label",
        "label_fraud AS new_label",
        "bigint(NULL) AS case_id",
    )
    label_table.insert_new(original_labels)
    current_labels = label_table.read()

    deciding_cases = materialize(
        cases.deciding_cases(cases.case_states(tables.raw("investigations")))
    )
    decisions = cases.leading_cases(deciding_cases).selectExpr(
        "transaction_id", "decided_label", "case_id AS decided_by"
    )
    label_table.upsert(
        current_labels.join(decisions, "transaction_id", "left")
        .withColumn("label", coalesce("decided_label", "old_label"))
        .filter("NOT (label <=> new_label AND decided_by <=> case_id)")
        .selectExpr(
            "transaction_id", "old_label", "label AS new_label", "decided_by AS case_id"
        )
    )
    unmatched_summary = deciding_cases.join(
        current_labels, "transaction_id", "left_anti"
    ).selectExpr("count(*) AS n_unknown_payment")
    report = write_json(unmatched_summary, f"{output_root}/label_merge_report").first()
    logger.info(
        "%d deciding cases concern an unknown payment", report.n_unknown_payment
    )
    return label_table.read().withColumn("changed", expr("NOT old_label <=> new_label"))


def alert_case_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert-to-case conversion and substantiation rates by month and trigger source."""
    tables = Tables(spark, data_dir)
    outcomes = (
        cases.case_states(tables.raw("investigations"))
        .groupBy("transaction_id")
        .agg(
            expr(
                f"bool_or(review_outcome <=> '{cases.SUBSTANTIATED}') AS substantiated"
            )
        )
    )
    return (
        lookup(
            tables.payment_alerts("event_time", "trigger_source"),
            outcomes,
            ["transaction_id"],
        )
        .groupBy(month_start("event_time").alias("month_start"), "trigger_source")
        .agg(
            count("*").alias("n_alerts"),
            count("substantiated").alias("n_with_case"),
            count_if("substantiated").alias("n_substantiated"),
        )
        .withColumn("conversion_rate", try_divide("n_with_case", "n_alerts"))
        .withColumn("substantiation_rate", try_divide("n_substantiated", "n_with_case"))
    )


def investigation_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cases by their current outcome, with total and mean loss and recovery."""
    return (
        cases.case_states(Tables(spark, data_dir).raw("investigations"))
        .groupBy("review_outcome")
        .agg(
            count("*").alias("n_cases"),
            money_sum("confirmed_loss").alias("total_loss"),
            money_sum("recovery_amount").alias("total_recovery"),
            avg("confirmed_loss").alias("mean_loss"),
            avg("recovery_amount").alias("mean_recovery"),
        )
        .withColumn("recovery_rate", try_divide("total_recovery", "total_loss"))
    )


def case_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily backlog snapshots with the count, age and payment amount of each team's pending cases."""
    tables = Tables(spark, data_dir)
    columns = (
        "case_id",
        "updated_at",
        "transaction_id",
        "investigator_team",
        "case_status",
    )
    return build_backlog_history(
        tables.raw("investigations").select(*columns),
        tables.distinct("payments", "amount"),
    )
