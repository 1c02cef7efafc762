"""Features derived from an account's full payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    when,
)

from riskloom.functions.money import money_sum
from riskloom.functions.numeric import count_where
from riskloom.functions.time import DAY, floor_to, to_micros
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import DistributedOrdering
from riskloom.runtime import materialize

FIRST_USE_FLAGS = {
    "first_device_use": "device_id",
    "first_geo_use": "geo_hash",
    "first_payee_use": "counterparty_account_id",
}


def _get_first_use_times(payments: DataFrame, column: str) -> DataFrame:
    non_null_df = payments.filter(isnotnull(column))
    return non_null_df.groupBy("account_id", column).agg(
        F.min("event_time").alias("first_used")
    )


def with_novelty(payments: DataFrame) -> DataFrame:
    """Add `FIRST_USE_FLAGS` and `device_accounts_so_far`. Each is null when its source column is null.

    A flag is 1 if the account has no strictly earlier payment with that value. `device_accounts_so_far`
    counts the distinct accounts that paid with the device up to and including the payment's timestamp.
    """
    first_uses = {
        column: _get_first_use_times(payments, column)
        for column in FIRST_USE_FLAGS.values()
    }
    first_uses["device_id"] = materialize(first_uses["device_id"])

    # First-use events have a null transaction id, so they sort before payments with the same timestamp.
    first_use_events = first_uses["device_id"].withColumnRenamed(
        "first_used", "event_time"
    )
    timeline = payments.unionByName(first_use_events, allowMissingColumns=True)
    result_df = (
        DistributedOrdering(
            timeline, ["device_id"], ["event_time", "transaction_id", "account_id"]
        )
        .running(sums={"device_accounts_so_far": when(isnull("transaction_id"), 1)})
        .filter("transaction_id IS NOT NULL")
    )
    for name, column in FIRST_USE_FLAGS.items():
        result_df = lookup(result_df, first_uses[column], ["account_id", column])
        result_df = result_df.withColumn(
            name, expr("int(event_time = first_used)")
        ).drop("first_used")
    return result_df


def detect_reactivations(
    payments: DataFrame, accounts: DataFrame, min_inactive_days: int
) -> DataFrame:
    """Return payments that reactivate an account, with its spending in the following 24 hours.

    A reactivation follows at least `min_inactive_days` of inactivity or is a dormant account's first payment.
    Payments are grouped into time buckets of that length. A qualifying gap cannot fit within a bucket, so
    only a bucket's first payment can end one. This reduces each account to a few rows before sorting.
    """
    min_gap = min_inactive_days * DAY
    events = payments.withColumn("at", to_micros("event_time")).withColumn(
        "day", floor_to(col("at"), DAY)
    )
    buckets = events.groupBy("account_id", floor_to(col("at"), min_gap)).agg(
        F.min("at").alias("woke_at"), F.max("at").alias("last_at")
    )
    prev_payment_time = lag("last_at").over(
        Window.partitionBy("account_id").orderBy("woke_at")
    )
    reactivations = (
        buckets.withColumn("gap", col("woke_at") - prev_payment_time)
        .join(accounts.select("account_id", "dormant_flag"), "account_id", "left")
        .filter(f"gap >= {min_gap} OR (gap IS NULL AND dormant_flag = 1)")
        .selectExpr("account_id", "woke_at", f"int(gap DIV {DAY}) AS silent_days")
        .withColumn(
            "day",
            explode(
                array(*(floor_to(col("woke_at") + offset, DAY) for offset in (0, DAY)))
            ),
        )
    )
    return (
        lookup(events, materialize(reactivations), ["account_id", "day"], "inner")
        .filter(f"at >= woke_at AND at < woke_at + {DAY}")
        .groupBy("account_id", "woke_at", "silent_days")
        .agg(
            expr("min(IF(at = woke_at, transaction_id, NULL)) AS transaction_id"),
            F.min("event_time").alias("event_time"),
            count("*").alias("payments_24h"),
            money_sum("amount").alias("amount_24h"),
            count_where("device_seen_before = 0").alias("new_device_payments"),
        )
        .drop("woke_at")
    )
