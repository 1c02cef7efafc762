"""Incrementally update a stored table of velocity features as payment batches arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnull,
    lit,
    struct,
)

from riskloom.features.velocity import VELOCITY_FEATURES, VELOCITY_INPUTS, with_velocity
from riskloom.functions.numeric import flag
from riskloom.functions.time import DAY, before, to_micros
from riskloom.operators.trailing import Total, with_trailing_measures
from riskloom.runtime import materialize, materialize_measured, scratch_scope
from riskloom.sources.fingerprints import checksum
from riskloom.sources.keyed_table import KeyedTable

_PAYMENT_COLUMNS = ("transaction_id", "account_id", "event_time", *VELOCITY_INPUTS)


@scratch_scope()
def apply_load(table: KeyedTable, payments: DataFrame, load_no: int) -> None:
    """Upsert a batch of deduplicated payments and recompute the stored rows whose windows include them.

    Only stored payments for the same account on the same or an adjacent day are used, and only new or
    changed rows are written. `first_txn_count_24h` counts only payments from the row's own and earlier loads.

    Loads are idempotent: each is recorded with a checksum of its payments and skipped if replayed unchanged.
    If a replay contains additional payments, they are added as if they had been part of the original load.
    """
    load_id = f"load-{load_no}-{payments.agg(checksum(payments.select('transaction_id'))).first()[0]}"
    if table.has_applied(load_id):
        return
    batch_df = payments.select(*_PAYMENT_COLUMNS).withColumn("load_no", lit(load_no))
    if table.exists():
        upsert_df = _get_rows_to_upsert(table.read(), materialize(batch_df), load_no)
    else:
        upsert_df = with_velocity(batch_df).withColumn(
            "first_txn_count_24h", col("txn_count_24h")
        )
    table.upsert(upsert_df, load_id)


def _get_rows_to_upsert(
    existing_df: DataFrame, batch_df: DataFrame, load_no: int
) -> DataFrame:
    # A payment can affect rows on the same day and the next. The previous day is only read for lookback.
    account_days, date_range = materialize_measured(
        batch_df.selectExpr(
            "account_id", "event_time", "explode(array(-1, 0, 1)) AS shift"
        )
        .groupBy("account_id", expr("date_add(date(event_time), shift) AS day"))
        .agg(expr("bool_or(shift >= 0) AS revisable")),
        first=F.min("day"),
        last=F.max("day"),
    )
    if date_range["first"] is None:
        return existing_df.limit(0)

    feature_values = struct(*VELOCITY_FEATURES, "first_txn_count_24h")
    in_range = ~before("event_time", date_range["first"]) & before(
        "event_time", date_range["last"] + timedelta(days=1)
    )
    context_df, metrics = materialize_measured(
        existing_df.filter(in_range)
        .withColumn("day", col("event_time").cast("date"))
        .join(account_days, ["account_id", "day"])
        .select(
            *batch_df.columns,
            "first_txn_count_24h",
            "revisable",
            feature_values.alias("stored_values"),
        ),
        last_load=greatest(F.max("load_no"), lit(load_no)),
    )
    new_payments = batch_df.join(
        context_df.select("transaction_id"), "transaction_id", "left_anti"
    )
    features = with_velocity(
        context_df.unionByName(new_payments, allowMissingColumns=True)
    )
    return (
        _with_initial_counts(features, load_no, metrics["last_load"])
        .filter(
            isnull("stored_values")
            | (col("revisable") & (feature_values != col("stored_values")))
        )
        .select(*existing_df.columns)
    )


def _with_initial_counts(
    features: DataFrame, load_no: int, last_load_no: int
) -> DataFrame:
    """Recompute `first_txn_count_24h` for loads from `load_no` onward. The last load reuses `txn_count_24h`."""
    as_of_counts = {
        f"as_of_{as_of_load}": Total(
            flag(f"amount IS NOT NULL AND load_no <= {as_of_load}"), DAY
        )
        for as_of_load in range(load_no, last_load_no)
    }
    if as_of_counts:
        features = with_trailing_measures(
            features,
            ["account_id"],
            to_micros("event_time"),
            as_of_counts,
            ["transaction_id"],
        )
    updated_count = get(array(*as_of_counts, "txn_count_24h"), col("load_no") - load_no)
    return features.withColumn(
        "first_txn_count_24h", coalesce(updated_count, "first_txn_count_24h")
    )
