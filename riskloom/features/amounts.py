"""Amount anomaly features relative to account history and merchant category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, expr, lit, stddev_samp, zeroifnull

from riskloom.functions.money import cents
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import DistributedOrdering
from riskloom.operators.quantiles import medians

# Number of preceding payments in the rolling window.
AMOUNT_HISTORY_SIZE = 10


def compute_peer_medians(payments: DataFrame) -> DataFrame:
    """Compute the exact median amount per merchant category as `peer_median`."""
    amounts = payments.filter("merchant_category IS NOT NULL").selectExpr(
        "merchant_category", "amount AS value"
    )
    return medians(amounts, ["merchant_category"], "peer_median")


def overall_median(payments: DataFrame) -> DataFrame:
    """Return one row with the exact `median_amount` of all payments, or no rows if all amounts are null."""
    amounts = payments.selectExpr("explode(array('all')) AS scope", "amount AS value")
    return medians(amounts, ["scope"], "median_amount").drop("scope")


def with_peer_ratio(payments: DataFrame, peer_medians: DataFrame) -> DataFrame:
    """Join `peer_median` from the output of `compute_peer_medians` and add `peer_amount_ratio`."""
    ratio = expr("try_divide(amount, peer_median + 1)")
    return lookup(payments, peer_medians, ["merchant_category"]).withColumn(
        "peer_amount_ratio", ratio
    )


def with_amount_history(payments: DataFrame, in_place: bool = False) -> DataFrame:
    """Add the rolling mean and sample standard deviation of the account's previous ten amounts.

    Null amounts count toward the window size. The mean is null with no prior amounts, and the standard
    deviation is 0 with fewer than two. Using cents avoids floating-point error for identical amounts.
    If payments are already partitioned by account, set `in_place` to use a regular window.
    """

    def build_rolling_stats(window: WindowSpec):
        rolling_window = window.rowsBetween(-AMOUNT_HISTORY_SIZE, -1)
        return {
            "amount_rolling_mean": avg("_cents").over(rolling_window) / 100,
            "amount_rolling_std": zeroifnull(stddev_samp("_cents").over(rolling_window))
            / 100,
        }

    cents_df = payments.withColumn("_cents", cents("amount"))
    order_cols = ["event_time", "transaction_id"]
    if in_place:
        return cents_df.withColumns(
            build_rolling_stats(Window.partitionBy("account_id").orderBy(*order_cols))
        ).drop("_cents")
    ordering = DistributedOrdering(cents_df, ["account_id"], order_cols)
    return ordering.looking_back(
        AMOUNT_HISTORY_SIZE, "_cents", build_rolling_stats
    ).drop("_cents")


def with_amount_z(payments: DataFrame, median_df: DataFrame) -> DataFrame:
    """Add `amount_z` to the output of `with_amount_history`, falling back to `overall_median` without history."""
    median_row = median_df.first()
    baseline = coalesce(
        "amount_rolling_mean", lit(median_row.median_amount if median_row else None)
    )
    return payments.withColumn(
        "amount_z", (col("amount") - baseline) / (col("amount_rolling_std") + 1)
    )
