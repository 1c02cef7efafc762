"""Monthly account behaviour compared with the account's history and its peer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from riskloom.functions.money import money_sum
from riskloom.functions.time import month_start
from riskloom.operators.joins import lookup
from riskloom.operators.quantiles import medians
from riskloom.operators.reshape import melt
from riskloom.runtime import materialize

# Maps each shift feature to the column whose distribution it compares.
SHIFT_COLUMNS = {
    "category_shift": "merchant_category",
    "channel_shift": "channel",
    "geo_shift": "geo_hash",
}

_ACCOUNT_MONTH_KEYS = ["account_id", "month_start"]


def compute_behaviour_shifts(payments: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute historical and peer spend ratios and the `SHIFT_COLUMNS` features per account and active month.

    `payments` must be deduplicated, and `segments` maps each account to its `customer_segment`. A shift is the
    total variation distance between the month's distribution and that of all prior months: 0 if identical, 1 if
    disjoint. Payments are pre-aggregated by month, so window partitions have at most one row per month.
    """
    payments = payments.withColumn("month_start", month_start("event_time"))
    payments = materialize(
        payments.select(*_ACCOUNT_MONTH_KEYS, "amount", *SHIFT_COLUMNS.values())
    )
    monthly_stats = materialize(
        payments.groupBy(*_ACCOUNT_MONTH_KEYS)
        .agg(
            count("*").alias("n_payments"),
            money_sum("greatest(amount, 0)").alias("spend"),
        )
        .withColumn("n_earlier", F.sum("n_payments").over(_prior_months_window()))
        .withColumn(
            "own_spend_ratio",
            col("spend") / (avg("spend").over(_prior_months_window()) + 1),
        )
        .join(segments.select("account_id", "customer_segment"), "account_id", "left")
    )
    peer_keys = ["month_start", "customer_segment"]
    peer_medians = medians(
        monthly_stats.dropna(subset=peer_keys).withColumnRenamed("spend", "value"),
        peer_keys,
        "peer_spend",
    )
    return lookup(
        monthly_stats.join(
            _compute_distribution_shifts(payments, monthly_stats),
            _ACCOUNT_MONTH_KEYS,
            "left",
        ),
        peer_medians,
        peer_keys,
    ).selectExpr(
        *_ACCOUNT_MONTH_KEYS,
        "n_payments",
        "spend",
        "own_spend_ratio",
        *SHIFT_COLUMNS,
        "spend / (peer_spend + 1) AS peer_spend_ratio",
    )


def _prior_months_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy("account_id", *keys)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_distribution_shifts(
    payments: DataFrame, monthly_stats: DataFrame
) -> DataFrame:
    """Compute total variation distance as the sum of share increases, so values absent from a month need no row."""
    share_increase = expr(
        "greatest(count / n_payments - zeroifnull(count_earlier) / n_earlier, 0)"
    )
    return (
        melt(
            payments,
            _ACCOUNT_MONTH_KEYS,
            list(SHIFT_COLUMNS.values()),
            "dimension",
            "string",
        )
        .groupBy(*_ACCOUNT_MONTH_KEYS, "dimension", "value")
        .count()
        .withColumn(
            "count_earlier",
            F.sum("count").over(_prior_months_window("dimension", "value")),
        )
        .join(monthly_stats.filter("n_earlier > 0"), _ACCOUNT_MONTH_KEYS)
        .groupBy(*_ACCOUNT_MONTH_KEYS)
        .agg(
            *(
                F.sum(when(col("dimension") == column, share_increase)).alias(name)
                for name, column in SHIFT_COLUMNS.items()
            )
        )
    )
