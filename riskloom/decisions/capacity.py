"""Alert thresholds calibrated to investigator capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from riskloom.functions.numeric import count_where, ratio_or_zero
from riskloom.functions.time import HOLDOUT, TRAIN
from riskloom.operators.ordering import DistributedOrdering
from riskloom.operators.reshape import literal_table
from riskloom.runtime import materialize_measured

_COUNT_CONDITIONS = {
    "train_alerts": f"split = '{TRAIN}'",
    "holdout_alerts": f"split = '{HOLDOUT}'",
    "labelled_alerts": f"split = '{HOLDOUT}' AND label_fraud IS NOT NULL",
    "fraud_alerts": f"split = '{HOLDOUT}' AND label_fraud = 1",
}


def calibrate_thresholds(
    decisions: DataFrame, capacity_percents: Sequence[int]
) -> DataFrame:
    """Return the lowest training `fraud_score` threshold that fits each alert capacity, with holdout metrics.

    Tied scores always fall on the same side of a threshold. If the rows with the highest score
    already exceed the capacity, the threshold is null and no alerts are raised.
    """
    score_counts, totals = materialize_measured(
        decisions.filter("fraud_score IS NOT NULL")
        .groupBy("fraud_score")
        .agg(
            *(
                count_where(condition).alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        .selectExpr(
            "*", "-fraud_score AS negated", "train_alerts > 0 AS seen_in_training"
        ),
        n_train=zeroifnull(F.sum("train_alerts")),
        n_fraud=zeroifnull(F.sum("fraud_alerts")),
    )
    capacities = {
        percent: totals["n_train"] * percent // 100 for percent in capacity_percents
    }
    stack_args = ", ".join(
        f"{percent}, {capacity}L" for percent, capacity in capacities.items()
    )
    thresholds = (
        DistributedOrdering(score_counts, [], ["negated"])
        .running(sums={name: col(name) for name in _COUNT_CONDITIONS})
        .selectExpr(
            "*",
            f"stack({len(capacities)}, {stack_args}) AS (capacity_percent, capacity)",
        )
        .filter("seen_in_training AND train_alerts <= capacity")
        .groupBy("capacity_percent")
        .agg(
            F.min("fraud_score").alias("threshold"),
            *(F.max(name).alias(name) for name in _COUNT_CONDITIONS),
        )
    )
    return (
        literal_table(
            decisions.sparkSession,
            capacities.items(),
            {"capacity_percent": "int", "capacity": "bigint"},
        )
        .join(thresholds, "capacity_percent", "left")
        .fillna(0, list(_COUNT_CONDITIONS))
        .withColumn(
            "holdout_precision", ratio_or_zero("fraud_alerts", "labelled_alerts")
        )
        .withColumn(
            "holdout_recall", ratio_or_zero("fraud_alerts", lit(totals["n_fraud"]))
        )
        .drop("labelled_alerts", "fraud_alerts")
    )
