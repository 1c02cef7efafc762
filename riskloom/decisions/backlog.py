"""Daily investigation backlog history, computed without exploding to one row per case and day.

Cases with the same open date, team and status form a cohort and have the same age. An update only
moves a case between cohorts, so updates are aggregated into per-cohort deltas and only cohorts are
exploded into daily rows. The number of cohorts does not grow with the number of cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lead,
    lit,
    sequence,
    zeroifnull,
)

from riskloom.functions.money import cents
from riskloom.operators.joins import first_per_key, lookup
from riskloom.runtime import materialize_measured

_QUEUE_KEYS = ("investigator_team", "case_status")


def build_backlog_history(updates: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the case count, median and maximum age, and exposure per day, team and status with pending cases.

    A case is pending at the end of a day unless its latest status as of that day is closed. Age is measured
    from its first update, even if it was reopened. The date range ends at the latest update of any case.
    `payments` must be deduplicated. Unmatched payments, refunds and null amounts add no exposure.
    """
    daily_window = Window.partitionBy("backlog_date", *_QUEUE_KEYS)
    count_cols = {
        "up_to": F.sum("n").over(daily_window.orderBy("age")),
        "n_cases": F.sum("n").over(daily_window),
    }

    def age_at_rank(rank: str) -> str:
        return f"min(age) FILTER (WHERE up_to > {rank})"

    return (
        _build_daily_cohorts(updates, payments)
        .withColumn("age", datediff("backlog_date", "opened"))
        .withColumns(count_cols)
        .groupBy("backlog_date", *_QUEUE_KEYS, "n_cases")
        .agg(
            expr(
                f"({age_at_rank('(n_cases - 1) DIV 2')} + {age_at_rank('n_cases DIV 2')}) / 2 AS median_age_days"
            ),
            F.max("age").alias("max_age_days"),
            (F.sum("cents") / 100).alias("exposure"),
        )
    )


def _build_daily_cohorts(updates: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the pending case count `n` and exposure in `cents` per `backlog_date`, queue and `opened` date.

    Only the latest update per case and day is kept, so window partitions have at most one row per day.
    """
    dated_updates = updates.withColumn("day", col("updated_at").cast("date"))
    states, metrics = materialize_measured(
        first_per_key(dated_updates, ["case_id", "day"], desc("updated_at")),
        last_day=F.max("day").cast("string"),
    )
    end_exclusive = date_add(lit(metrics["last_day"]).cast("date"), 1)
    case_window = Window.partitionBy("case_id").orderBy("day")
    intervals = states.withColumns(
        {
            "opened": F.min("day").over(case_window),
            "until": coalesce(lead("day").over(case_window), end_exclusive),
        }
    )
    amounts = payments.filter("amount > 0").select(
        "transaction_id", cents("amount").alias("cents")
    )

    cohort_window = Window.partitionBy(*_QUEUE_KEYS, "opened").orderBy("day")
    cohort_cols = {
        "n": F.sum("n").over(cohort_window),
        "cents": F.sum("cents").over(cohort_window),
        "until": lead("day").over(cohort_window),
    }
    return (
        lookup(intervals.filter("case_status != 'closed'"), amounts, ["transaction_id"])
        .selectExpr(
            *_QUEUE_KEYS,
            "opened",
            "stack(2, day, 1, cents, until, -1, -cents) AS (day, n, cents)",
        )
        .groupBy(*_QUEUE_KEYS, "opened", "day")
        .agg(F.sum("n").alias("n"), zeroifnull(F.sum("cents")).alias("cents"))
        .withColumns(cohort_cols)
        .filter("n > 0")
        .withColumn("offset", explode(sequence(lit(0), datediff("until", "day") - 1)))
        .select(
            date_add("day", "offset").alias("backlog_date"),
            *_QUEUE_KEYS,
            "opened",
            "n",
            "cents",
        )
    )
