"""Detect card testing: bursts of low-value payments used to validate stolen card details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from riskloom.functions.money import cents
from riskloom.functions.numeric import count_where
from riskloom.functions.time import HOUR, to_micros
from riskloom.operators.intervals import interval_sums
from riskloom.operators.ordering import DistributedOrdering
from riskloom.runtime import materialize


def detect_probing_episodes(
    payments: DataFrame, probe_threshold: float, min_probes: int, max_gap: int = HOUR
) -> DataFrame:
    """Sessionize probes by account and return one row per episode with at least `min_probes` probes.

    `payments` must be deduplicated. A probe has 0 < amount < `probe_threshold`, and consecutive probes in
    an episode are at most `max_gap` apart. A follow-up is any payment at or above the threshold from the
    episode's start until `max_gap` after its end. `episode_id` is the first probe's transaction id.
    Episodes can be of any length because long ones are split across tasks.
    """
    events = materialize(payments.filter("amount > 0")).withColumn(
        "at", to_micros("event_time")
    )
    is_probe = col("amount") < probe_threshold
    episode_start = expr(
        f"IF(previous IS NULL OR at - previous > {max_gap}, struct(at, transaction_id), NULL)"
    )
    episodes = materialize(
        DistributedOrdering(
            events.filter(is_probe), ["account_id"], ["at", "transaction_id"]
        )
        .with_earlier_maximum("previous", col("at"))
        .running(maxima={"opening": episode_start})
        .groupBy(col("opening.transaction_id").alias("episode_id"), "account_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("n_probes"),
            count_where("label_fraud = 1").alias("n_fraud_probes"),
            count_distinct("counterparty_account_id").alias("n_counterparties"),
        )
        .filter(col("n_probes") >= min_probes)
    )
    follow_ups = interval_sums(
        episodes.withColumns(
            {
                "opens": to_micros("started_at"),
                "closes": to_micros("ended_at") + max_gap,
            }
        ),
        events.filter(~is_probe),
        "account_id",
        "episode_id",
        {"n_follow_ups": lit(1), "follow_up_amount": cents("amount")},
    )
    enriched_episodes = episodes.join(follow_ups, ["episode_id", "account_id"])
    return enriched_episodes.withColumn(
        "follow_up_amount", col("follow_up_amount") / 100
    )
