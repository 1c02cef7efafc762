"""Credential stuffing detection: a single IP address trying stolen passwords on many accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from riskloom.functions.money import cents
from riskloom.functions.numeric import count_where
from riskloom.functions.time import DAY, HOUR, to_micros
from riskloom.operators.intervals import interval_sums
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import DistributedOrdering
from riskloom.runtime import materialize


def detect_stuffing_waves(
    logins: DataFrame, min_accounts: int, max_gap: int = HOUR
) -> DataFrame:
    """Return one row per attack wave and targeted account, given deduplicated logins.

    Logins are sessionized by IP address, with at most `max_gap` between consecutive logins. A session
    is identified by its first login and counts as a wave if logins fail on at least `min_accounts`
    accounts. `entered_at` is the account's first successful login in the wave. Long sessions are
    split across tasks, so session length is unbounded.
    """
    login_events = materialize(logins.filter("ip_address != ''")).withColumn(
        "at", to_micros("event_time")
    )
    session_start = expr(
        f"IF(previous IS NULL OR at - previous > {max_gap}, struct(at, login_id), NULL)"
    )
    account_attempts = materialize(
        DistributedOrdering(login_events, ["ip_address"], ["at", "login_id"])
        .with_earlier_maximum("previous", col("at"))
        .running(maxima={"opening": session_start})
        .groupBy(col("opening.login_id").alias("wave_id"), "account_id", "ip_address")
        .agg(
            count("*").alias("n_logins"),
            count_where("success_flag = 0").alias("n_failed"),
            expr("min(event_time) FILTER (WHERE success_flag = 1) AS entered_at"),
        )
    )
    waves = (
        account_attempts.groupBy("wave_id")
        .agg(
            F.sum("n_logins").alias("wave_logins"),
            count("account_id").alias("wave_accounts"),
            count_where("account_id IS NOT NULL AND n_failed > 0").alias(
                "failed_accounts"
            ),
        )
        .filter(col("failed_accounts") >= min_accounts)
    )
    return lookup(
        account_attempts.filter("account_id IS NOT NULL"), waves, ["wave_id"], "inner"
    ).select(
        "wave_id",
        "account_id",
        "ip_address",
        "wave_logins",
        "wave_accounts",
        "n_failed",
        "entered_at",
    )


def with_amount_at_risk(
    waves: DataFrame, payments: DataFrame, window_micros: int = DAY
) -> DataFrame:
    """Add each account's total outflow in [entered_at, entered_at + window_micros], or 0 if there is none."""
    waves = materialize(waves)
    compromised_accounts = waves.filter("entered_at IS NOT NULL").withColumn(
        "opens", to_micros("entered_at")
    )
    outflows = interval_sums(
        compromised_accounts.withColumn("closes", col("opens") + window_micros),
        payments.filter("amount > 0").withColumn("at", to_micros("event_time")),
        "account_id",
        "wave_id",
        {"cents": cents("amount")},
    )
    amount_at_risk = (zeroifnull("cents") / 100).alias("amount_at_risk")
    return waves.join(outflows, ["wave_id", "account_id"], "left").select(
        *waves.columns, amount_at_risk
    )
