"""Account takeover signals derived from login events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lag, lit

from riskloom.functions.money import cents
from riskloom.functions.numeric import flag
from riskloom.functions.time import DAY, SECOND, floor_to, from_micros, to_micros
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import DistributedOrdering
from riskloom.operators.reshape import union_all
from riskloom.operators.trailing import Total, with_trailing_measures
from riskloom.runtime import materialize

LOGIN_INPUTS = (
    "success_flag",
    "device_seen_before",
    "password_reset_recent",
    "geo_hash",
)
LOGIN_SIGNALS = (
    "is_failed",
    "is_new_device",
    "is_reset",
    "geo_changed",
    "failed_prior_24h",
)
IS_RISKY_LOGIN = (
    "success_flag = 1 AND device_seen_before = 0 AND password_reset_recent = 1"
)


def with_login_signals(logins: DataFrame) -> DataFrame:
    """Add `LOGIN_SIGNALS` to deduplicated logins with a non-null account id. The signals are never null."""
    geo_change_df = DistributedOrdering(
        logins, ["account_id"], ["event_time", "login_id"]
    ).looking_back(
        1,
        "geo_hash",
        lambda window: {
            "geo_changed": flag(lag("geo_hash").over(window) != col("geo_hash"))
        },
    )
    flagged_logins = geo_change_df.withColumns(
        {
            "is_failed": flag("success_flag = 0"),
            "is_new_device": flag("device_seen_before = 0"),
            "is_reset": flag("password_reset_recent = 1"),
        }
    )
    return with_trailing_measures(
        flagged_logins,
        keys=["account_id"],
        at=to_micros("event_time"),
        measures={"failed_prior_24h": Total(col("is_failed"), DAY)},
        row_id=["login_id"],
        sized_by=logins,
    )


def build_login_context(payments: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the failed login count in the prior 24 hours and the latest successful login for each payment.

    Logins and payments are unioned into one timeline per account to avoid a range join. A failure at
    time t counts for payments in (t, t + 24h], and successful logins are forward-filled.
    """
    login_events = logins.withColumn("at", to_micros("event_time"))
    failure_deltas = login_events.filter("success_flag = 0").selectExpr(
        "account_id",
        "login_id",
        f"stack(2, at + 1, 1, at + {DAY + 1}, -1) AS (at, failures)",
    )
    successes = login_events.filter("success_flag = 1").selectExpr(
        "account_id",
        "login_id",
        "at",
        "struct(at, login_id, password_reset_recent, device_id) AS login",
    )
    payment_events = payments.select(
        "account_id", "transaction_id", "device_id", to_micros("event_time").alias("at")
    )

    # Login rows have a null transaction id, so they sort before payments with the same timestamp.
    timeline = DistributedOrdering(
        union_all([payment_events, failure_deltas, successes]),
        ["account_id"],
        ["at", "transaction_id", "login_id"],
    )
    return (
        timeline.running(
            sums={"failures": col("failures")}, maxima={"login": col("login")}
        )
        .filter("transaction_id IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "coalesce(failures, 0) AS failed_logins_prior_24h",
            "login.login_id AS last_login_id",
            f"(at - login.at) DIV {SECOND} AS seconds_since_login",
            "login.password_reset_recent AS password_reset_recent",
            "login.device_id = device_id AS same_device",
        )
    )


def payments_after_risky_logins(
    logins: DataFrame, payments: DataFrame, window_micros: int
) -> DataFrame:
    """Aggregate the account's payments within `window_micros` after each risky login, omitting logins with none.

    A risky login is a successful login from a new device after a password reset. Time is split into buckets
    of `window_micros`, so a login's window covers the rest of its own bucket and the start of the next.
    Both parts are computed as running totals, one backward and one forward, which avoids a range join.
    """
    bucket = floor_to(col("at"), window_micros).alias("stretch")
    partition_keys = ["account_id", "stretch", "direction"]
    window_bounds = (
        logins.filter(IS_RISKY_LOGIN)
        .withColumn("at", to_micros("event_time"))
        .select("*", bucket)
        .selectExpr(
            "login_id",
            "account_id",
            "event_time AS login_time",
            f"stack(2, stretch, -1, -at, stretch + {window_micros}, 1, at + {window_micros}) AS (stretch, direction, reach)",
        )
    )
    payment_totals = (
        payments.withColumn("at", to_micros("event_time"))
        .select("*", bucket, explode(lit([-1, 1])).alias("direction"))
        .transform(
            lookup,
            window_bounds.select(*partition_keys).distinct(),
            partition_keys,
            "left_semi",
        )
        .groupBy(*partition_keys, "at", expr("direction * at AS reach"))
        .agg(count("*").alias("n"), F.sum(cents("greatest(amount, 0)")).alias("cents"))
    )
    # Payments have a null login id and sort first on ties, which makes the window bounds inclusive.
    return (
        DistributedOrdering(
            materialize(union_all([window_bounds, payment_totals])),
            partition_keys,
            ["reach", "login_id"],
        )
        .running(
            sums={"n": col("n"), "cents": col("cents")},
            maxima={"negated_first": -col("at")},
        )
        .filter("login_id IS NOT NULL AND n > 0")
        .groupBy("login_id", "account_id", "login_time")
        .agg(
            F.sum("n").alias("n_payments"),
            from_micros(-F.max("negated_first")).alias("first_payment_time"),
            (F.sum("cents") / 100).alias("amount_at_risk"),
        )
    )
