"""Jobs that compute individual feature groups and the feature table shared by the models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.decisions.scorecards import LOGIN_TAKEOVER, apply_calibrated_scorecards
from riskloom.features import amounts, history, profile
from riskloom.features.behaviour import SHIFT_COLUMNS, compute_behaviour_shifts
from riskloom.features.episodes import detect_probing_episodes
from riskloom.features.incremental import apply_load
from riskloom.features.logins import (
    LOGIN_INPUTS,
    LOGIN_SIGNALS,
    build_login_context,
    with_login_signals,
)
from riskloom.features.reviews import PARTIES, prior_reviews
from riskloom.features.stuffing import detect_stuffing_waves, with_amount_at_risk
from riskloom.features.table import (
    FEATURE_INPUTS,
    FEATURE_TABLE_SCHEMA,
    Baselines,
    build_features,
)
from riskloom.features.velocity import VELOCITY_FEATURES, VELOCITY_INPUTS, with_velocity
from riskloom.functions.time import HOLDOUT, TRAIN, before, in_split
from riskloom.operators.reshape import union_all
from riskloom.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.files import write_parquet
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import CUSTOMERS
from riskloom.sources.tables import Tables

logger = logging.getLogger(__name__)

MONTHLY_LOADS = (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1))


def feature_store_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    splits: Sequence[str] = (TRAIN, HOLDOUT),
    training_baselines: Baselines | None = None,
) -> DataFrame:
    """Build the feature table and write it to `output_dir/features`, partitioned by split.

    Each split is computed independently, so history, medians and graph features never leak across splits.
    Payments without an account are counted and quarantined in `output_dir/rejected_payments`. Pass
    `training_baselines` already fitted on these payments to avoid refitting them.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    payments = tables.payments(*FEATURE_INPUTS, *Baselines.INPUTS, "label_ato")
    accounts = tables.optional("accounts")
    customers = tables.optional("customers")
    protected_columns = [
        name for name in settings.protected_columns if name in CUSTOMERS.columns
    ]
    columns = dict.fromkeys([*FEATURE_TABLE_SCHEMA, *protected_columns])
    customer_columns = [name for name in columns if name in CUSTOMERS.columns]

    def build_split_features(split: str) -> DataFrame:
        split_payments = payments.filter(in_split(split, settings.holdout_start))
        baselines = training_baselines if split == TRAIN else None
        features = build_features(
            split_payments, accounts, customers, baselines, customer_columns
        )
        return features.withColumn("split", lit(split)).select(*columns)

    def write_rejected_payments() -> None:
        rejected = write_parquet(
            tables.distinct("payments").filter("account_id IS NULL"),
            f"{output_root}/rejected_payments",
        )
        logger.info("Set aside %d payments without an account", rejected.count())

    with scratch_scope():
        _, *split_features = run_concurrently(
            spark,
            write_rejected_payments,
            *(partial(build_split_features, split) for split in splits),
        )
        return write_parquet(
            union_all(split_features), f"{output_root}/features", ["split"]
        )


def basic_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with account and customer context and with time, amount and novelty features."""
    tables = Tables(spark, data_dir)
    payments = tables.payments("amount", "device_seen_before", "geo_seen_before")
    context = profile.build_account_context(
        spark, tables.optional("accounts"), tables.optional("customers")
    )
    return profile.with_basic_features(profile.with_context(payments, context)).select(
        "transaction_id",
        *profile.ACCOUNT_CONTEXT,
        *profile.CUSTOMER_CONTEXT,
        *profile.BASIC_FEATURES,
    )


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account velocity features over the 1-hour and 24-hour windows before each payment."""
    payments = Tables(spark, data_dir).payments(*VELOCITY_INPUTS)
    return with_velocity(payments).select(
        "transaction_id", "account_id", *VELOCITY_FEATURES
    )


def incremental_velocity_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_starts: Sequence[date] = MONTHLY_LOADS,
) -> DataFrame:
    """Incrementally update the velocity table from payments batched by arrival time.

    Late-arriving payments update the existing rows they affect. A rerun skips completed, unchanged
    batches and processes any payments that have arrived since.
    """
    payments = Tables(spark, data_dir).payments(*VELOCITY_INPUTS, "received_at")
    velocity_table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/velocity_table",
        ["transaction_id"],
    )
    for load_no, next_start in enumerate([*load_starts, date.max], start=1):
        apply_load(
            velocity_table, payments.filter(before("received_at", next_start)), load_no
        )
        payments = payments.filter(~before("received_at", next_start))
    return velocity_table.read().select(
        "transaction_id", "load_no", "first_txn_count_24h", *VELOCITY_FEATURES
    )


def amount_deviation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score against the account's previous ten payments."""
    payments = materialize(Tables(spark, data_dir).payments("amount"))
    with_history, overall_median = run_concurrently(
        spark,
        partial(amounts.with_amount_history, payments),
        partial(amounts.overall_median, payments),
    )
    return amounts.with_amount_z(with_history, overall_median).select(
        "transaction_id",
        "account_id",
        "amount_rolling_mean",
        "amount_rolling_std",
        "amount_z",
    )


def peer_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the exact median of its merchant category."""
    payments = Tables(spark, data_dir).payments("amount", "merchant_category")
    payments = materialize(
        payments.select("transaction_id", "amount", "merchant_category")
    )
    return amounts.with_peer_ratio(
        payments, amounts.compute_peer_medians(payments)
    ).select("transaction_id", "merchant_category", "peer_median", "peer_amount_ratio")


def risk_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each payment's risk ratings from the standard lookups and its device's latest external rating."""
    tables = Tables(spark, data_dir)
    payments = tables.distinct("payments", "merchant_category", "channel", "device_id")
    return profile.with_current_ratings(payments, tables.raw("devices")).select(
        "transaction_id",
        "list_merchant_risk",
        "list_channel_risk",
        "rated_device_risk",
        "rated_linked_accounts",
        "rated_on",
    )


def holdout_features_frozen(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute holdout features from the training period's graph and medians to avoid data leakage.

    The baselines are saved to `output_dir/baselines` and reloaded before being applied.
    """
    payments = materialize(Tables(spark, data_dir).payments(*Baselines.INPUTS))
    baselines_path = f"{resolve_output_folder(spark, output_dir)}/baselines"
    _, with_history = run_concurrently(
        spark,
        lambda: Baselines.fit(
            payments.filter(in_split(TRAIN, settings.holdout_start))
        ).save(baselines_path),
        lambda: amounts.with_amount_history(payments),
    )
    holdout = with_history.filter(in_split(HOLDOUT, settings.holdout_start))
    return (
        Baselines.load(spark, baselines_path)
        .apply(holdout)
        .select(
            "transaction_id",
            "account_id",
            "graph_degree",
            "graph_pagerank",
            "graph_community_fraud_ratio",
            "peer_amount_ratio",
            "amount_z",
        )
    )


def novelty_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive novelty features from payment history rather than from gateway-supplied flags."""
    payments = Tables(spark, data_dir).payments(*history.FIRST_USE_FLAGS.values())
    return history.with_novelty(payments).select(
        "transaction_id", *history.FIRST_USE_FLAGS, "device_accounts_so_far"
    )


def dormant_account_activation(
    spark: SparkSession, data_dir: str, *, min_silent_days: int = 90
) -> DataFrame:
    """Detect reactivated dormant accounts and compute their spend in the first 24 hours."""
    tables = Tables(spark, data_dir)
    payments = tables.payments("amount", "device_seen_before")
    return history.detect_reactivations(
        payments, tables.raw("accounts"), min_silent_days
    ).select(
        "transaction_id",
        "account_id",
        "event_time",
        "silent_days",
        "payments_24h",
        "amount_24h",
        "new_device_payments",
    )


def prior_case_outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time review history features for each payment's account, device and payee."""
    tables = Tables(spark, data_dir)
    case_updates = tables.distinct(
        "investigations", "transaction_id", "case_status", "review_outcome"
    )
    return prior_reviews(
        tables.distinct("payments", "event_time", *PARTIES.values()), case_updates
    )


def account_behaviour_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's monthly spend and behaviour with its own history, and its spend with peers."""
    tables = Tables(spark, data_dir)
    segments = profile.build_account_context(
        spark, tables.raw("accounts"), tables.raw("customers"), ["customer_segment"]
    )
    return compute_behaviour_shifts(
        tables.payments("amount", *SHIFT_COLUMNS.values()), segments
    )


def card_testing_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    probe_below: float = 10.0,
    min_probes: int = 6,
) -> DataFrame:
    """Detect card testing: bursts of low-value payments from one account, and the larger payments that follow."""
    payments = Tables(spark, data_dir).payments(
        "amount", "counterparty_account_id", "label_fraud"
    )
    return detect_probing_episodes(payments, probe_below, min_probes)


def credential_stuffing_waves(
    spark: SparkSession, data_dir: str, *, min_accounts: int = 3
) -> DataFrame:
    """Detect credential stuffing by IP address, reporting targeted and compromised accounts and the amount at risk."""
    tables = Tables(spark, data_dir)
    logins = tables.distinct(
        "login_events", "account_id", "event_time", "success_flag", "ip_address"
    )
    return with_amount_at_risk(
        detect_stuffing_waves(logins, min_accounts), tables.payments("amount")
    )


def login_context_for_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its account's recent failed logins and last successful login."""
    tables = Tables(spark, data_dir)
    logins = tables.logins("success_flag", "device_id", "password_reset_recent")
    return build_login_context(tables.payments("device_id"), logins)


def login_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each login's account takeover signals and a risk score calibrated to the takeover base rate."""
    signals = with_login_signals(Tables(spark, data_dir).logins(*LOGIN_INPUTS))
    return apply_calibrated_scorecards(
        signals,
        ["login_id", "account_id", *LOGIN_SIGNALS],
        {"takeover_risk": LOGIN_TAKEOVER},
    )
