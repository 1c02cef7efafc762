"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSchema:
    """Schema of an input table. Rows with the same `key` are duplicates.

    A column missing from a file is filled from its SQL expression in `defaults`. If it has no default,
    a missing key or `required` column is an error, and any other column is read as null.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)


PAYMENTS = TableSchema(
    columns={
        "transaction_id": "bigint",
        "account_id": "bigint",
        "event_time": "timestamp_ntz",
        "amount": "double",
        "merchant_category": "string",
        "merchant_risk": "double",
        "counterparty_account_id": "bigint",
        "channel": "string",
        "channel_risk": "double",
        "device_id": "bigint",
        "device_risk": "double",
        "geo_hash": "string",
        "geo_distance_score": "double",
        "device_seen_before": "int",
        "geo_seen_before": "int",
        "failed_logins_24h": "int",
        "new_payee_recent": "int",
        "shared_counterparty_risk": "double",
        "num_linked_accounts": "int",
        "label_fraud": "int",
        "label_ato": "int",
        "received_at": "timestamp_ntz",
    },
    key=("transaction_id",),
    required=("account_id", "event_time", "amount"),
    defaults={"received_at": "event_time"},
)

ACCOUNTS = TableSchema(
    columns={
        "account_id": "bigint",
        "customer_id": "bigint",
        "product_type": "string",
        "open_date": "date",
        "current_balance": "double",
        "avg_monthly_turnover": "double",
        "dormant_flag": "int",
    },
    key=("account_id",),
)

CUSTOMERS = TableSchema(
    columns={
        "customer_id": "bigint",
        "customer_segment": "string",
        "kyc_level": "int",
        "age_band": "string",
        "occupation_group": "string",
        "residency_flag": "string",
        "historical_risk_band": "string",
    },
    key=("customer_id",),
)

DEVICES = TableSchema(
    columns={
        "device_id": "bigint",
        "first_seen": "date",
        "last_seen": "date",
        "num_linked_accounts": "int",
        "risk_score_external": "double",
    },
    key=("device_id", "last_seen"),
)

LOGIN_EVENTS = TableSchema(
    columns={
        "login_id": "bigint",
        "account_id": "bigint",
        "event_time": "timestamp_ntz",
        "success_flag": "int",
        "device_id": "bigint",
        "ip_address": "string",
        "geo_hash": "string",
        "browser_fingerprint": "string",
        "password_reset_recent": "int",
        "device_seen_before": "int",
        "label_ato": "int",
        "received_at": "timestamp_ntz",
    },
    key=("login_id",),
    required=("account_id", "event_time"),
    defaults={"received_at": "event_time"},
)

SCORE_LOG = TableSchema(
    columns={
        "transaction_id": "bigint",
        "scored_at": "timestamp_ntz",
        "model_version": "string",
        "logit_score": "double",
        "hgb_score": "double",
        "anomaly_score": "double",
        "ato_score": "double",
    },
    key=("transaction_id",),
    required=(
        "scored_at",
        "model_version",
        "logit_score",
        "hgb_score",
        "anomaly_score",
    ),
)

ALERTS = TableSchema(
    columns={
        "alert_id": "bigint",
        "entity_type": "string",
        "entity_id": "bigint",
        "event_time": "timestamp_ntz",
        "trigger_source": "string",
        "model_score": "double",
    },
    key=("alert_id",),
    required=("entity_type", "entity_id", "event_time"),
)

INVESTIGATIONS = TableSchema(
    columns={
        "case_id": "bigint",
        "transaction_id": "bigint",
        "account_id": "bigint",
        "review_outcome": "string",
        "confirmed_loss": "double",
        "recovery_amount": "double",
        "investigator_team": "string",
        "case_status": "string",
        "updated_at": "timestamp_ntz",
    },
    key=("case_id", "updated_at"),
    required=("transaction_id",),
    # Files without update history contain one row per case, in its closed state.
    defaults={"case_status": "'closed'", "updated_at": "'1970-01-01'"},
)

PAYMENT_FEED = TableSchema(
    columns={
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "landed_at": "timestamp_ntz",
        "raw_line": "string",
    },
    key=("line_id",),
    required=("file_name", "line_no", "landed_at", "raw_line"),
)

TABLES = {
    "payments": PAYMENTS,
    "accounts": ACCOUNTS,
    "customers": CUSTOMERS,
    "devices": DEVICES,
    "login_events": LOGIN_EVENTS,
    "score_log": SCORE_LOG,
    "alerts": ALERTS,
    "investigations": INVESTIGATIONS,
    "payment_feed": PAYMENT_FEED,
}

# Maps alternative column names in input files to their schema names.
COLUMN_ALIASES = {"timestamp": "event_time"}
