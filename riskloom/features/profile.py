"""Payment-level features and account, customer and device enrichment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    hour,
    lit,
    map_from_arrays,
    month,
    try_divide,
    try_element_at,
    weekday,
)

from riskloom.functions.numeric import clip, flag
from riskloom.operators.joins import first_per_key, lookup
from riskloom.runtime import materialize
from riskloom.sources.files import conform_to_schema, empty_table
from riskloom.sources.schemas import ACCOUNTS, CUSTOMERS, TableSchema

ACCOUNT_CONTEXT = (
    "customer_id",
    "product_type",
    "avg_monthly_turnover",
    "current_balance",
    "dormant_flag",
)
CUSTOMER_CONTEXT = ("customer_segment", "age_band", "historical_risk_band")
BASIC_FEATURES = (
    "hour",
    "dayofweek",
    "month",
    "is_weekend",
    "log_amount",
    "is_new_device",
    "is_new_geo",
    "high_amount_vs_turnover",
)

# Fallback for accounts with unknown monthly turnover.
DEFAULT_TURNOVER = 5000.0

# Standard risk scores by merchant category and channel.
MERCHANT_RISK = {
    "grocery": 0.10,
    "retail": 0.20,
    "travel": 0.35,
    "electronics": 0.40,
    "cash_transfer": 0.75,
    "crypto": 0.80,
}
CHANNEL_RISK = {
    "card_present": 0.10,
    "mobile_app": 0.25,
    "ecommerce": 0.45,
    "bank_transfer": 0.55,
}


def build_account_context(
    spark: SparkSession,
    accounts: DataFrame | None,
    customers: DataFrame | None,
    customer_columns: Sequence[str] = CUSTOMER_CONTEXT,
) -> DataFrame:
    """Join accounts to their customer attributes. Missing rows, columns or tables yield nulls."""

    def conform_or_empty(
        df: DataFrame | None, schema: TableSchema, column_names: Sequence[str]
    ) -> DataFrame:
        column_types = {
            name: schema.columns[name] for name in (*schema.key, *column_names)
        }
        return (
            empty_table(spark, column_types)
            if df is None
            else conform_to_schema(df, column_types)
        )

    customer_context = conform_or_empty(customers, CUSTOMERS, customer_columns)
    return conform_or_empty(accounts, ACCOUNTS, ACCOUNT_CONTEXT).join(
        customer_context, "customer_id", "left"
    )


def with_context(payments: DataFrame, context: DataFrame) -> DataFrame:
    """Enrich payments with a per-account table, e.g. from `build_account_context`, in a single join."""
    return lookup(payments, materialize(context), ["account_id"])


def with_novelty_flags(payments: DataFrame) -> DataFrame:
    """Add `is_new_device` and `is_new_geo` from the gateway's `*_seen_before` flags."""
    return payments.withColumns(
        {
            "is_new_device": flag("device_seen_before = 0"),
            "is_new_geo": flag("geo_seen_before = 0"),
        }
    )


def with_basic_features(payments: DataFrame) -> DataFrame:
    """Add `BASIC_FEATURES` to payments enriched by `with_context`. `dayofweek` is 0 for Monday."""
    turnover = coalesce("avg_monthly_turnover", lit(DEFAULT_TURNOVER))
    return with_novelty_flags(payments).withColumns(
        {
            "hour": hour("event_time"),
            "dayofweek": weekday("event_time"),
            "month": month("event_time"),
            "is_weekend": flag("weekday(event_time) >= 5"),
            "log_amount": expr("log1p(IF(amount < 0, 0, amount))"),
            "high_amount_vs_turnover": clip(
                try_divide("amount", turnover + 1), 0.0, 5.0
            ),
        }
    )


def with_current_ratings(payments: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the standard merchant and channel risk scores and the latest external device rating."""
    latest_ratings = first_per_key(
        devices, ["device_id"], desc("last_seen")
    ).selectExpr(
        "device_id",
        "risk_score_external AS rated_device_risk",
        "num_linked_accounts AS rated_linked_accounts",
        "last_seen AS rated_on",
    )
    return lookup(payments, latest_ratings, ["device_id"]).withColumns(
        {
            "list_merchant_risk": _lookup_risk("merchant_category", MERCHANT_RISK),
            "list_channel_risk": _lookup_risk("channel", CHANNEL_RISK),
        }
    )


def _lookup_risk(column: str, risk_scores: Mapping[str, float]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(risk_scores)), lit(list(risk_scores.values()))), column
    )
