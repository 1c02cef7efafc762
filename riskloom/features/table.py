"""The per-payment feature table shared by training, scoring and monitoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from riskloom.features.amounts import (
    overall_median,
    compute_peer_medians,
    with_amount_history,
    with_amount_z,
    with_peer_ratio,
)
from riskloom.features.profile import (
    CUSTOMER_CONTEXT,
    build_account_context,
    with_basic_features,
)
from riskloom.features.velocity import VELOCITY_INPUTS, with_velocity
from riskloom.graph.features import (
    GRAPH_FEATURES,
    compute_graph_features,
    with_graph_features,
)
from riskloom.graph.links import LINK_INPUTS
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import choose_num_partitions
from riskloom.operators.trailing import find_skewed_keys
from riskloom.runtime import (
    run_concurrently,
    materialize,
    materialize_counted,
    materialize_measured,
)
from riskloom.sources import filesystem
from riskloom.sources.files import require_columns
from riskloom.sources.schemas import PAYMENTS

# Ordered input features and their types, shared by all payment models.
MODEL_FEATURE_TYPES = {
    "amount": "double",
    "log_amount": "double",
    "channel_risk": "double",
    "device_risk": "double",
    "is_new_device": "int",
    "is_new_geo": "int",
    "txn_count_1h": "bigint",
    "txn_count_24h": "bigint",
    "txn_amount_sum_1h": "double",
    "unique_merchants_1h": "bigint",
    "unique_devices_24h": "bigint",
    "unique_geos_24h": "bigint",
    "num_linked_accounts": "int",
    "geo_distance_score": "double",
    "high_amount_vs_turnover": "double",
    "amount_z": "double",
    "peer_amount_ratio": "double",
    "hour": "int",
    "dayofweek": "int",
    "is_weekend": "int",
    "merchant_risk": "double",
    "failed_logins_24h": "int",
    "new_payee_recent": "int",
    "shared_counterparty_risk": "double",
    "graph_degree": "bigint",
    "graph_neighbor_fraud_ratio": "double",
    "graph_pagerank": "double",
    "graph_community_fraud_ratio": "double",
}
MODEL_FEATURES = tuple(MODEL_FEATURE_TYPES)

# Required payment columns. Graph features also use counterparties and labels when present.
FEATURE_INPUTS = (
    "transaction_id",
    "account_id",
    "event_time",
    *VELOCITY_INPUTS,
    "device_seen_before",
    "geo_seen_before",
    *(
        name
        for name in MODEL_FEATURES
        if name in PAYMENTS.columns and name not in VELOCITY_INPUTS
    ),
)

# Relative tolerance for floating-point noise when comparing feature values.
FEATURE_TOLERANCE = 1e-12

FEATURE_TABLE_SCHEMA = {
    "transaction_id": "bigint",
    "account_id": "bigint",
    "event_time": "timestamp_ntz",
    "split": "string",
    "customer_segment": "string",
    "age_band": "string",
    "label_fraud": "int",
    "label_ato": "int",
    **MODEL_FEATURE_TYPES,
}


@dataclass(frozen=True)
class Baselines:
    """Statistics fitted over a whole period: graph features and median amounts.

    Fitting on the payments being featurized leaks future data and those payments' own labels.
    To avoid leakage, fit and save on an earlier period, then apply to later payments.
    """

    INPUTS: ClassVar = ("amount", "merchant_category", *LINK_INPUTS)

    graph: DataFrame
    peers: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame) -> Baselines:
        """Fit baselines on deduplicated payments with a non-null `account_id`."""
        return cls(
            *run_concurrently(
                payments.sparkSession,
                lambda: compute_graph_features(payments),
                lambda: materialize(compute_peer_medians(payments)),
                lambda: overall_median(payments),
            )
        )

    def save(self, path: str) -> None:
        """Write the baselines to `path`, overwriting any existing ones."""
        for field in fields(self):
            getattr(self, field.name).write.mode("overwrite").parquet(
                f"{path}/{field.name}"
            )

    @classmethod
    def missing(cls, spark: SparkSession, path: str) -> list[str]:
        """Return the names of the baseline tables missing from `path`."""
        return [
            f.name
            for f in fields(cls)
            if not filesystem.any_match(spark, f"{path}/{f.name}/*.parquet")
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Baselines:
        """Load the baselines saved at `path`."""
        if missing := cls.missing(spark, path):
            raise FileNotFoundError(
                f"The baselines {missing} have not been saved in {path}"
            )
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )

    def apply(self, payments: DataFrame, context: DataFrame | None = None) -> DataFrame:
        """Add graph features, `peer_amount_ratio` and `amount_z` to the output of `with_amount_history`.

        Any per-account `context` columns are added in the same join as the graph features.
        """
        return with_graph_features(
            self.compare_amounts(payments), self.per_account(context)
        )

    def compare_amounts(self, payments: DataFrame) -> DataFrame:
        """Add `peer_amount_ratio` and `amount_z` to the output of `with_amount_history`."""
        return with_peer_ratio(with_amount_z(payments, self.overall), self.peers)

    def per_account(self, context: DataFrame | None = None) -> DataFrame:
        """Return per-account graph features, joined with `context` if provided."""
        return (
            self.graph
            if context is None
            else materialize(self.graph.join(context, "account_id", "full"))
        )


def build_features(
    payments: DataFrame,
    accounts: DataFrame | None = None,
    customers: DataFrame | None = None,
    baselines: Baselines | None = None,
    customer_columns: Sequence[str] = CUSTOMER_CONTEXT,
) -> DataFrame:
    """Add account context and all `MODEL_FEATURES` to deduplicated payments with a non-null `account_id`.

    If `baselines` is omitted, it is fitted on `payments`. Raises if any `FEATURE_INPUTS` column is missing.

    Payments of non-skewed accounts are shuffled once for all windows and the per-account join.
    Skewed accounts, which are too large for one task, are split at each step and give the same results.
    """
    require_columns(payments, FEATURE_INPUTS, "The payment table")
    spark = payments.sparkSession
    keys = ["account_id"]
    payments, n_payments = materialize_counted(payments)

    def compute_window_features() -> tuple[DataFrame, DataFrame | None]:
        hot_keys, metrics = materialize_measured(
            find_skewed_keys(payments, keys, ["transaction_id"]), n=count("*")
        )
        non_skewed, skewed = payments, None
        if metrics["n"]:
            non_skewed, skewed = (
                lookup(payments, hot_keys, keys, how)
                for how in ("left_anti", "left_semi")
            )
            skewed = with_velocity(with_amount_history(skewed), sized_by=skewed)
        non_skewed = non_skewed.repartition(
            choose_num_partitions(spark, n_payments), *keys
        )
        return (
            with_velocity(
                with_amount_history(non_skewed, in_place=True), in_place=True
            ),
            skewed,
        )

    baselines, (non_skewed, skewed) = run_concurrently(
        spark, lambda: baselines or Baselines.fit(payments), compute_window_features
    )
    account_features = baselines.per_account(
        build_account_context(spark, accounts, customers, customer_columns)
    )
    features = non_skewed.join(account_features, keys, "left").fillna(
        0, list(GRAPH_FEATURES)
    )
    if skewed is not None:
        features = features.unionByName(with_graph_features(skewed, account_features))
    return with_basic_features(baselines.compare_amounts(features))
