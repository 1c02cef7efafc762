"""Data profiling jobs: rates, counts, summary statistics and histograms."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    when,
)

from riskloom.decisions.fusion import FUSED_SCORES
from riskloom.features.amounts import compute_peer_medians
from riskloom.features.table import MODEL_FEATURES
from riskloom.features.velocity import VELOCITY_FEATURES, VELOCITY_INPUTS, with_velocity
from riskloom.functions.money import cents
from riskloom.functions.numeric import clip, count_where
from riskloom.functions.time import TRAIN, in_split, split_name
from riskloom.graph.features import GRAPH_FEATURES
from riskloom.models.stack import BOOSTED, LOGISTIC
from riskloom.operators.histograms import exact_histogram, with_bins
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import rank_descending
from riskloom.operators.quantiles import (
    medians,
    order_statistics,
    quantiles,
    value_counts,
)
from riskloom.operators.reshape import literal_table, melt, union_all
from riskloom.plans.decisions import build_logged_decisions
from riskloom.plans.workspace import Workspace
from riskloom.runtime import run_concurrently, materialize
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.tables import Tables

FRAUD_DIMENSIONS = (
    "channel",
    "merchant_category",
    "device_seen_before",
    "geo_seen_before",
)
PROFILED_CATEGORIES = {
    "customers": ("customer_segment", "age_band", "historical_risk_band"),
    "payments": ("label_fraud", "label_ato"),
    "login_events": ("label_ato",),
}

# Clipping bounds for the deviation feature histograms.
DISPLAY_RANGES = {"amount_z": (-5.0, 5.0), "peer_amount_ratio": (0.0, 5.0)}

_EDGE_TOLERANCE = 1e-12


def fraud_rate_by_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = FRAUD_DIMENSIONS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the fraud rate for each dimension value and rank it within its split and dimension."""
    payments = Tables(spark, data_dir).payments("label_fraud", *dimensions)
    payments = payments.withColumn("split", split_name(settings.holdout_start))
    rates = materialize(
        melt(payments, ["split", "label_fraud"], dimensions, "dimension", "string")
        .filter("value IS NOT NULL")
        .groupBy("split", "dimension", col("value").alias("dimension_value"))
        .agg(
            count("*").alias("n_payments"),
            count("label_fraud").alias("n_labelled"),
            count_where("label_fraud = 1").alias("n_fraud"),
            avg("label_fraud").alias("fraud_rate"),
        )
    )
    ranks = rank_descending(rates, ["split", "dimension"], "fraud_rate", "rate_rank")
    ranked = lookup(rates, ranks, ["split", "dimension", "fraud_rate"])
    return ranked.select(*rates.columns, col("rate_rank").cast("int"))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer population and the class balance: counts and shares of each category."""
    tables = Tables(spark, data_dir)
    values = union_all(
        melt(
            tables.distinct(table, *columns), [], columns, "name", "string"
        ).selectExpr(f"concat('{table}.', name) AS source_column", "value AS category")
        for table, columns in PROFILED_CATEGORIES.items()
    )
    counts = (
        values.dropna()
        .groupBy("source_column", "category")
        .agg(count("*").alias("n_rows"))
    )
    totals = counts.groupBy("source_column").agg(F.sum("n_rows").alias("total"))
    return lookup(counts, totals, ["source_column"]).selectExpr(
        *counts.columns, "n_rows / total AS row_share"
    )


def feature_label_separation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feature_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each feature's class means and correlation with the fraud label on the training set."""
    features = Workspace(
        spark, data_dir, output_dir, feature_dir, settings=settings
    ).features([TRAIN])
    correlation = (
        "covar_pop(value, label_fraud) / (stddev_pop(value) * stddev_pop(label_fraud))"
    )
    has_variance = "min(value) < max(value) AND min(label_fraud) < max(label_fraud)"
    feature_stats = (
        melt(features, ["label_fraud"], MODEL_FEATURES, "feature")
        .dropna()
        .groupBy("feature")
        .agg(
            expr("count(*) AS n_values"),
            expr("avg(IF(label_fraud = 1, value, NULL)) AS fraud_mean"),
            expr("avg(IF(label_fraud = 0, value, NULL)) AS legit_mean"),
            expr(
                f"IF({has_variance}, greatest(-1, least(1, {correlation})), NULL) AS correlation"
            ),
        )
    )
    feature_names = literal_table(spark, zip(MODEL_FEATURES), {"feature": "string"})
    return feature_names.join(feature_stats, "feature", "left").selectExpr(
        "feature",
        "coalesce(n_values, 0) AS n_values",
        "fraud_mean",
        "legit_mean",
        "fraud_mean / IF(legit_mean < 0.01D, 0.01D, legit_mean) AS mean_ratio",
        "correlation",
    )


def feature_summary_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feature_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per model feature and split."""
    features = Workspace(
        spark, data_dir, output_dir, feature_dir, settings=settings
    ).features()
    keys = ["split", "feature"]
    values = melt(features, ["split"], MODEL_FEATURES, "feature")
    moments = values.groupBy(*keys).agg(
        count("value").alias("n_values"),
        count_where("value IS NULL").alias("n_null"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )
    quartile_names = ("min_value", "p25", "p50", "p75", "max_value")
    quartile_arrays = quantiles(values, keys, [Fraction(i, 4) for i in range(5)])
    quartiles = quartile_arrays.selectExpr(
        *keys, *(f"quantiles[{i}] AS {name}" for i, name in enumerate(quartile_names))
    )
    return moments.join(quartiles, keys, "left")


def amount_histogram_by_label(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = 60,
    cap: float = 3000.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a histogram of training payment amounts for each fraud label, with amounts capped at `cap`."""
    payments = Tables(spark, data_dir).payments("amount", "label_fraud").dropna()
    payments = payments.filter(in_split(TRAIN, settings.holdout_start))
    counts = value_counts(
        payments.withColumn("value", cents(f"least(amount, {cap})")), ["label_fraud"]
    )
    ranges = counts.groupBy("label_fraud").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        lit(100).alias("unit"),
    )
    return exact_histogram(counts, ranges, ["label_fraud"], bins).withColumnRenamed(
        "n", "n_payments"
    )


def velocity_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Build a histogram of each velocity feature, capped at its exact 99th percentile."""
    velocity = with_velocity(Tables(spark, data_dir).payments(*VELOCITY_INPUTS))
    # Scale to hundredths of a cent so that interpolated percentiles are still integers.
    values = melt(velocity, [], VELOCITY_FEATURES, "feature").withColumn(
        "value", cents("value") * 100
    )
    counts = value_counts(values, ["feature"])
    ranges = (
        order_statistics(counts, ["feature"], [Fraction(0), Fraction(99, 100)])
        .groupBy("feature")
        .agg(
            expr("min(low) AS low"),
            expr("max(low + (high - low) DIV whole * part) AS high"),
            lit(10_000).alias("unit"),
        )
    )
    return exact_histogram(counts, ranges, ["feature"], bins).withColumnRenamed(
        "n", "n_payments"
    )


def feature_histograms_by_label(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = (*DISPLAY_RANGES, *GRAPH_FEATURES),
    bins: int = 30,
    output_dir: str | None = None,
    feature_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build histograms of the deviation and graph features by fraud label on the training set.

    A feature is clipped to its `DISPLAY_RANGES` entry or, if it has none, at its exact 99th
    percentile per label. Empty bins are omitted.
    """
    train = Workspace(
        spark, data_dir, output_dir, feature_dir, settings=settings
    ).features([TRAIN])
    keys = ["feature", "label_fraud"]
    values = melt(train, ["label_fraud"], features, "feature").dropna()
    clip_expr = least("value", col("quantiles")[0])
    for feature, bounds in DISPLAY_RANGES.items():
        clip_expr = when(
            col("feature") == feature, clip(col("value"), *bounds)
        ).otherwise(clip_expr)
    clipped_values = lookup(
        values, quantiles(values, keys, [Fraction(99, 100)]), keys
    ).withColumn("value", clip_expr)
    return (
        with_bins(clipped_values, keys, bins, _EDGE_TOLERANCE)
        .groupBy(*keys, "bin_no", "bin_low", "bin_high")
        .agg(count("*").alias("n_payments"))
    )


def score_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 50, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build histograms of the logged and fused scores by split and true label."""
    decisions = build_logged_decisions(Tables(spark, data_dir), settings, "label_fraud")
    values = melt(
        decisions,
        ["split", "label_fraud"],
        (LOGISTIC, BOOSTED, *FUSED_SCORES),
        "score_name",
    )
    return (
        with_bins(
            values.filter("value IS NOT NULL"), ["score_name"], bins, _EDGE_TOLERANCE
        )
        .groupBy("score_name", "split", "bin_no", "bin_low", "bin_high")
        .agg(
            count("*").alias("n_payments"),
            count_where("label_fraud = 1").alias("n_fraud"),
            count_where("label_fraud = 0").alias("n_legit"),
        )
    )


def approx_peer_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate amount quantiles per merchant category, with a relative rank error of 1/`accuracy`."""
    payments = Tables(spark, data_dir).payments("merchant_category", "amount").dropna()
    approx_quantiles = payments.groupBy("merchant_category").agg(
        count("*").alias("n_values"),
        percentile_approx(
            "amount", [percent / 100 for percent in percents], accuracy
        ).alias("estimates"),
    )
    exploded_estimates = explode(map_from_arrays(lit(list(percents)), "estimates"))
    return approx_quantiles.select(
        "*", exploded_estimates.alias("quantile_percent", "amount_estimate")
    ).select("merchant_category", "quantile_percent", "n_values", "amount_estimate")


def counterparty_billing_outliers(
    spark: SparkSession, data_dir: str, *, min_payments: int = 10
) -> DataFrame:
    """Rank counterparties by their median charge relative to the merchant category median."""
    keys = ["counterparty_account_id", "merchant_category"]
    payments = (
        Tables(spark, data_dir).payments("amount", *keys).dropna().filter("amount > 0")
    )
    payments = materialize(payments.select("account_id", "amount", *keys))

    def compute_biller_stats() -> DataFrame:
        billers = payments.groupBy(*keys).agg(
            count("*").alias("n_payments"),
            count_distinct("account_id").alias("n_payers"),
        )
        billers = materialize(billers.filter(col("n_payments") >= min_payments))
        charges = payments.join(billers, keys, "left_semi").withColumn(
            "value", cents("amount")
        )
        return materialize(billers.join(medians(charges, keys, "median_cents"), keys))

    biller_stats, peer_medians = run_concurrently(
        spark, compute_biller_stats, lambda: compute_peer_medians(payments)
    )
    ranks = rank_descending(
        biller_stats, ["merchant_category"], "median_cents", "peer_rank"
    )
    return (
        lookup(biller_stats, ranks, ["merchant_category", "median_cents"])
        .join(peer_medians, "merchant_category")
        .selectExpr(
            *keys,
            "n_payments",
            "n_payers",
            "median_cents / 100 AS median_amount",
            "peer_median",
            "median_cents / 100 / (peer_median + 1) AS peer_ratio",
            "peer_rank",
        )
    )
