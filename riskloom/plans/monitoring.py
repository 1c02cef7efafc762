"""Monitoring jobs for model performance, score and feature drift, and fairness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, when

from riskloom.decisions.fairness import (
    alert_parity,
    false_positive_rates,
    write_fairness_report,
)
from riskloom.decisions.fusion import FUSED_SCORES, IS_ALERT, count_outcomes
from riskloom.features.profile import build_account_context, with_context
from riskloom.features.table import FEATURE_TOLERANCE, MODEL_FEATURES
from riskloom.functions.numeric import count_where
from riskloom.functions.time import (
    HOLDOUT,
    TRAIN,
    before,
    in_split,
    month_start,
    split_name,
)
from riskloom.models.stack import BOOSTED, FRAUD_SCORES, LOGISTIC, TAKEOVER
from riskloom.operators.classification import (
    auc_with_error,
    class_counts,
    classification_metrics,
    curve_points,
    judged,
)
from riskloom.operators.reshape import split_train_holdout
from riskloom.operators.score_summaries import summarise_scores, auc_from_summaries
from riskloom.operators.stability import approximate_cuts, population_stability
from riskloom.plans.decisions import build_logged_decisions
from riskloom.plans.workspace import Workspace
from riskloom.runtime import materialize, resolve_output_folder
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.files import to_single_partition, write_json, write_parquet
from riskloom.sources.schemas import CUSTOMERS
from riskloom.sources.tables import Tables

CONTINUOUS_INPUTS = (
    "amount",
    "device_risk",
    "geo_distance_score",
    "shared_counterparty_risk",
)
STAMPED_INPUTS = (
    *CONTINUOUS_INPUTS,
    "merchant_risk",
    "channel_risk",
    "failed_logins_24h",
    "new_payee_recent",
    "num_linked_accounts",
)

# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96

_FRAUD_SCORE_LABEL_PAIRS = {score: (score, "label_fraud") for score in FRAUD_SCORES}
_DRIFT_COLUMNS = ("psi", "drift_flag", "n_out_of_range")


def score_classification_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact ROC-AUC, average precision, precision, recall and F1 for each logged score."""
    tables = Tables(spark, data_dir)
    keys = ["split", "score_name"]
    scored = (
        tables.payments("label_fraud", "label_ato")
        .join(tables.scores(*FRAUD_SCORES, TAKEOVER), "transaction_id")
        .withColumn("split", split_name(settings.holdout_start))
    )
    labelled_scores = judged(
        scored,
        ["split"],
        "score_name",
        {**_FRAUD_SCORE_LABEL_PAIRS, TAKEOVER: (TAKEOVER, "label_ato")},
    )
    return classification_metrics(
        class_counts(labelled_scores, keys), keys, settings.thresholds.review
    )


def roc_pr_curves(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all ROC and precision-recall curve points for the logged fraud scores on the holdout set."""
    tables = Tables(spark, data_dir)
    holdout = tables.payments("label_fraud").filter(
        in_split(HOLDOUT, settings.holdout_start)
    )
    labelled_scores = judged(
        holdout.join(tables.scores(*FRAUD_SCORES), "transaction_id"),
        [],
        "score_name",
        _FRAUD_SCORE_LABEL_PAIRS,
    )
    return curve_points(class_counts(labelled_scores, ["score_name"]), ["score_name"])


def monthly_metric_trends(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fused score's classification metrics and alert volume by month and serving model version."""
    keys = ["month_start", "model_version"]
    decisions = build_logged_decisions(
        Tables(spark, data_dir), settings, "event_time", "label_fraud", "model_version"
    )
    decisions = decisions.withColumns(
        {
            "month_start": month_start("event_time"),
            "score": col("fraud_score"),
            "label": col("label_fraud"),
        }
    )
    volumes = decisions.groupBy(*keys).agg(
        count("*").alias("n_scored"), count_where(IS_ALERT).alias("n_alerts")
    )
    return classification_metrics(
        class_counts(decisions, keys), keys, settings.thresholds.review, groups=volumes
    )


def model_ab_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    champion: str = "m1",
    trial_start: date = date(2025, 7, 1),
) -> DataFrame:
    """Test whether each challenger model version's ROC-AUC differs significantly from the champion's."""
    tables = Tables(spark, data_dir)
    arm_keys = ["score_name", "model_version"]
    score_columns = (LOGISTIC, BOOSTED)
    trial = tables.payments("label_fraud").filter(~before("event_time", trial_start))
    trial = trial.join(tables.scores(*score_columns, "model_version"), "transaction_id")
    labelled_scores = judged(
        trial,
        ["model_version"],
        "score_name",
        {score: _FRAUD_SCORE_LABEL_PAIRS[score] for score in score_columns},
    )
    arm_metrics = materialize(
        auc_with_error(class_counts(labelled_scores, arm_keys), arm_keys)
    )

    is_champion = col("model_version") == champion
    champion_metrics = arm_metrics.filter(is_champion).selectExpr(
        "score_name", "roc_auc AS to_beat", "auc_std_error AS its_error"
    )
    z_score = when(
        ~is_champion,
        expr("try_divide(roc_auc - to_beat, hypot(auc_std_error, its_error))"),
    )
    verdict = (
        when(is_champion, "champion")
        .when(z_score > SIGNIFICANT_Z, "better")
        .when(z_score < -SIGNIFICANT_Z, "worse")
        .otherwise("undecided")
    )
    comparison = arm_metrics.join(champion_metrics, "score_name", "left")
    return comparison.select(
        *arm_metrics.columns, z_score.alias("z_score"), verdict.alias("verdict")
    )


def approx_score_auc(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative ROC-AUC for each logged fraud score from compact stored summaries."""
    tables = Tables(spark, data_dir)
    keys = ("score_name", "month_start")
    scored = (
        tables.payments("label_fraud")
        .join(tables.scores(*FRAUD_SCORES), "transaction_id")
        .withColumn("month_start", month_start("event_time"))
    )
    summaries = summarise_scores(
        judged(scored, ["month_start"], "score_name", _FRAUD_SCORE_LABEL_PAIRS), *keys
    )
    stored_summaries = write_parquet(
        summaries, f"{resolve_output_folder(spark, output_dir)}/score_summaries"
    )
    return auc_from_summaries(stored_summaries, *keys).withColumnRenamed(
        "period_auc", "month_auc"
    )


def score_drift_psi(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the train-to-holdout population stability index (PSI) of the logged and fused scores."""
    train, holdout = split_train_holdout(
        build_logged_decisions(Tables(spark, data_dir), settings)
    )
    drift = population_stability(
        train, holdout, FRAUD_SCORES + FUSED_SCORES, settings.drift
    )
    return drift.selectExpr("name AS score_name", *_DRIFT_COLUMNS)


def feature_drift_psi(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feature_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure drift in every model feature and write a JSON report sorted by descending PSI."""
    workspace = Workspace(spark, data_dir, output_dir, feature_dir, settings=settings)
    train, holdout = split_train_holdout(workspace.features())
    drift = population_stability(
        train, holdout, MODEL_FEATURES, settings.drift, tolerance=FEATURE_TOLERANCE
    )
    sort_order = (desc("psi"), "feature")
    report = to_single_partition(
        drift.selectExpr("name AS feature", *_DRIFT_COLUMNS), *sort_order
    )
    return write_json(report, workspace.report("feature_drift")).orderBy(*sort_order)


def monthly_drift_heatmap(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model input's monthly PSI against the training baseline to show when drift began."""
    payments = Tables(spark, data_dir).payments(*STAMPED_INPUTS)
    payments = materialize(payments.select("event_time", *STAMPED_INPUTS))
    payments = payments.withColumn("month_start", month_start("event_time"))
    baseline = payments.filter(in_split(TRAIN, settings.holdout_start))
    drift = population_stability(
        baseline, payments, STAMPED_INPUTS, settings.drift, by=["month_start"]
    )
    return drift.selectExpr(
        "name AS feature", "month_start", "n_values", *_DRIFT_COLUMNS
    )


def approx_feature_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate PSI for the continuous inputs, using approximate deciles to reduce cost."""
    payments = Tables(spark, data_dir).payments(*CONTINUOUS_INPUTS)
    train, holdout = (
        payments.filter(in_split(split, settings.holdout_start))
        for split in (TRAIN, HOLDOUT)
    )
    cut_points = approximate_cuts(train, CONTINUOUS_INPUTS, settings.drift.bins)
    return population_stability(
        train, holdout, CONTINUOUS_INPUTS, settings.drift, cuts=cut_points
    ).selectExpr(
        "name AS feature",
        "n_baseline AS n_train",
        "n_values AS n_holdout",
        "psi AS psi_estimate",
        "drift_flag",
    )


def alert_volume_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the distribution of actions and priority bands between training and holdout."""
    counts = count_outcomes(build_logged_decisions(Tables(spark, data_dir), settings))
    return counts.withColumn("share_change", col("holdout_share") - col("train_share"))


def fairness_false_positive_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare false positive rates across protected groups and write a fairness report."""
    decisions = _decisions_with_customers(Tables(spark, data_dir), settings)
    rates = materialize(
        false_positive_rates(
            decisions, settings.protected_columns, settings.thresholds.review
        )
    )
    write_fairness_report(
        rates,
        f"{resolve_output_folder(spark, output_dir)}/reports/logged_score_fairness",
    )
    return rates


def alert_rate_parity_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly alert rates and false positive rates across protected groups."""
    decisions = _decisions_with_customers(
        Tables(spark, data_dir), settings, "event_time"
    )
    monthly_decisions = decisions.withColumn("month_start", month_start("event_time"))
    return alert_parity(monthly_decisions, settings.protected_columns, "month_start")


def _decisions_with_customers(
    tables: Tables, settings: Settings, *columns: str
) -> DataFrame:
    customer_columns = [
        name for name in settings.protected_columns if name in CUSTOMERS.columns
    ]
    context = build_account_context(
        tables.spark, tables.raw("accounts"), tables.raw("customers"), customer_columns
    )
    decisions = build_logged_decisions(
        tables, settings, "account_id", "label_fraud", *columns
    )
    return with_context(decisions, context.select("account_id", *customer_columns))
