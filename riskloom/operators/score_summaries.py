"""Compact, mergeable per-class score summaries for estimating ROC-AUC.

Each class is summarised by its row count and 1,000 evenly spaced quantiles from a sketch. This bounds
the CDF error by 0.0005 + 0.0001 at every score, including ties, and the same bound holds for any union
of periods. With two classes, the ROC-AUC error is at most 0.0012 for any score distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, explode, expr

_SUMMARY_POINTS = 1_000
_SKETCH_ACCURACY = 10_000


def summarise_scores(df: DataFrame, key: str, period_col: str) -> DataFrame:
    """Summarise `score` per `key`, `period_col` and `label`, excluding null scores and labels."""
    levels_sql = ", ".join(
        f"{(i + 0.5) / _SUMMARY_POINTS}D" for i in range(_SUMMARY_POINTS)
    )
    return (
        df.filter("score IS NOT NULL AND label IS NOT NULL")
        .groupBy(key, period_col, "label")
        .agg(
            expr("count(*) AS n"),
            expr(
                f"approx_percentile(score, array({levels_sql}), {_SKETCH_ACCURACY}) AS points"
            ),
        )
    )


def auc_from_summaries(summaries_df: DataFrame, key: str, period_col: str) -> DataFrame:
    """Compute counts, `period_auc` and `cumulative_auc` (including all earlier periods) per key and period."""
    periods_df = summaries_df.groupBy(key).agg(collect_set(period_col).alias("periods"))
    # Weight each point by n instead of n / _SUMMARY_POINTS so that all sums stay integers.
    weights_df = (
        summaries_df.join(periods_df, key)
        .withColumn(
            "as_of", explode(expr(f"filter(periods, later -> later >= {period_col})"))
        )
        .withColumn("score", explode("points"))
        .groupBy(key, "as_of", "score")
        .agg(
            expr(f"sum(IF({period_col} = as_of, n * label, 0)) AS period_positives"),
            expr(
                f"sum(IF({period_col} = as_of, n * (1 - label), 0)) AS period_negatives"
            ),
            expr("sum(n * label) AS cumulative_positives"),
            expr("sum(n * (1 - label)) AS cumulative_negatives"),
        )
    )
    spans = ("period", "cumulative")
    score_desc_window = Window.partitionBy(key, "as_of").orderBy(desc("score"))
    return (
        weights_df.withColumns(
            {
                f"{span}_caught": F.sum(f"{span}_positives").over(score_desc_window)
                for span in spans
            }
        )
        .groupBy(key, col("as_of").alias(period_col))
        .agg(
            expr(
                f"sum(period_positives + period_negatives) DIV {_SUMMARY_POINTS} AS n_labelled"
            ),
            expr(f"sum(period_positives) DIV {_SUMMARY_POINTS} AS n_positive"),
            *map(_auc_column, spans),
        )
    )


def _auc_column(span: str) -> Column:
    concordant_pairs = f"sum({span}_negatives * ({span}_caught - {span}_positives / 2))"
    total_pairs = f"double(sum({span}_positives)) * sum({span}_negatives)"
    return expr(f"try_divide({concordant_pairs}, {total_pairs}) AS {span}_auc")
