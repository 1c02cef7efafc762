"""Fixed-weight scorecards calibrated to a known base rate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, greatest, least, lit

from riskloom.functions.numeric import sigmoid
from riskloom.runtime import materialize_measured

_MIN_MEAN_SCORE = 1e-8


@dataclass(frozen=True)
class Scorecard:
    """Logistic scorecard. `points` maps boolean or numeric SQL expressions to weights; nulls contribute 0."""

    points: Mapping[str, float]
    intercept: float
    base_rate: float
    cap: float

    def probability(self) -> Column:
        """Return the uncalibrated probability."""
        terms = (
            f"{weight}D * coalesce(double({term}), 0)"
            for term, weight in self.points.items()
        )
        return sigmoid(expr(" + ".join(terms)) + self.intercept)


# The standard scorecards.
PAYMENT_FRAUD = Scorecard(
    points={
        "merchant_risk > 0.7": 0.9,
        "channel_risk > 0.5": 1.0,
        "device_seen_before = 0": 1.1,
        "geo_seen_before = 0": 0.9,
        "new_payee_recent = 1": 0.9,
        "num_linked_accounts >= 3": 0.7,
        "amount": 0.0008,
        "failed_logins_24h": 0.2,
    },
    intercept=-4.2,
    base_rate=0.035,
    cap=0.85,
)
PAYMENT_TAKEOVER = Scorecard(
    points={
        "device_seen_before = 0": 1.1,
        "geo_seen_before = 0": 1.0,
        "failed_logins_24h": 0.4,
        "channel = 'mobile_app'": 0.8,
    },
    intercept=-3.8,
    base_rate=0.015,
    cap=0.80,
)
LOGIN_TAKEOVER = Scorecard(
    points={"is_new_device": 1.2, "is_reset": 0.8, "is_failed": 0.6},
    intercept=-2.5,
    base_rate=0.015,
    cap=0.80,
)


def apply_calibrated_scorecards(
    df: DataFrame, keep_cols: list[str], scorecards: Mapping[str, Scorecard]
) -> DataFrame:
    """Return `keep_cols` and one score per scorecard, scaled so its mean equals the base rate and then capped."""
    raw_scores, means = materialize_measured(
        df.select(
            *keep_cols,
            *(
                scorecard.probability().alias(name)
                for name, scorecard in scorecards.items()
            ),
        ),
        **{name: greatest(avg(name), lit(_MIN_MEAN_SCORE)) for name in scorecards},
    )
    return raw_scores.withColumns(
        {
            name: least(
                col(name) * scorecard.base_rate / means[name], lit(scorecard.cap)
            )
            for name, scorecard in scorecards.items()
        }
    )
