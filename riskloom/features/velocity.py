"""Per-account velocity features over trailing 1-hour and 24-hour windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions.money import cents
from riskloom.functions.numeric import flag
from riskloom.functions.time import DAY, HOUR, to_micros
from riskloom.operators.trailing import (
    DistinctCount,
    Total,
    with_trailing_measures,
    with_trailing_measures_prepartitioned,
)

VELOCITY_INPUTS = ("amount", "merchant_category", "device_id", "geo_hash")
VELOCITY_FEATURES = (
    "txn_count_1h",
    "txn_count_24h",
    "txn_amount_sum_1h",
    "unique_merchants_1h",
    "unique_devices_24h",
    "unique_geos_24h",
)


def with_velocity(
    payments: DataFrame,
    features: Sequence[str] = VELOCITY_FEATURES,
    sized_by: DataFrame | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Add the requested velocity `features` to deduplicated payments with a non-null `account_id`.

    Each window covers [event_time - window length, event_time). Transaction counts and sums skip
    null amounts. A null merchant category or geohash counts as one distinct value; a null device
    is ignored.
    Set `in_place` if the payments are already partitioned by account.
    """
    has_amount = flag("amount IS NOT NULL")
    measures = {
        "txn_count_1h": Total(has_amount, HOUR),
        "txn_count_24h": Total(has_amount, DAY),
        "txn_amount_sum_1h": Total(cents("amount"), HOUR),
        "unique_merchants_1h": DistinctCount(_null_safe_key("merchant_category"), HOUR),
        "unique_devices_24h": DistinctCount(col("device_id"), DAY),
        "unique_geos_24h": DistinctCount(_null_safe_key("geo_hash"), DAY),
    }
    window_args = {
        "keys": ["account_id"],
        "at": to_micros("event_time"),
        "measures": {n: measures[n] for n in features},
    }
    if in_place:
        result = with_trailing_measures_prepartitioned(payments, **window_args)
    else:
        result = with_trailing_measures(
            payments, **window_args, row_id=["transaction_id"], sized_by=sized_by
        )
    if "txn_amount_sum_1h" in features:
        return result.withColumn("txn_amount_sum_1h", col("txn_amount_sum_1h") / 100)
    return result


def _null_safe_key(column: str) -> Column:
    return expr(f"coalesce(concat('=', {column}), '')")
