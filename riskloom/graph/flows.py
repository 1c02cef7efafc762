"""Pass-through detection: funds that an account receives and quickly forwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions.money import cents
from riskloom.functions.time import DAY, floor_to, to_micros
from riskloom.operators.buckets import with_bucket
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import DistributedOrdering
from riskloom.runtime import materialize

_CELL_KEYS = ("account_id", "day", "band")
_QUADRANT_KEYS = ("time_sign", "cents_sign")


def extract_transfers(payments: DataFrame) -> DataFrame:
    """Return positive payments between different accounts, with `payer`, `payee`, `at` and `cents`."""
    return payments.filter(
        "amount > 0 AND account_id != counterparty_account_id"
    ).select(
        "transaction_id",
        col("account_id").alias("payer"),
        col("counterparty_account_id").alias("payee"),
        to_micros("event_time").alias("at"),
        cents("amount").alias("cents"),
    )


def find_pass_through_transfers(
    transfers: DataFrame, min_percent: int = 80, window_micros: int = DAY
) -> DataFrame:
    """Return the ids of transfers whose payee quickly forwards most of the amount to a third account.

    Expects the output of `extract_transfers`. The onward transfer must be strictly later, by at most
    `window_micros`, and for `min_percent` to 100 percent of the amount.

    To avoid a range join between incoming and outgoing transfers, time and amount are bucketed into
    a grid with cells the size of that search range, so each range covers one quadrant in each of four
    cells. A quadrant is checked for a match with a running maximum of time ordered by amount, with
    the signs of both set per quadrant.
    """
    band_bounds = [str(bound) for bound in _compute_band_bounds(min_percent)]
    banded = with_bucket(transfers, "band", col("cents") + 1, band_bounds, "bigint")
    bucketed = banded.withColumn("day", floor_to(col("at"), window_micros))
    quadrants = bucketed.selectExpr(
        "*", "stack(4, 1, 1, 1, -1, -1, 1, -1, -1) AS (time_sign, cents_sign)"
    )

    outgoing = quadrants.selectExpr(
        "payer AS account_id",
        "day",
        "band",
        *_QUADRANT_KEYS,
        "cents_sign * cents AS position",
        "time_sign * at AS time",
        "payee AS partner",
        "transaction_id",
        "false AS incoming",
    )
    # A match requires outgoing.position <= incoming.position and outgoing.time >= incoming.time.
    incoming = quadrants.selectExpr(
        "payee AS account_id",
        f"IF(time_sign = 1, day, day + {window_micros}) AS day",
        "IF(cents_sign = 1, band, band - 1) AS band",
        *_QUADRANT_KEYS,
        f"IF(cents_sign = 1, cents, -((cents * {min_percent} + 99) DIV 100)) AS position",
        f"IF(time_sign = 1, at + 1, -(at + {window_micros})) AS time",
        "payer AS partner",
        "transaction_id",
        "true AS incoming",
    )
    outgoing_cells = bucketed.selectExpr(
        "payer AS account_id", "day", "band"
    ).distinct()
    incoming = materialize(lookup(incoming, outgoing_cells, _CELL_KEYS, "left_semi"))
    outgoing = lookup(
        outgoing, incoming.select(*_CELL_KEYS).distinct(), _CELL_KEYS, "left_semi"
    )
    return _match_onward_transfers(materialize(outgoing).unionByName(incoming))


def _compute_band_bounds(min_percent: int) -> list[int]:
    """Return lower bounds, in cents, such that `min_percent` of any amount falls in the preceding band."""
    if not 0 < min_percent < 100:
        raise ValueError("min_percent must lie between 0 and 100")
    bounds = [1]
    while (next_bound := bounds[-1] * 100 // min_percent + 1) < 2**63:
        bounds.append(next_bound)
    return bounds


def _match_onward_transfers(transfers: DataFrame) -> DataFrame:
    """Return the ids of incoming transfers that match an outgoing transfer to a different counterparty.

    A match sorts earlier in the same quadrant and has an equal or greater `time`. If the latest outgoing
    transfer goes back to the sender, the latest one to any other counterparty is used. This runner-up is
    the running maximum over transfers that trailed, or were superseded by, one to another counterparty.
    """
    runner_up_time = expr(
        "IF(NOT incoming AND partner != latest.partner, least(time, latest.time), NULL)"
    )
    return (
        DistributedOrdering(
            transfers,
            [*_CELL_KEYS, *_QUADRANT_KEYS],
            ["position", "incoming", "transaction_id"],
        )
        .with_earlier_maximum(
            "latest", expr("IF(incoming, NULL, struct(time, partner))")
        )
        .running(maxima={"runner_up": runner_up_time})
        .filter(
            "incoming AND IF(latest.partner = partner, runner_up, latest.time) >= time"
        )
        .select("transaction_id")
        .distinct()
    )
