"""A bucketed stream-stream join that keeps only unmatched rows in state.

Spark's built-in stream-stream join writes every row from both sides to the state store and later evicts it,
even if its match arrives in the same batch. This implementation hashes join keys into buckets, joins each
bucket's rows in bulk, and stores only the unmatched rows, as one state entry per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.functions.time import DAY, to_micros
from riskloom.runtime import ship_library
from riskloom.streaming.job import format_duration

# Part of the checkpointed state layout. A batch of 200 million rows puts under a million in each bucket.
_NUM_BUCKETS = 256
# The watermark column passes through pandas, whose timestamps overflow in 2262.
_MAX_EVENT_TIME = 100_000 * DAY


def join_first_match(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: Sequence[str],
    delays: Sequence[int],
    within: int,
) -> DataFrame:
    """Inner-join each `left` row to the earliest `right` row with the same `key` up to `within` microseconds later.

    For each stream, `time_cols` names the event-time column, which is dropped from the output, and `delays`
    gives the watermark delay in microseconds. A row delayed beyond that may miss a match already evicted from
    state. `right` may contain duplicates. Other columns must be numbers or strings, and only doubles may be null.
    """
    ship_library(left.sparkSession)
    sides = [
        _prepare_stream(stream, key, *args)
        for stream, *args in zip((left, right), time_cols, delays)
    ]
    carried = [
        [name for name in side.columns if name not in (key, "_at", "_time")]
        for side in sides
    ]
    combined = (
        sides[0]
        .withColumn("_asks", lit(True))
        .unionByName(sides[1], allowMissingColumns=True)
    )
    # pandas would convert integer columns containing nulls to floats and lose precision.
    combined = combined.fillna(
        0, [name for name, dtype in combined.dtypes if dtype in ("int", "bigint")]
    ).fillna(False)
    combined = combined.withColumn("_bucket", pmod(xxhash64(key), lit(_NUM_BUCKETS)))
    joined = combined.groupBy("_bucket").applyInPandasWithState(
        partial(_match_bucket_events, key, carried, within),
        combined.select(key, *carried[0], *carried[1]).schema.toNullable(),
        "waiting binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    dtypes = dict(left.drop(time_cols[0]).dtypes + right.drop(time_cols[1]).dtypes)
    return joined.select(
        *(
            _restore_nan_and_null(name) if dtype == "double" else name
            for name, dtype in dtypes.items()
        )
    )


def _prepare_stream(
    stream: DataFrame, key: str, time_col: str, delay: int
) -> DataFrame:
    """Replace `time_col` with `_at`, set a watermark, and add not-null flags, since pandas conflates null and NaN."""
    not_null_flags = {
        f"_has_{name}": isnotnull(name)
        for name, dtype in stream.dtypes
        if dtype == "double"
    }
    return (
        stream.dropna(subset=[key, time_col])
        .withColumns({"_at": to_micros(time_col), **not_null_flags})
        .withColumn(
            "_time",
            expr(f"timestamp_micros(least(greatest(_at, 0), {_MAX_EVENT_TIME}))"),
        )
        .withWatermark("_time", format_duration(delay))
        .drop(time_col)
    )


def _restore_nan_and_null(column: str) -> Column:
    return expr(
        f"IF(_has_{column}, coalesce({column}, double('NaN')), NULL) AS {column}"
    )


def _match_bucket_events(
    key: str,
    carried: list[list[str]],
    within: int,
    _: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    buffered = (
        [pa.ipc.deserialize_pandas(state.get[0], use_threads=False)]
        if state.exists
        else []
    )
    pdf = pd.concat(
        [*buffered, *(batch.drop(columns=["_time", "_bucket"]) for batch in batches)],
        ignore_index=True,
    )
    is_left, event_time = pdf["_asks"], pdf["_at"]
    left = pdf.loc[is_left, [key, "_at", *carried[0]]].reset_index(names="_event")
    right = (
        pdf.loc[~is_left, [key, "_at", *carried[1]]]
        .drop_duplicates([key, "_at"])
        .reset_index(names="_answer")
    )
    matches = left.merge(right, on=key, suffixes=("", "_answer"))
    matches = matches[(matches["_at_answer"] - matches["_at"]).between(0, within)]
    matches = matches.sort_values("_at_answer").drop_duplicates("_event")

    keep_in_state = is_left | pdf.index.isin(right["_answer"])
    keep_in_state &= ~pdf.index.isin(matches["_event"]) & ~pdf.index.isin(
        matches["_answer"]
    )
    if watermark := 1000 * state.getCurrentWatermarkMs():
        keep_in_state &= event_time + within * is_left >= watermark
    if keep_in_state.any():
        state.update(
            (
                pa.ipc.serialize_pandas(
                    pdf[keep_in_state], nthreads=1, preserve_index=False
                ).to_pybytes(),
            )
        )
    else:
        state.remove()
    if len(matches):
        yield matches[[key, *carried[0], *carried[1]]]
