"""Read landing directories as streams and replay stored tables into them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, collect_set, count_if, lit

from riskloom.functions.time import before, from_micros, to_micros
from riskloom.runtime import run_concurrently, materialize_measured
from riskloom.sources import filesystem
from riskloom.sources.fingerprints import checksum
from riskloom.sources.schemas import to_ddl

ROWS_PER_DELIVERY = 200_000_000


def read_landing(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    max_batch_bytes: int | None,
) -> DataFrame:
    """Read the Parquet files under `path` as a stream, using `columns` as the schema."""
    filesystem.make_folder(spark, path)
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(path)


def replay(
    sources: Mapping[str, tuple[DataFrame, str]],
    landing_dir: str,
    deliveries: int,
    may_grow: bool = True,
    in_order: bool = False,
) -> Iterator[None]:
    """Write stored tables to `landing_dir` in consecutive time ranges, to backfill or test a stream.

    `sources` maps each table name to its DataFrame and arrival-time column. The data is split into
    `deliveries` ranges, or more if they would average over `ROWS_PER_DELIVERY` rows. Yields after each
    delivery, and at least once, so that the stream can catch up.

    A commit marker is written to `receipts` once all of a delivery's files are written. Later runs write
    only the rows missing from committed deliveries, regardless of their timestamps.

    Raises ValueError if a delivered row has been updated or deleted, since streams cannot retract rows.
    New rows are also rejected if `may_grow` is false, or if `in_order` is set and their arrival time
    precedes that of rows already delivered.
    """
    spark = next(iter(sources.values()))[0].sparkSession
    committed_ends = [
        int(path.rsplit("_", 1)[1])
        for path in filesystem.glob(spark, f"{landing_dir}/receipts/*")
    ]

    def get_delivery_path(name: str, delivery_id: int) -> str:
        return f"{landing_dir}/{name}/delivery-{delivery_id:08d}"

    def get_pending_with_stats(name: str) -> tuple[DataFrame, Row]:
        df, arrival_col = sources[name]
        if committed_ends:
            delivered_df = spark.read.schema(df.schema).parquet(
                *(get_delivery_path(name, i) for i in range(len(committed_ends)))
            )
            df = _find_undelivered_rows(df, delivered_df, arrival_col, landing_dir)
        stats_df = df.selectExpr(
            "count(*) AS n",
            f"min({arrival_col}) AS first",
            f"max({arrival_col}) AS last",
        )
        return df, stats_df.select("n", to_micros("first"), to_micros("last")).first()

    def write_delivery(
        name: str, df: DataFrame, delivery_id: int, start: int, end: int
    ) -> None:
        in_range = col(sources[name][1]).between(
            from_micros(lit(start)), from_micros(lit(end - 1))
        )
        df.filter(in_range).write.mode("overwrite").parquet(
            get_delivery_path(name, delivery_id)
        )

    pending_dfs, stats = zip(
        *run_concurrently(
            spark, *(partial(get_pending_with_stats, name) for name in sources)
        )
    )
    counts, min_times, max_times = zip(*stats)
    if not any(counts):
        # With no input files, the stream would run no batch and never write a result, not even an empty one.
        for name, (df, _) in sources.items() if not committed_ends else ():
            df.limit(0).write.mode("ignore").parquet(f"{landing_dir}/{name}/empty")
        yield
        return

    min_ts = min(ts for ts in min_times if ts is not None)
    max_ts = max(ts for ts in max_times if ts is not None)
    if not may_grow:
        raise ValueError(
            f"The stream behind {landing_dir} is closed, but there are new rows; choose a new output_dir"
        )
    if in_order and min_ts < max(committed_ends, default=min_ts):
        raise ValueError(
            f"New rows arrived before some that are already in {landing_dir}; choose a new output_dir"
        )
    deliveries = max(deliveries, sum(counts) // ROWS_PER_DELIVERY + 1)
    bounds = sorted(
        {
            min_ts + (max_ts + 1 - min_ts) * step // deliveries
            for step in range(deliveries + 1)
        }
    )
    for delivery_id, (start, end) in enumerate(
        pairwise(bounds), start=len(committed_ends)
    ):
        run_concurrently(
            spark,
            *(
                partial(write_delivery, name, df, delivery_id, start, end)
                for name, df in zip(sources, pending_dfs)
            ),
        )
        filesystem.touch(spark, f"{landing_dir}/receipts/{delivery_id:08d}_{end - 1}")
        yield


def _find_undelivered_rows(
    df: DataFrame, delivered_df: DataFrame, arrival_col: str, landing_dir: str
) -> DataFrame:
    """Return the distinct rows of `df` missing from `delivered_df`; raise if a delivered row is no longer in `df`.

    Checksums per arrival date identify the dates that differ, and only those are compared row by row.
    """
    arrival_date = col(arrival_col).cast("date")
    combined_df = df.withColumn("_landed", lit(False)).unionByName(
        delivered_df.withColumn("_landed", lit(True))
    )
    checksums = combined_df.groupBy(arrival_date.alias("day"), "_landed").agg(
        checksum(df).alias("checksum")
    )
    changed_dates = (
        checksums.groupBy("day", "checksum")
        .count()
        .filter("count = 1")
        .agg(collect_set("day"))
        .first()[0]
    )
    if not changed_dates:
        return df.limit(0)
    diff_df, metrics = materialize_measured(
        combined_df.filter(
            ~before(arrival_col, min(changed_dates)) & arrival_date.isin(changed_dates)
        )
        .groupBy(*df.columns)
        .agg(bool_or("_landed").alias("_landed"), bool_and("_landed").alias("_gone"))
        .filter("_gone OR NOT _landed"),
        gone=count_if("_gone"),
    )
    if metrics["gone"]:
        raise ValueError(
            f"Rows that were replayed into {landing_dir} have changed since; choose a new output_dir"
        )
    return diff_df.select(*df.columns)
