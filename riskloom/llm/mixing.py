"""Source mixing to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. The number of copies of each
document is drawn from a Poisson distribution with that mean, so sources are downsampled or upsampled
without ranking or numbering their rows. Sampling is hash-based, so task retries are
deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.arrays import indices, let
from riskloom.llm.rows import (
    document_key,
    hash_range,
    pack_rows,
    unpack_rows,
    with_duplicate_index,
)
from riskloom.llm.text import null_to_empty
from riskloom.operators.joins import lookup
from riskloom.runtime import materialize_measured, get_shuffle_partitions

TEMPERATURE = 2.0
# Wildcard key in `weights` that covers all unlisted sources.
OTHER_SOURCES = "*"
MIXING_COLUMNS = ("target_weight", "repetition_rate", "copy", "shuffle_key")

_MAX_BROADCAST_IDS = 1_000_000


def build_mixing_plan(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the text `size` in bytes, `target_weight` and `repetition_rate` of each `source`.

    The mix is `epochs` times the size of `docs`, and its bytes are allocated to the sources present in
    proportion to `weights`. Unlisted sources split the `OTHER_SOURCES` weight, if any, or the entire mix
    if `weights` is None. That split is proportional to size ** (1 / `temperature`), which upweights
    small sources and downweights large ones.

    A null or empty text counts as one byte, and a null `source` is treated as a separate source.
    """
    source_weights = (
        {OTHER_SOURCES: 1.0}
        if weights is None
        else {source: float(weight) for source, weight in weights.items()}
    )
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in source_weights.values())
    ):
        raise ValueError(
            "Weights and epochs must not be negative, and the temperature must be positive"
        )
    other_weight = source_weights.pop(OTHER_SOURCES, 0.0)
    weight_map = map_from_arrays(
        lit(list(source_weights)), lit(list(source_weights.values()))
    ).cast("map<string, double>")
    explicit_weight = weight_map[col("source")]
    scaled_size = when(explicit_weight.isNull(), F.pow("size", 1 / temperature))

    size = F.sum(greatest(octet_length(null_to_empty("text")), lit(1))).alias("size")
    sources = docs.groupBy(col("source").cast("string").alias("source")).agg(size)
    sources, totals = materialize_measured(
        sources,
        size=F.sum("size"),
        own=F.sum(explicit_weight),
        claims=F.sum(scaled_size),
    )
    weight = coalesce(
        explicit_weight, other_weight * scaled_size / (totals["claims"] or 1.0)
    )
    target_weight = weight / (
        (totals["own"] or 0.0) + other_weight * bool(totals["claims"]) or 1.0
    )
    rate = target_weight * epochs * (totals["size"] or 0) / col("size")
    return sources.select(
        "source",
        "size",
        target_weight.alias("target_weight"),
        rate.alias("repetition_rate"),
    )


def mix_sources(
    docs: DataFrame, plan: DataFrame, seed: int = 42, explained: bool = False
) -> DataFrame:
    """Resample `docs` at the per-source rates in `plan`, and shuffle the result globally.

    The ordering spans partitions, and therefore the files they are written to. If `explained` is set,
    `MIXING_COLUMNS` are added, replacing any columns with the same names, and sorting by
    `shuffle_key` restores the order. Otherwise the columns are unchanged, regardless of their names.

    Sampling depends only on the seed, `doc_id` and text, any of which may be null or of any length.
    Duplicates on those values and source are sampled independently, in arbitrary order. Sources
    missing from `plan` are dropped, and empty input returns no rows.
    """
    rates = plan.select(
        array("source").alias("origin"), "target_weight", "repetition_rate"
    )
    packed_df = pack_rows(
        docs,
        origin=array(col("source").cast("string")),
        lot=xxhash64(lit(seed), document_key()),
    )
    uniform = (shiftrightunsigned("lot", 12) + 0.5) / 2**52
    copies = (
        lookup(_with_unique_sampling_keys(packed_df), rates, ["origin"], "inner")
        .withColumn(
            "copy",
            explode(let(poisson_quantile(uniform, col("repetition_rate")), indices)),
        )
        .withColumn("shuffle_key", xxhash64("lot", "copy"))
    )
    # Hashes are uniform, so equal-width range partitions give a global sort without the sampling pass of `orderBy`.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    shuffled = copies.repartitionById(
        n_partitions, hash_range(col("shuffle_key"), n_partitions)
    )
    return unpack_rows(
        shuffled.sortWithinPartitions("shuffle_key"),
        *(MIXING_COLUMNS if explained else ()),
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least `probability`.

    The PMF is computed in log space, since exp(-mean) underflows for large means. The search stops ten
    standard deviations above the mean, where the remaining tail probability is below double precision.
    """

    def make_state(count: Column, log_mass: Column, cdf: Column) -> Column:
        return struct(
            count.cast("long").alias("count"),
            log_mass.alias("log_mass"),
            cdf.alias("reached"),
        )

    def advance(acc: Column, count: Column) -> Column:
        log_mass = acc["log_mass"] + log(mean / count)
        next_state = make_state(count, log_mass, acc["reached"] + exp(log_mass))
        return when(acc["reached"] < probability, next_state).otherwise(acc)

    counts = sequence(lit(1), ceil(mean + 10 * sqrt(mean)) + 10)
    return aggregate(
        counts, make_state(lit(0), -mean, exp(-mean)), advance, lambda acc: acc["count"]
    )


def _with_unique_sampling_keys(df: DataFrame) -> DataFrame:
    """Assign each duplicate row its own sampling key (`lot`).

    Duplicates sharing a key would be dropped or replicated together, pushing their source far from its target
    weight, and would all land in one shuffle task. If all ids are unique, only the id column is read.
    """
    keyed_df = df.withColumn("id", struct("row.doc_id"))
    duplicate_ids, metrics = materialize_measured(
        keyed_df.groupBy("id").count().filter("count > 1"), ids=F.count("*")
    )
    if not metrics["ids"]:
        return df
    if metrics["ids"] > _MAX_BROADCAST_IDS:
        return _rehash_duplicate_keys(df)
    duplicate_df, unique_df = (
        keyed_df.join(broadcast(duplicate_ids), "id", how).drop("id")
        for how in ("left_semi", "left_anti")
    )
    return unique_df.unionByName(_rehash_duplicate_keys(duplicate_df))


def _rehash_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep the sampling key of the first row per (`lot`, `origin`), and rehash it for the remaining rows."""
    numbered = with_duplicate_index(
        df.withColumn("draw", struct("lot", "origin")), "draw"
    )
    sampling_key = when(col("repeat_no") > 0, xxhash64("draw", "repeat_no")).otherwise(
        col("lot")
    )
    return numbered.withColumn("lot", sampling_key).select(*df.columns)
