"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve the columns of `docs`, regardless of their names. Every stage returns an empty DataFrame
for empty input and processes texts of any length without truncation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jobs import TARGET_WEIGHTS, read_table
from riskloom.llm.mixing import mix_sources, build_mixing_plan
from riskloom.llm.quality import keep_quality
from riskloom.llm.sharding import assign_shards
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.plans.stages import run_stages
from riskloom.runtime import resolve_output_folder, scratch_scope
from riskloom.sources.fingerprints import files_checksum


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and rows that fail the adaptive quality rules. Duplicates get the same result."""
    return keep_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark or contain an entire shorter benchmark item."""
    return drop_contaminated(docs, read_table("benchmark", spark, sf_dir))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str, float] = TARGET_WEIGHTS,
) -> DataFrame:
    """Upsample or downsample each source (including null) to its target weight and shuffle. Copies keep their id."""
    return mix_sources(docs, build_mixing_plan(docs, weights))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, including duplicates. Identical texts are spread within one shard."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] = TARGET_WEIGHTS,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, mixing sources by `weights`, and return the final output.

    Each stage writes Parquet to a folder named after it in `output_dir` (by default a new folder under
    `spark.checkpoint.dir`) and releases its intermediate data. The next stage reads from that folder.
    Rerunning with the same `output_dir` resumes from the first incomplete stage, or fails if
    the weights or the input files have changed.
    """
    output_root = resolve_output_folder(spark, output_dir)

    def write_stage(
        stage: Callable[..., DataFrame], source_path: str, target_path: str
    ) -> None:
        options = {"weights": weights} if stage is mix else {}
        with scratch_scope():
            stage(spark, spark.read.parquet(source_path), sf_dir, **options).write.mode(
                "overwrite"
            ).parquet(target_path)

    steps, source_path = {}, f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        steps[name] = partial(write_stage, stage, source_path, f"{output_root}/{name}")
        source_path = f"{output_root}/{name}"
    checksums = [
        files_checksum(spark, f"{sf_dir}/{table}.parquet")
        for table in ("documents", "benchmark")
    ]
    run_stages(
        spark,
        f"{output_root}/_stages",
        repr((checksums, sorted(weights.items()))),
        steps,
    )
    return spark.read.parquet(source_path)
