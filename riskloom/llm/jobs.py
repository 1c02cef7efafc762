"""Job entry points for the corpus operators. Each takes `(spark, data_dir)` and processes a full table.

The two jobs that need the `tokenizers` package import it lazily, so the others work without it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from riskloom.llm import sharding, toxicity
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.hard_negatives import mine_hard_negatives
from riskloom.llm.mixing import (
    OTHER_SOURCES,
    TEMPERATURE,
    mix_sources,
    build_mixing_plan,
)
from riskloom.llm.quality import evaluate_quality
from riskloom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.text import ascii_lower, null_to_empty
from riskloom.llm.url_filter import ALLOW, BLOCK, evaluate_urls, create_rule_table
from riskloom.llm.vector_codes import compress_vectors, with_label_errors
from riskloom.llm.warc.archive import write_archive
from riskloom.llm.warc.records import payload_digest
from riskloom.runtime import materialize, resolve_output_folder

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Default mix, as fractions of total bytes: downsamples one source, upsamples two and nearly drops a fourth.
TARGET_WEIGHTS = {
    "src0": 0.10,
    "src1": 0.20,
    "src2": 0.12,
    "src3": 0.01,
    OTHER_SOURCES: 0.57,
}


def read_table(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table `{name}.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality thresholds learned from its language and source."""
    return evaluate_quality(read_table("documents", spark, data_dir))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table("documents", spark, data_dir))
    return groups.withColumn(
        "fingerprint", ascii_lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = sharding.DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, keeping identical texts in the same shard.

    The `law` column names the strategy: balancing by bytes. Assignments are not stable when a shard is
    added, so `grown_shard` is null. `text_crc32` lets readers of the shards verify each text.
    """
    doc_metadata = read_table("documents", spark, data_dir).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        sharding.text_group_key().alias("group"),
    )
    assignments = sharding.assign_shards(
        materialize(doc_metadata), shards, col("group"), col("size")
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count the tokens in each document, and flag documents that exceed a context length of `limit` tokens."""
    from riskloom.llm.tokens import count_tokens

    counts = count_tokens(read_table("documents", spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def toxicity_chain(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    max_examples: int = toxicity.MAX_EXAMPLES,
    categories: Sequence[str] = (),
    kinds: int = 3,
) -> DataFrame:
    """Score each document with a classifier chain that predicts abuse categories, then overall toxicity.

    The chain is fitted on at most `max_examples` labelled documents. `categories` names additional columns
    of the `labels` table; if it is empty, `kinds` categories are learned from the toxic examples.
    """
    docs = read_table("documents", spark, data_dir)
    labels = read_table("labels", spark, data_dir).select(
        "doc_id", *categories, "toxic"
    )
    settings = toxicity.TrainingSettings(
        learned_kinds=0 if categories else kinds, max_examples=max_examples
    )
    chain = toxicity.fit_chain(
        toxicity.sample_labelled_examples(docs, labels, max_examples),
        labels.columns[1:],
        settings,
    )
    *category_cols, overall_col = (
        f"{link.category}_probability" for link in chain.links
    )
    return chain.score(docs).select(
        "doc_id",
        (col(overall_col) > threshold).alias("toxic"),
        overall_col,
        *category_cols,
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, and count the matches for each known pattern.

    `base_sha256` is a digest of the spans matching known patterns, which depend only on the document itself.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_table("documents", spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word overlap with benchmark items, and hash the ids of the matched items."""
    contamination = find_contamination(
        read_table("documents", spark, data_dir),
        read_table("benchmark", spark, data_dir),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = TARGET_WEIGHTS,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Resample the documents to match the target source `weights`, and shuffle the result."""
    docs = read_table("documents", spark, data_dir)
    return mix_sources(
        docs, build_mixing_plan(docs, weights, temperature, epochs), explained=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`, which are also matched against its aliases."""
    return evaluate_urls(
        read_table("pages", spark, data_dir), create_rule_table(spark, URL_RULES)
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC, then read each back through the capture index and return its record metadata."""
    pages = read_table("pages", spark, data_dir)
    archive = write_archive(
        pages, f"{resolve_output_folder(spark, output_dir)}/archive"
    )
    return archive.fetch_urls(pages).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def token_record_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as indexed binary records, then read them back and return their metadata.

    `start` is the record's global token offset. `ids_crc32` is the checksum of its ids as 32-bit integers.
    """
    from riskloom.llm.token_records.dataset import write_token_records

    docs = read_table("documents", spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/token_records"
    records = write_token_records(docs, path, end_id, tokenizer_file).read(packed=True)
    return records.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to one byte per subvector, and report the error per vector and per label.

    Null labels form a single group. `codebooks_sha256` is a digest of the codebooks that the codes refer to.
    """
    codes, codebooks = compress_vectors(read_table("embeddings", spark, data_dir))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return with_label_errors(codes).select(
        "vec_id",
        ascii_lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
        "evaluations",
    )


def hard_negative_triplets(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using ids divisible by `anchor_every` as anchors."""
    return mine_hard_negatives(
        read_table("embeddings", spark, data_dir), col("vec_id") % anchor_every == 0
    )
