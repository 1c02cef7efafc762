"""Tests for query plans and shuffles on a skewed corpus where a third of the rows are duplicates from one source and host."""

from __future__ import annotations

import math
import re
from functools import partial

import pytest

from corpus_pipeline import STAGES, mix
from riskloom.llm import jobs
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EMBEDDINGS_SCHEMA,
    PAGES_SCHEMA,
    make_document,
    create_test_df,
    generate_text,
)
from tests.support import CLUSTER_LIKE_CONF, logged_tasks, spark_conf

NUM_ROWS = 6_000
JVM_ONLY_JOBS = [
    jobs.quality_rules,
    jobs.secret_scan,
    jobs.benchmark_contamination,
    jobs.url_verdicts,
]
OTHER_JOBS = [
    jobs.simhash_near_duplicates,
    jobs.balanced_shards,
    jobs.source_mix,
    jobs.toxicity_chain,
]
OTHER_JOBS += [
    jobs.warc_round_trip,
    jobs.token_record_round_trip,
    jobs.vector_codes,
    jobs.hard_negative_triplets,
]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("skewed")
    content_ids = [i % 3 and i for i in range(NUM_ROWS)]
    docs = [
        make_document(i, generate_text(content_id, 55), source=f"s{content_id % 60}")
        for i, content_id in enumerate(content_ids)
    ]
    pages = [
        (
            i,
            f"http://h{content_id}.test/{i}",
            f'<link rel="canonical" href="http://hub.net/{content_id}">',
        )
        for i, content_id in enumerate(content_ids)
    ]
    create_test_df(spark, docs).repartition(8).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_test_df(spark, pages, PAGES_SCHEMA).repartition(8).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    vectors = [
        (i, [math.sin(content_id), math.cos(content_id)], content_id % 60)
        for i, content_id in enumerate(content_ids)
    ]
    create_test_df(spark, vectors, EMBEDDINGS_SCHEMA).repartition(8).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "int(id % 3 = 0) AS toxic"
    ).write.parquet(f"{data_dir}/labels.parquet")
    create_test_df(spark, [(1, generate_text(0, 12))], BENCHMARK_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def _find_skewed_stages(spark, job, data_dir, log_dir) -> list[list[int]]:
    """Run the job and return the shuffle records read per task for each skewed stage."""
    with spark_conf(spark, CLUSTER_LIKE_CONF), logged_tasks(spark, log_dir) as stages:
        job(spark, data_dir).write.format("noop").mode("overwrite").save()
    rows_read = [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]
        for tasks in stages.values()
    ]
    return [
        counts
        for counts in rows_read
        if max(counts) >= max(NUM_ROWS / 3, sum(counts) / 4)
    ]


@pytest.mark.parametrize("job", JVM_ONLY_JOBS + OTHER_JOBS)
def test_hot_key_does_not_cause_task_skew(spark, skewed_dir, tmp_path, job):
    assert _find_skewed_stages(spark, job, skewed_dir, tmp_path) == []
    if job in JVM_ONLY_JOBS:
        assert not re.search(
            r'"nodeName":"[^"]*(Python|Pandas|Arrow|RDD)',
            (tmp_path / "events").read_text(),
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.balanced_shards,
        partial(jobs.source_mix, epochs=9.0),
        jobs.token_record_round_trip,
    ],
    ids=["shards", "mix", "token records"],
)
def test_duplicate_rows_do_not_cause_task_skew(spark, tmp_path, job):
    docs = [
        (
            make_document(i, generate_text(i, 5))
            if i % 3
            else make_document(None, generate_text(0, 5))
        )
        for i in range(NUM_ROWS)
    ]
    create_test_df(spark, docs).repartition(8).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert _find_skewed_stages(spark, job, str(tmp_path), tmp_path) == []


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[1:]])
def test_stage_shuffles_document_text_once(spark, skewed_dir, capsys, stage):
    result_df = stage(
        spark, create_test_df(spark, [make_document(1, "text")]), skewed_dir
    )
    with spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m" if stage is mix else -1}
    ):
        result_df.explain("formatted")
    shuffles = re.findall(
        r"^\(\d+\) Exchange\nInput .*\b(row|valueSet)#",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert len(shuffles) == 1
