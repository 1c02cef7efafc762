"""End-to-end pipeline tests with injected bad documents, plus per-stage tests on edge-case and empty input."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_document,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    count_rows_by,
)

CLEAN_DOC_IDS = set(range(150))
COPIES, LEAKED = {300, 301}, {400}
SOURCE_WEIGHTS = {"s0": 0.8, "s1": 0.2}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        make_document(
            n, generate_text(n, 2000 if n == 1 else 120), source=f"s{min(n % 4, 1)}"
        )
        for n in CLEAN_DOC_IDS
    ]
    rows += [
        make_document(200, None),
        make_document(201, "buy now " * 100),
        make_document(202, generate_text(202).replace(" ", "$$$ ")),
    ]
    rows += [
        make_document(300, generate_text(0)),
        make_document(301, generate_text(1, 2000) + " more"),
        make_document(400, f"{generate_text(400)} {generate_text(999, 15)}"),
    ]
    create_test_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_test_df(
        spark, [(1, generate_text(999, 30))], BENCHMARK_SCHEMA
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def output_dir(spark, data_dir, tmp_path_factory) -> str:
    """Return the output directory of a run interrupted during source mixing and resumed without rerunning its filters."""
    stages_dir = str(tmp_path_factory.mktemp("stages"))

    def interrupt(*_, **__):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "mix_sources", interrupt)
        run(spark, data_dir, stages_dir, SOURCE_WEIGHTS)
    spark.range(1).write.parquet(f"{stages_dir}/source_mixing")
    with pytest.MonkeyPatch.context() as patch:
        for completed_filter in (
            "keep_quality",
            "drop_near_duplicates",
            "drop_contaminated",
        ):
            patch.setattr(corpus_pipeline, completed_filter, interrupt)
        run(spark, data_dir, stages_dir, SOURCE_WEIGHTS)
    return stages_dir


def test_mix_follows_source_weights_and_resume_rejects_changed_weights(
    spark, data_dir, output_dir
):
    source_counts = count_rows_by(
        run(spark, data_dir, output_dir, SOURCE_WEIGHTS), "source"
    )
    assert source_counts[("s0",)] / source_counts.total() == pytest.approx(0.8, abs=0.1)
    with pytest.raises(ValueError, match="other data or settings"):
        run(spark, data_dir, output_dir)


def test_pipeline_imports_without_tokenizers_installed():
    script = "import sys; sys.modules['tokenizers'] = None; import corpus_pipeline"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(corpus_pipeline.__file__).parent,
        check=True,
    )


def test_each_stage_removes_only_its_target_documents(spark, data_dir, output_dir):
    result_df = run(spark, data_dir, output_dir, SOURCE_WEIGHTS)
    *filtered_dfs, mixed_df, _ = (
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES
    )
    remaining_ids = [sorted(row.doc_id for row in df.collect()) for df in filtered_dfs]
    assert remaining_ids == [
        sorted(CLEAN_DOC_IDS | COPIES | LEAKED),
        sorted(CLEAN_DOC_IDS | LEAKED),
        sorted(CLEAN_DOC_IDS),
    ]
    assert max(count_rows_by(mixed_df, "doc_id").values()) > 1
    assert count_rows_by(result_df, "doc_id", "text") == count_rows_by(
        mixed_df, "doc_id", "text"
    )
    assert len(count_rows_by(result_df, "shard")) == 24
    assert set(count_rows_by(result_df, "shard", "slot").values()) == {1}


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_preserves_input_columns_and_values(spark, data_dir, name, stage, rows):
    docs_df = create_test_df(spark, rows)
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes + [
        ("shard", "int"),
        ("slot", "bigint"),
    ] * (name == "sharding")
    output_rows = {row[: len(docs_df.columns)] for row in result_df.collect()}
    assert output_rows <= set(map(tuple, docs_df.collect()))
    assert bool(output_rows) == bool(rows)
