"""Resumable execution of long-running, multi-stage jobs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from riskloom.sources import filesystem
from riskloom.sources.fingerprints import claim_folder

logger = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    folder: str,
    input_signature: str,
    stages: Mapping[str, Callable[[], object]],
) -> None:
    """Run `stages` in order, skipping those with a completion marker in `folder`.

    Each marker includes the previous stage's run ID, so rerunning a stage invalidates all downstream stages.
    `input_signature` identifies the job's inputs; a folder initialised with different inputs is rejected.
    """
    upstream_id = claim_folder(spark, folder, input_signature)
    for name, run_stage in stages.items():
        if existing_markers := filesystem.glob(
            spark, f"{folder}/{name}.{upstream_id}.*"
        ):
            logger.info("Stage %s has finished before", name)
            marker = existing_markers[0]
        else:
            run_stage()
            marker = f"{folder}/{name}.{upstream_id}.{uuid.uuid4().hex[:16]}"
            filesystem.touch(spark, marker)
        upstream_id = marker.rsplit(".", 1)[1]
