"""Run pipeline stages with checkpointed outputs, so an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gigledger.llm.corpus import read_documents, releasing_shuffles
from gigledger.sources import files
from gigledger.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

COMPLETION_MARKER = "_FINISHED"


class StageResult(NamedTuple):
    stage: str
    rows: int
    folder: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    run_path: str,
) -> list[StageResult]:
    """Run the stages in order on the ``documents`` in ``data_dir``, writing under ``run_path``.

    Each stage attempt writes Parquet to a new directory, which is committed by a completion marker.
    Rerunning with the same ``run_path`` resumes at the first stage without a marker. Outputs are
    never overwritten or deleted, so use a new ``run_path`` when the documents or stages change.
    """
    docs = read_documents(spark, data_dir)
    results = []
    for stage_number, (name, stage) in enumerate(stages, 1):
        attempt_prefix = f"{run_path}/{stage_number}-{name}/attempt-"
        attempt_paths = files.matching(spark, f"{attempt_prefix}*")
        latest_attempt = max(
            (int(path.rpartition("-")[2]) for path in attempt_paths), default=0
        )
        output_dir = f"{attempt_prefix}{latest_attempt}"
        if not files.exists(spark, f"{output_dir}/{COMPLETION_MARKER}"):
            output_dir = f"{attempt_prefix}{latest_attempt + 1}"
            with releasing_shuffles(spark), scratch_scope():
                stage(spark, docs, data_dir).write.parquet(output_dir)
            files.mark(spark, f"{output_dir}/{COMPLETION_MARKER}")
        docs = spark.read.parquet(output_dir)
        results.append(StageResult(name, docs.count(), output_dir))
        log.info("Stage %s has %d rows at %s.", *results[-1])
    return results
