"""Resumable pipeline runs that checkpoint each stage's output and record its metrics."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rainledger.llm.corpus import read_table
from rainledger.llm.stages import Stage
from rainledger.scratch import materialize_step, scratch_scope
from rainledger.sources.files import SharedPath

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageRecord:
    """Metadata for a completed stage: input path, Parquet output path, row counts and duration."""

    stage: str
    source: str
    result: str
    rows_in: int
    rows_out: int
    seconds: float


def resume_stages(
    spark: SparkSession,
    input_dir: str,
    stages: Sequence[tuple[str, Stage]],
    run_dir: str,
) -> tuple[DataFrame, list[StageRecord]]:
    """Run the stages not yet recorded in ``run_dir`` and return the final output and all records.

    Each attempt writes to a new directory and commits its record last, so an interrupted run loses
    only the stage in progress and nothing is overwritten. Raises ``ValueError`` if ``run_dir`` has
    records for different stages or a different input. Changes *within* ``input_dir`` are not detected.
    """
    docs = read_table(spark, input_dir, "documents")
    source = str(SharedPath(spark, input_dir))
    records = []
    run_path = SharedPath(spark, run_dir)
    for stage_number, (name, stage) in enumerate(stages, 1):
        record_path = run_path / f"stage-{stage_number}.json"
        if not record_path.exists():
            start = time.monotonic()
            output_path = str(run_path / f"{name}-{uuid.uuid4().hex}")
            with scratch_scope(spark):
                output_df = materialize_step(stage(spark, docs, input_dir), output_path)
            record = StageRecord(
                name,
                source,
                output_path,
                docs.count(),
                output_df.count(),
                time.monotonic() - start,
            )
            record_path.create_text(json.dumps(asdict(record), indent=1))
        record = StageRecord(**json.loads(record_path.read_text()))
        if (record.stage, record.source) != (name, source):
            raise ValueError(
                f"{record_path} belongs to another run: {record.stage} of {record.source}"
            )
        _log.info(
            "Stage %s turned %d rows into %d", name, record.rows_in, record.rows_out
        )
        docs = spark.read.parquet(record.result)
        source = record.result
        records.append(record)
    return docs, records
