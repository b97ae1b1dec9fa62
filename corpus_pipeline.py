"""Pipeline that turns raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_PATH [CHECKPOINT_DIR]``, where INPUT_DIR
contains ``documents.parquet`` and ``labels.parquet``. CHECKPOINT_DIR stores each stage's output and
row counts, so rerunning the same command resumes an interrupted run.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from rainledger.llm import runs, stages
from rainledger.scratch import scratch_scope
from rainledger.session import build_session

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``input_dir`` and return the packed chunks."""
    return stages.run_stages(spark, input_dir, STAGES)


def main(input_dir: str, output_path: str, checkpoint_dir: str | None = None) -> None:
    spark = build_session("rainledger-corpus")
    with scratch_scope(spark):
        if checkpoint_dir:
            packed_df, _ = runs.resume_stages(spark, input_dir, STAGES, checkpoint_dir)
        else:
            packed_df = run(spark, input_dir)
        packed_df.write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
