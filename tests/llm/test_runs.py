"""Tests that an interrupted pipeline resumes from the stage that failed."""

import pytest
from pyspark.sql import functions as F

from rainledger.llm.runs import resume_stages
from tests.llm.samples import documents


def even_ids(spark, docs, folder):
    return docs.filter("doc_id % 2 = 0")


def later_ids(spark, docs, folder):
    return docs.filter("doc_id > 0")


def failing(spark, docs, folder):
    return docs.withColumn(
        "text", F.when(F.col("doc_id") < 4, "x").otherwise(F.raise_error("stopped"))
    )


@pytest.fixture
def tables(spark, tmp_path):
    documents(spark, "abcdef").write.parquet(f"{tmp_path}/tables/documents.parquet")
    return f"{tmp_path}/tables"


def test_resume_reruns_only_stage_that_failed_during_write(spark, tables, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        resume_stages(
            spark, tables, [("even", even_ids), ("later", failing)], f"{tmp_path}/run"
        )
    docs, records = resume_stages(
        spark, tables, [("even", failing), ("later", later_ids)], f"{tmp_path}/run"
    )
    assert sorted(docs.collect()) == [(2, "c"), (4, "e")]
    assert [(r.stage, r.rows_in, r.rows_out) for r in records] == [
        ("even", 6, 3),
        ("later", 3, 2),
    ]


def test_resume_rejects_directory_from_different_run(spark, tables, tmp_path):
    resume_stages(spark, tables, [("even", even_ids)], f"{tmp_path}/run")
    with pytest.raises(ValueError, match="another run"):
        resume_stages(spark, tables, [("later", later_ids)], f"{tmp_path}/run")
