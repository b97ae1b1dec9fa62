"""Corpus table access, and the handling of null, invalid and duplicate rows shared by all operators."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.session import ship_package

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNORDERABLE_TYPE_RE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size.

    By default, a batch of long texts takes tens of megabytes, with several copies held off-heap.
    An explicitly configured batch size is preserved. The setting does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 << 20)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Prepare the session for the operators and read a Parquet table from ``directory``."""
    prepare_session(spark)
    return spark.read.parquet(f"{directory}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with operator columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text())


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ``key`` and keep the highest-sorting row for each key.

    Rows are compared by ``text`` first. Map and variant columns are not orderable and are excluded
    from the comparison. Full rows are shuffled only if the key column contains duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    orderable_columns = [
        name for name, dtype in df.dtypes if not _UNORDERABLE_TYPE_RE.search(dtype)
    ]
    sort_key = F.struct(
        *map(named, sorted(orderable_columns, key=lambda name: name != "text"))
    )
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def named(name: str) -> Column:
    """Return a quoted column reference, so that ``name`` may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def held_out() -> Column:
    """Flag documents in the 25% holdout split, whose labels are reserved for testing classifiers."""
    digest = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(digest % 4 == 2, F.lit(False)).alias("held_out")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled IDs and return their texts with all ``labels`` columns.

    The IDs with the smallest hashes are selected, so the sample is independent of row order. Label
    rows containing nulls are dropped. ``max_rows`` also bounds the size of the broadcast.
    """
    valid_labels = deduplicate_by_key(
        labels.dropna().withColumn("doc_id", F.col("doc_id").cast("bigint"))
    )
    # Prefilter by hash; otherwise every partition would send its top ``max_rows`` to the final task.
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        normalized_hash * valid_labels.count() <= 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy(normalized_hash, "doc_id").limit(max_rows)
    return select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
