"""Replay a stored table as a streaming source, e.g. for a backfill. Rows are not modified."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators.skew import with_running_totals, slice_by_range
from rainledger.scratch import new_scratch_path
from rainledger.sources.files import SharedPath
from rainledger.sources.messages import FolderSource
from rainledger.tables import Table

# Minimum number of batches per replay, and the per-batch row limit above which more are used.
REPLAY_BATCHES = 3
REPLAY_BATCH_ROWS = 50_000_000

_MAX_FILE_ROWS = 5_000_000
_MIN_FILE_ROWS = 10_000


def replay_table(
    spark: SparkSession,
    path: str,
    table: Table,
    batches: int = REPLAY_BATCHES,
    max_batch_rows: int | None = REPLAY_BATCH_ROWS,
) -> FolderSource:
    """Return a source that replays the table at ``path`` in batches, in no particular order.

    Given enough rows, there are at least ``batches`` batches, each with at most ``max_batch_rows``
    rows. Batches consist of whole files, so a table with enough sufficiently small files is read
    in place; any other table is first copied, without a shuffle.
    """
    df = spark.read.schema(table.schema).parquet(path)
    row_counts_df = df.groupBy("_metadata.file_path").count()
    num_files, total_rows, max_file_rows = row_counts_df.selectExpr(
        "count(*)", "sum(count)", "max(count)"
    ).first()
    row_limit = max_batch_rows or math.inf
    if num_files < max(batches, 2) or max_file_rows > row_limit:
        batch_size = min(max((total_rows or 0) // batches, 1), row_limit)
        rows_per_core = batch_size // spark.sparkContext.defaultParallelism
        max_file_rows = min(
            max(rows_per_core, _MIN_FILE_ROWS), _MAX_FILE_ROWS, batch_size
        )
        path = new_scratch_path(spark, "replay")
        # The copy is read only once, and dictionary encoding would take a third of the time.
        writer = df.write.option("parquet.enable.dictionary", False)
        writer.option("maxRecordsPerFile", max_file_rows).parquet(path)
        num_files = len(spark.read.schema(table.schema).parquet(path).inputFiles())
    batch_files = _files_per_batch(num_files, batches)
    return FolderSource(
        path,
        (
            batch_files
            if batch_files * max_file_rows <= row_limit
            else row_limit // max_file_rows
        ),
    )


def replay_earliest(
    df: DataFrame, order_by: Sequence[str], max_batches: int, batch_size: int
) -> FolderSource:
    """Return a source of the first rows by unique key ``order_by``, up to ``max_batches`` batches.

    Rows are copied to equally sized files, so batches are full regardless of the table's layout.
    Only the ``order_by`` columns are shuffled to find the cutoff row.
    """
    spark = df.sparkSession
    row_limit = max_batches * batch_size
    total_rows = df.count()
    if total_rows > row_limit:
        cutoff = (
            _with_row_index(df.select(*order_by), order_by)
            .filter(F.col("place") == row_limit - 1)
            .first()
        )
        df = df.filter(
            F.struct(*order_by)
            <= F.struct(*(F.lit(cutoff[c]).alias(c) for c in order_by))
        )
    batch_size = min(
        batch_size, math.ceil(total_rows / min(REPLAY_BATCHES, max_batches)) or 1
    )
    max_files = min(
        spark.sparkContext.defaultParallelism, batch_size // _MIN_FILE_ROWS + 1
    )
    batch_files = max(
        count for count in range(1, max_files + 1) if batch_size % count == 0
    )
    chunked_df = _with_row_index(df, order_by).selectExpr(
        *df.columns, f"place DIV {batch_size // batch_files} AS file"
    )
    path = new_scratch_path(spark, "replay")
    chunked_df.repartition("file").write.option("maxRecordsPerFile", 0).partitionBy(
        "file"
    ).parquet(path)
    return FolderSource(f"{path}/*/*.parquet", batch_files)


def deliver_in_order(
    df: DataFrame, column: str, max_batch_rows: int = REPLAY_BATCH_ROWS
) -> Iterator[FolderSource]:
    """Add ascending ranges of ``column`` to a new input directory, yielding a source after each.

    A file stream orders files by modification time, which cannot be controlled on every storage
    backend. Running the job after each range is added guarantees the order on all of them.
    """
    spark = df.sparkSession
    staging_dir = SharedPath(spark, new_scratch_path(spark, "deliveries"))
    input_dir = SharedPath(spark, new_scratch_path(spark, "inbox"))
    total_rows = df.count()
    num_batches = max(REPLAY_BATCHES, math.ceil(total_rows / max_batch_rows))
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_rows // _MIN_FILE_ROWS
    )
    batch_files = max(df.rdd.getNumPartitions() // num_batches, parallelism, 1)
    partitioned_df = df.repartitionByRange(num_batches * batch_files, column)
    batched_df = partitioned_df.withColumn(
        "delivery", F.floor(F.spark_partition_id() / batch_files)
    )
    batched_df.write.partitionBy("delivery").parquet(str(staging_dir))
    for batch_index in range(num_batches):
        batch_dir = staging_dir / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(input_dir / str(batch_index))
            yield FolderSource(f"{input_dir}/*/*.parquet")


def _with_row_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``place``, the zero-based row index when sorted by ``order_by``."""
    sliced_df = slice_by_range(df.withColumn("one", F.lit(1)), *order_by)
    return with_running_totals(sliced_df, ["one"], order_by, ["one"]).withColumnRenamed(
        "one_before", "place"
    )


def _files_per_batch(num_files: int, batches: int) -> int:
    """Return the number of files per batch, rounded up unless that leaves the last batch empty."""
    batch_files = math.ceil(num_files / batches)
    return (
        batch_files
        if batch_files * (batches - 1) < num_files
        else max(num_files // batches, 1)
    )
