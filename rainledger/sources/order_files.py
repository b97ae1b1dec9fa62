"""Order files: one small CSV file per order, named after its transaction.

Spark's CSV reader applies one schema to all files by position, but column order can vary between
order files. Files are therefore read whole and parsed with expressions based on each file's header.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.text import parse_integer
from rainledger.scratch import new_scratch_path
from rainledger.sources.files import SharedPath
from rainledger.tables import ORDER_FILES, ORDER_LINES

# Required header names, mapped to their output columns.
HEADER_NAMES = {
    "categoryID": "category_id",
    "productID": "product_id",
    "amount": "amount",
}

LISTING_PAGE_SIZE = 100_000

_FILES_PER_TASK = 2_000
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINE_BREAK = r"\r?\n"
_FIELD_AFTER_COMMA = r',((?:"[^"]*+")*+[^,]*+)'
_ENCLOSING_QUOTES = r'\A"([^"]*+)"'


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``file_name`` and ``csv_text`` from a directory or a ``.parquet`` table."""
    if not is_parquet_path(path):
        return read_order_file_contents(list_order_files(spark, path), path)
    files_df = spark.read.schema(ORDER_FILES.schema).parquet(path)
    # The CSV text compresses so well that a table too small to split can still be slow to parse.
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() > parallelism
        else files_df.repartition(parallelism)
    )


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def list_order_files(
    spark: SparkSession, directory: str, page: int = LISTING_PAGE_SIZE
) -> DataFrame:
    """Return ``file_name`` and ``modified`` for every file in a directory.

    The listing is written to scratch storage ``page`` entries at a time. Spark's built-in file
    sources would skip empty files and names that begin with ``_`` or ``.``.
    """
    schema = "file_name string, modified bigint"
    path = new_scratch_path(spark, "listing")
    files = SharedPath(spark, directory).files()
    while entries := list(itertools.islice(files, page)):
        arrow_table = pa.table(list(zip(*entries)), ["file_name", "modified"])
        spark.createDataFrame(arrow_table, schema).write.mode("append").parquet(path)
    if not SharedPath(spark, path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_order_file_contents(listing_df: DataFrame, directory: str) -> DataFrame:
    """Read the listed files from a directory on the executors, using PyArrow filesystems.

    A missing file or a permission error yields empty text, so the file counts as unreadable. Any
    other error, or a directory that the executors cannot access, fails the job.
    """
    spark = listing_df.sparkSession
    uri = quote(str(SharedPath(spark, directory)), safe="/:@").replace(
        "s3a://", "s3://", 1
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        if fs.get_file_info(root).type != FileType.Directory:
            raise FileNotFoundError(f"the executors cannot see {uri}")

        def read_text(file_name: str) -> str:
            try:
                with fs.open_input_file(f"{root}/{file_name}") as file:
                    return file.read().decode(errors="replace")
            except (FileNotFoundError, PermissionError):
                return ""

        for batch in batches:
            contents = pa.array(
                map(read_text, batch["file_name"].to_pylist()), pa.string()
            )
            yield batch.append_column("csv_text", contents)

    num_tasks = max(
        listing_df.count() // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        listing_df.select("file_name")
        .repartition(num_tasks, "file_name")
        .mapInArrow(read_partition, ORDER_FILES.schema)
    )


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Return the typed order lines of every readable order file at ``path``."""
    return order_lines(parse_order_files(read_order_files(spark, path)))


def parse_order_files(files_df: DataFrame) -> DataFrame:
    """Parse files into records in one pass. See :func:`order_lines` and :func:`extract_headers`.

    Blank lines are skipped. Every file, even an empty one, yields a header record with ``line_no``
    0. Data records are emitted only if the header contains all three required columns.
    """
    text = F.regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    positions = {
        c: F.array_position("names", name).cast("int")
        for name, c in HEADER_NAMES.items()
    }
    missing_columns = F.array_join(
        F.array_except(F.lit(list(HEADER_NAMES)), "names"), ","
    )
    with_positions_df = (
        files_df.withColumn(
            "rows",
            F.filter(F.split(text, _LINE_BREAK), lambda line: F.trim(line) != ""),
        )
        .withColumn("header", F.coalesce(F.get("rows", 0), F.lit("")))
        .withColumn("names", F.transform(_split_csv_fields(F.col("header")), _unquote))
        .withColumns({**positions, "missing_columns": missing_columns})
    )
    records_df = with_positions_df.selectExpr(
        "file_name",
        "missing_columns",
        *positions,
        "posexplode(IF(missing_columns = '', rows, array(header))) AS (line_no, line)",
    )
    value_columns = (
        parse_integer(
            _unquote(F.get("fields", F.col(c) - 1)), ORDER_LINES.types[c]
        ).alias(c)
        for c in positions
    )
    return records_df.withColumn("fields", _split_csv_fields(F.col("line"))).select(
        "file_name",
        F.col("line_no").cast("bigint"),
        *value_columns,
        F.expr("IF(line_no = 0, line, NULL) AS header"),
        "missing_columns",
    )


def order_lines(records_df: DataFrame) -> DataFrame:
    """Return the data lines, numbered from 1 within each file.

    A field is null if it is missing or is not an integer that fits its column type.
    """
    return records_df.filter("line_no > 0").select(*ORDER_LINES.columns)


def extract_headers(records_df: DataFrame) -> DataFrame:
    """Return each file's header line, its missing required columns and a ``readable`` flag."""
    return records_df.filter("line_no = 0").selectExpr(
        "file_name", "header", "missing_columns", "missing_columns = '' AS readable"
    )


def _split_csv_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA))


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, _ENCLOSING_QUOTES, "$1")
