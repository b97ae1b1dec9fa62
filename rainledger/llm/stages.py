"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All but the
last preserve the input columns and keep ``n_chars`` consistent with ``text``. Extra columns pass
through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rainledger.llm import packing, quality
from rainledger.llm.corpus import (
    named,
    deduplicate_by_key,
    read_table,
    resolve_tokenizer_path,
)
from rainledger.llm.near_duplicates import cluster_near_duplicates
from rainledger.llm.personal_data import mask_pii
from rainledger.llm.queries import BYTE_PAIR_TOKENIZER, read_training_labels
from rainledger.llm.repeated_spans import find_repeated_spans, remove_byte_ranges
from rainledger.operators.skew import split_by_keys
from rainledger.scratch import materialize_step, new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including those with null or blank text."""
    model = quality.fit_quality(docs, read_training_labels(spark, folder))
    scored = quality.with_quality(_pack_extra_columns(docs), model)
    return _unpack_extra_columns(
        scored.filter(F.col("score") >= quality.QUALITY_THRESHOLD), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null ids are dropped."""
    docs = deduplicate_by_key(docs)
    duplicates = cluster_near_duplicates(docs).filter("doc_id != class_id")
    candidates, unaffected = split_by_keys(
        _pack_extra_columns(docs), duplicates, ["doc_id"]
    )
    return _unpack_extra_columns(
        unaffected.union(candidates.join(duplicates, "doc_id", "left_anti")), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove all occurrences of long repeated substrings and drop documents with no other content.

    A character is removed if any of its bytes is. Duplicate rows and null ids are dropped first.
    """
    docs = deduplicate_by_key(docs)
    spans = find_repeated_spans(docs)
    candidates, unaffected = split_by_keys(_pack_extra_columns(docs), spans, ["doc_id"])
    with_spans = candidates.join(spans, "doc_id", "left")
    full_text_span = F.array(
        F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("stop"))
    )
    remaining = with_spans.filter(~F.col("spans").eqNullSafe(full_text_span))
    cleaned = remaining.withColumn(
        "text", _remove_spans_udf(F.make_valid_utf8("text"), "spans")
    )
    return _update_char_count(
        _unpack_extra_columns(unaffected.union(cleaned.drop("spans")), docs)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. No rows are dropped."""
    return _update_char_count(docs.withColumn("text", mask_pii("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Split documents into chunks of token ids and assign each a position in a training sequence."""
    return packing.pack_pieces(
        packing.tokenize_and_split(docs, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER))
    )


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order on the documents in ``folder``, materializing each stage's output."""
    docs = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "corpus")
    with scratch_scope(spark):
        for stage_number, (name, stage) in enumerate(stages, 1):
            stage_path = (
                output_path
                if stage_number == len(stages)
                else new_scratch_path(spark, name)
            )
            with scratch_scope(spark):
                docs = materialize_step(stage(spark, docs, folder), stage_path)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all non-text columns in a struct to avoid name collisions."""
    extra_columns = [named(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*extra_columns).alias("others"))


def _unpack_extra_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(*map(named, original_df.columns))


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


@F.arrow_udf(StringType())
def _remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return remove_byte_ranges(texts, spans)
