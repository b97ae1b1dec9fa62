"""Queries that run each operator with default settings on a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.llm import packing, quality, toxicity
from rainledger.llm.corpus import (
    held_out,
    deduplicate_by_key,
    read_table,
    select_texts,
    resolve_tokenizer_path,
)
from rainledger.llm.main_text import extract_main_text
from rainledger.llm.near_duplicates import cluster_near_duplicates
from rainledger.llm.neighbours import nearest_neighbours
from rainledger.llm.personal_data import detect_pii_spans
from rainledger.llm.personal_patterns import PATTERN_KINDS
from rainledger.llm.piece_codec import encode_pieces
from rainledger.llm.repeated_spans import remove_spans, find_repeated_spans

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
QUERY_STRIDE = 100
TOXICITY_THRESHOLD = 0.5


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction. Training excludes held-out labels."""
    docs = select_texts(read_table(spark, folder, "documents"))
    scored_df = quality.with_quality(
        docs, quality.fit_quality(docs, read_training_labels(spark, folder))
    )
    prediction = (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out(), "score", prediction.alias("predicted")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and parity and round-trip flags."""
    docs = read_table(spark, folder, "documents")
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to near-duplicate clusters and flag one per cluster to keep."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding, searching the full table."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated-span statistics and a hash of the remaining bytes."""
    docs = deduplicate_by_key(select_texts(read_table(spark, folder, "documents")))
    return remove_spans(docs, find_repeated_spans(docs)).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "bigint(octet_length(text) - length(kept)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document pattern match counts by kind, a hash of the matches, and all PII spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = select_texts(read_table(spark, folder, "documents"))
    return docs.select("doc_id", detect_pii_spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxicity categories."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, folder))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out(),
        F.col("toxic").alias("score"),
        (F.col("toxic") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        *toxicity.CATEGORY_WORDS,
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out())
