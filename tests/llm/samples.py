"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba be di do fa gu ka li mo ne ni or pe ra ré si ta ür ve zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "x",
    "two  spaces   and a trailing one ",
    " a leading one, it's\n\n\nfollowed by lines \n and  unusual   spaces",
    "日本語のテキスト、そして emoji 🙂🙂 and é",
    "a\x00b <|endoftext|> c  <s> <0x41>" + " " * 40 + "end",
]


def prose(seed: int, words: int) -> str:
    """Generate random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "new") -> str:
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"{prefix}{pos}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else list(ids), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    names = "score spans rank start count digest root bucket row others host shard ids width".split()
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))
