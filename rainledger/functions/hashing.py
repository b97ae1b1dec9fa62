"""Hash functions for key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key_cols: Sequence[str]) -> Column:
    """Return a non-null 64-bit hash of the key columns that is independent of integer width."""
    return F.expr(f"xxhash64({', '.join(f'string({column})' for column in key_cols)})")


def uniform_draw(key_cols: Sequence[str], salt: str) -> Column:
    """Return a deterministic uniform value in [0, 1) derived from ``key_cols`` and ``salt``.

    Unlike ``rand()``, it is stable across task retries and repartitioning. It uses MD5, so other
    tools can reproduce it. Different salts give independent draws.
    """
    digest = F.md5(F.concat_ws("|", F.lit(salt), *key_cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(1 << 32)
