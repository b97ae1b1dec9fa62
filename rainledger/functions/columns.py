"""Helpers that avoid repeated evaluation of column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_once(struct: Column) -> Column:
    """Expand an expensive ``struct`` into columns, evaluating it once per row.

    Catalyst inlines a projected expression into every downstream filter on it, and may push those
    copies below an aggregation. Generator output is not inlined, so this uses a generator.
    """
    return F.inline(F.array(struct))
