"""Joins and running totals that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.hashing import key_hash
from rainledger.scratch import materialize

SLICE_COLUMN = "slice_no"
MAX_BROADCAST_ROWS = 10_000
HOT_KEY_ROWS = 100_000

# Expected sample count for a key at the hot-key threshold. Keys outside the top 1,000 each hold
# less than 0.1% of the rows and get no special handling.
_HOT_KEY_SAMPLE = 100
_MAX_HOT_KEYS = 1_000
# Salt buckets are hashed to partitions; more buckets than this would not improve the balance.
_SALT_BUCKETS_PER_PARTITION = 8

_SALT_BUCKETS_COLUMN = "_lots"
_SALT_COLUMN = "_salt"
_KEY_HASH_COLUMN = "_key_hash"
_KEY_BUCKETS = 1 << 22


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a lookup table for broadcast if it has at most ``max_rows``; otherwise return it unchanged.

    The rows collected for the size check are reused for the broadcast, so a small table is computed once.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return lookup
    return F.broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))


def skew_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    no later step relies on the join's partitioning. An aggregation on the same keys, before or
    after the join, silently prevents the split. Adding a hash of the keys to the join condition gives
    the join its own partitioning and a cheap leading sort key. Small sides are still broadcast.

    Only an inner join can also split ``lookup``; for other join types it should have one row per key.
    """
    hash_expr = key_hash(join_keys)
    joined = df.withColumn(_KEY_HASH_COLUMN, hash_expr).join(
        lookup.withColumn(_KEY_HASH_COLUMN, hash_expr),
        [_KEY_HASH_COLUMN, *join_keys],
        how,
    )
    return joined.drop(_KEY_HASH_COLUMN)


@dataclass(frozen=True)
class SaltingPlan:
    """The ``hot`` keys of a salted join, if any, and the number of salt buckets for each.

    AQE splits partitions based on the join's *input* size in bytes. It misses a hot key whose
    rows are narrow or compress well, even if the join attaches a large payload to each of them.
    """

    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        key_counts: DataFrame,
        join_keys: Sequence[str],
        lot_rows: int = HOT_KEY_ROWS,
    ) -> SaltingPlan:
        """Build a plan from each key's row ``count``. At most 1,000 keys are collected and broadcast."""
        spark = key_counts.sparkSession
        max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = (
            F.least(F.ceil(F.col("count") / lot_rows), F.lit(max_buckets))
            .cast("int")
            .alias(_SALT_BUCKETS_COLUMN)
        )
        top_keys = (
            key_counts.filter(F.col("count") > lot_rows)
            .sort(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        hot_keys = top_keys.select(*join_keys, num_buckets).toArrow()
        return cls(spark.createDataFrame(hot_keys) if hot_keys.num_rows else None)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        join_keys: Sequence[str],
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted equi-join, replicating each hot key's ``lookup`` rows to all its salt buckets.

        The salt is a hash of ``salt_cols``, so it is deterministic across task retries. These columns
        should vary within a key. Right and full joins are not supported.
        """
        if self.hot is None:
            return df.join(lookup, list(join_keys), how)
        hot_keys = F.broadcast(self.hot.toDF(*join_keys, _SALT_BUCKETS_COLUMN))

        def with_salt(side: DataFrame, salt: Column) -> DataFrame:
            return (
                side.join(hot_keys, list(join_keys), "left")
                .withColumn(_SALT_COLUMN, salt)
                .drop(_SALT_BUCKETS_COLUMN)
            )

        num_buckets = F.coalesce(_SALT_BUCKETS_COLUMN, F.lit(1))
        salted_df = with_salt(
            df, F.pmod(F.xxhash64(*salt_cols), num_buckets).cast("int")
        )
        replicated_lookup = with_salt(
            lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted_df.join(replicated_lookup, [*join_keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )


def skew_join_with_duplicates(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply :func:`skew_join` to a materialized table that may contain many exact duplicates.

    AQE detects skew from compressed partition sizes, and duplicates compress to almost nothing,
    so keys with roughly ``hot_rows`` rows or more are detected by sampling instead. Their few
    ``lookup`` rows are broadcast, and only the other keys are shuffled. Sampling affects only
    the join strategy, never the result. Right and full joins are not supported.
    """
    hash_expr = key_hash(join_keys)
    fraction = min(_HOT_KEY_SAMPLE / hot_rows, 1.0)
    key_counts = (
        df.select(hash_expr.alias(_KEY_HASH_COLUMN))
        .sample(fraction, seed=0)
        .groupBy(_KEY_HASH_COLUMN)
        .count()
    )
    top_keys = key_counts.filter(F.col("count") >= hot_rows * fraction).sort(
        F.desc("count")
    )
    hot_hashes = [row[_KEY_HASH_COLUMN] for row in top_keys.take(_MAX_HOT_KEYS)]
    if not hot_hashes:
        return skew_join(df, lookup, join_keys, how)
    is_hot = hash_expr.isin(hot_hashes)
    hot_joined = skew_join(
        df.filter(is_hot), broadcast_if_small(lookup.filter(is_hot)), join_keys, how
    )
    return skew_join(df.filter(~is_hot), lookup, join_keys, how).union(hot_joined)


def split_by_keys(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` on ``join_keys`` and rows that cannot.

    ``df`` is not shuffled, and only the candidate matches need to be joined afterwards. Only the
    occupied hash buckets are broadcast: at most about four million, regardless of the number of keys.
    """
    bucket = F.pmod(key_hash(join_keys), F.lit(_KEY_BUCKETS))
    lookup_buckets = F.broadcast(
        lookup.select(bucket.alias(_KEY_HASH_COLUMN)).distinct()
    )
    join_condition = bucket == F.col(_KEY_HASH_COLUMN)
    return df.join(lookup_buckets, join_condition, "left_semi"), df.join(
        lookup_buckets, join_condition, "left_anti"
    )


def slice_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition ``df`` by ``columns`` into slices of similar size, numbered by ``slice_no``.

    The range boundaries are sampled, so the result is materialized to keep them stable.
    A small table yields a single slice and is flagged in metadata so cross-slice work can be skipped.
    """
    partitioned_df = df.repartitionByRange(*columns).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    sliced_df = materialize(partitioned_df)
    return sliced_df.withMetadata(
        SLICE_COLUMN, {"uncut": len(sliced_df.inputFiles()) == 1}
    )


def with_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before``, the sum over the group's preceding rows, and ``<amount>_total``.

    ``sliced_df`` is any subset of ``slice_by_range(df, *group_cols, *order_cols)`` with no nulls in
    ``group_cols``. A plain window would process an entire group in one task. Instead, each slice of a
    group is summed independently and then offset by the totals of the preceding slices. A second call
    that moves leading columns from ``order_cols`` to ``group_cols`` reuses the shuffle and the sort.
    """
    partition_cols = [SLICE_COLUMN, *group_cols]
    local_totals = sliced_df.selectExpr(
        "*", *_running_sum_exprs(amount_cols, partition_cols, order_cols)
    )
    if sliced_df.schema[SLICE_COLUMN].metadata.get("uncut"):
        return local_totals
    slice_sums = sliced_df.groupBy(*partition_cols).agg(
        *(F.sum(c).alias(f"_{c}") for c in amount_cols)
    )
    slice_offsets = slice_sums.selectExpr(
        *partition_cols,
        f"count(*) {_window_clause(group_cols, [SLICE_COLUMN], 'UNBOUNDED FOLLOWING')} AS _slices",
        *_running_sum_exprs([f"_{c}" for c in amount_cols], group_cols, [SLICE_COLUMN]),
    )
    # Each slice boundary splits at most one group, so the broadcast has at most two rows per slice.
    split_groups = F.broadcast(slice_offsets.filter("_slices > 1"))
    return local_totals.join(split_groups, partition_cols, "left").selectExpr(
        *sliced_df.columns,
        *(f"{c}_before + nvl(_{c}_before, 0) AS {c}_before" for c in amount_cols),
        *(f"nvl(_{c}_total, {c}_total) AS {c}_total" for c in amount_cols),
    )


def with_previous_value(
    sliced_df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``<value_col>_before``, the group's previous value. See :func:`with_running_totals` for ``sliced_df``.

    Values must not be null. A group's last value in each slice is carried forward to the next slice.
    """
    partition_cols = [SLICE_COLUMN, *group_cols]
    last_values = sliced_df.groupBy(*partition_cols).agg(
        F.max_by(value_col, order_col).alias("_last")
    )
    previous_slice_value = (
        F.lag("_last")
        .over(Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN))
        .alias("_carried")
    )
    # At most one group per slice continues from an earlier slice, so the broadcast is small.
    boundary_values = F.broadcast(
        last_values.select(*partition_cols, previous_slice_value).dropna(
            subset="_carried"
        )
    )
    lagged_df = sliced_df.withColumn(
        "_lag",
        F.lag(value_col).over(Window.partitionBy(*partition_cols).orderBy(order_col)),
    )
    previous_value = F.coalesce("_lag", "_carried").alias(f"{value_col}_before")
    return lagged_df.join(boundary_values, partition_cols, "left").select(
        *sliced_df.columns, previous_value
    )


def _running_sum_exprs(
    amount_cols: Sequence[str], group_cols: Sequence[str], order_cols: Sequence[str]
) -> Iterator[str]:
    for column in amount_cols:
        yield f"nvl(sum({column}) {_window_clause(group_cols, order_cols, '1 PRECEDING')}, 0) AS {column}_before"
        yield f"sum({column}) {_window_clause(group_cols, order_cols, 'UNBOUNDED FOLLOWING')} AS {column}_total"


def _window_clause(
    group_cols: Sequence[str], order_cols: Sequence[str], frame_end: str
) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_cols)} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )
