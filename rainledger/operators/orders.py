"""Routing and validation of orders.

An order consists of all lines with the same ``file_name``. Product ids are unique only within a
site, so products are identified by the composite key ``(site, product_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.operators.skew import broadcast_if_small, skew_join

PRODUCT_KEY = ("site", "product_id")
LEDGER_KEY = ("transaction_id", *PRODUCT_KEY)

# Maximum transaction id length allowed by the ledger and the log.
MAX_ID_LENGTH = 30

# Permanent rejection reasons in priority order. If several apply, the first one is reported.
REJECTION_REASONS = (
    "unreadable",
    "bad_id",
    "unknown_category",
    "unknown_product",
    "bad_amount",
    "repeated_product",
    "already_ordered",
)
_DEMAND_REJECTION_RULES = {
    "unknown_category": "site IS NULL",
    "unknown_product": "NOT product_known",
    "bad_amount": "least_amount < 1",
    "repeated_product": "line_count > 1",
    "already_ordered": "in_ledger",
}


def with_transaction_id(df: DataFrame) -> DataFrame:
    """Add ``transaction_id``: the file name without its four-character extension."""
    return df.withColumn(
        "transaction_id", F.expr("left(file_name, length(file_name) - 4)")
    )


def route_orders(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Look up each line's ``site`` by category; null if the category has no match."""
    return skew_join(lines, broadcast_if_small(sites), ["category_id"], "left")


def with_stock(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``product_known`` and ``stock``. The stock may be null even for a known product."""
    stock_levels = inventory.selectExpr(
        *PRODUCT_KEY, "true AS product_known", "bigint(inventory) AS stock"
    )
    return skew_join(lines, stock_levels, PRODUCT_KEY, "left").fillna(
        {"product_known": False}
    )


def filter_by_transaction_ids(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter a large table, such as the ledger, to the transaction ids in ``orders``.

    The table is shuffled at most once, and not at all if the ids are small enough to broadcast.
    """
    transaction_ids = orders.select("transaction_id").distinct()
    return skew_join(history, transaction_ids, ["transaction_id"], "left_semi")


def with_ledger_flag(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``in_ledger``: whether the ledger has an entry for the line's transaction and product."""
    ledger_keys = (
        ledger.select(*LEDGER_KEY).distinct().withColumn("in_ledger", F.lit(True))
    )
    return lines.join(ledger_keys, list(LEDGER_KEY), "left").fillna(
        {"in_ledger": False}
    )


def aggregate_order_demand(routed_lines: DataFrame) -> DataFrame:
    """Aggregate demand per order and product. ``line_count`` above 1 indicates a duplicate product."""
    return routed_lines.groupBy("file_name", *PRODUCT_KEY).agg(
        F.count("*").alias("line_count"),
        F.sum("amount").alias("amount"),
        F.expr("min(nvl(amount, 0))").alias("least_amount"),
        F.collect_set("category_id").alias("categories"),
    )


def check_stock(demand: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the stock and ``fits``: whether the stock covers the amount, ignoring other orders."""
    return with_stock(demand, inventory).withColumn(
        "fits", F.expr("nvl(stock >= amount, false)")
    )


def validate_orders(
    routed_lines: DataFrame,
    inventory: DataFrame,
    ledger: DataFrame,
    files: DataFrame | None = None,
    used_ids: DataFrame | None = None,
) -> DataFrame:
    """Return each order's id, counts, ``units`` and ``reason`` (one of ``REJECTION_REASONS`` or null).

    ``files`` lists every ``file_name`` and whether it is ``readable``; without it, only orders
    that have lines are included. A transaction id is assigned to the first file with that id, valid
    or not, unless it already appears in the ``transaction_id`` column of ``used_ids``.
    """
    demand = with_stock(
        with_transaction_id(aggregate_order_demand(routed_lines)), inventory
    )
    cases = " ".join(
        f"WHEN {sql} THEN {REJECTION_REASONS.index(r)}"
        for r, sql in _DEMAND_REJECTION_RULES.items()
    )
    check_results = with_ledger_flag(demand, ledger).selectExpr(
        "file_name", f"CASE {cases} END AS fault", "amount", "line_count", "categories"
    )
    if files is not None:
        unreadable_sql = f"IF(readable, NULL, {REJECTION_REASONS.index('unreadable')})"
        check_results = check_results.union(
            files.selectExpr("file_name", unreadable_sql, "0", "0", "NULL")
        )
    orders = with_transaction_id(
        check_results.groupBy("file_name").agg(
            F.min("fault").alias("fault"),
            F.sum("amount").alias("units"),
            F.sum("line_count").alias("line_count"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_set(categories))))) AS category_count"
            ),
        )
    )
    reason_index = F.least(
        "fault", F.when(~F.col("owns_id"), REJECTION_REASONS.index("bad_id"))
    )
    reason = F.get(F.lit(list(REJECTION_REASONS)), reason_index).alias("reason")
    return _with_id_ownership(orders, used_ids).select(
        "file_name", "transaction_id", "line_count", "category_count", "units", reason
    )


def filter_valid_lines(routed_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines of the orders that passed :func:`validate_orders`."""
    valid_orders = orders.filter("reason IS NULL").select("file_name")
    return skew_join(routed_lines, valid_orders, ["file_name"], "left_semi")


def get_most_ordered_products(routed_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each site's ``top_n`` products by line count, with the site's total line count.

    The counts are exact. They are pre-aggregated before the shuffle and each task emits only its
    local top N, which balances the load better than merging one sketch per site would.
    """
    counts = (
        routed_lines.dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    site_totals = counts.groupBy("site").agg(F.sum("line_count").alias("site_lines"))
    rank_window = Window.partitionBy("site").orderBy(F.desc("line_count"), "product_id")
    top_products = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return top_products.drop("place").join(site_totals, "site")


def _with_id_ownership(orders: DataFrame, used_ids: DataFrame | None) -> DataFrame:
    """Add ``owns_id``. Files sharing an id differ only by extension, so window partitions are small."""
    first_file = F.min("file_name").over(Window.partitionBy("transaction_id"))
    owns_id = (F.length("transaction_id") <= MAX_ID_LENGTH) & (
        F.col("file_name") == first_file
    )
    if used_ids is None:
        return orders.withColumn("owns_id", owns_id)
    used_id_flags = (
        used_ids.select("transaction_id").distinct().withColumn("used", F.lit(True))
    )
    joined = orders.join(used_id_flags, "transaction_id", "left")
    return joined.withColumn("owns_id", owns_id & F.isnull("used"))
