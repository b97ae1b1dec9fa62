"""Inventory operations: deduct stock for orders, set stock levels and delete products."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.operators.orders import PRODUCT_KEY
from rainledger.operators.skew import skew_join_with_duplicates

RESTOCK = "restock"
DELETE = "delete"

# Initial units in stock for every site, keyed by product id.
DEFAULT_STOCK_LEVELS = {1: 48, **dict.fromkeys(range(2, 14), 41)}

_REQUEST_REJECTION_REASON = f"""
    CASE WHEN request_kind IS NULL OR request_kind NOT IN ('{RESTOCK}', '{DELETE}')
             THEN 'unknown_kind'
         WHEN site IS NULL OR product_id IS NULL THEN 'no_product'
         WHEN request_kind = '{RESTOCK}' AND target_stock IS NULL THEN 'no_target'
         WHEN request_kind = '{RESTOCK}' AND target_stock < 0 THEN 'negative_target'
    END
"""


def apply_orders(
    inventory: DataFrame, accepted_lines: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each product's opening stock, the totals of its ``accepted_lines`` and its closing stock.

    No validation is performed, and null stock stays null. ``extra_aggs`` are additional aggregates
    over each product's order lines.
    """
    order_totals = accepted_lines.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("lines_taken"),
        F.sum("amount").alias("units_taken"),
        *extra_aggs,
    )
    return (
        _select_opening_stock(inventory)
        .join(order_totals, list(PRODUCT_KEY), "left")
        .fillna({"lines_taken": 0, "units_taken": 0})
        .withColumn("closing_stock", F.expr("opening_stock - units_taken"))
    )


def get_closing_inventory(changes: DataFrame) -> DataFrame:
    """Return the inventory table that results from :func:`apply_orders` or :func:`restock`."""
    return changes.selectExpr(*PRODUCT_KEY, "closing_stock AS inventory")


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct invalid stock requests with their rejection ``reason``."""
    return (
        requests.withColumn("reason", F.expr(_REQUEST_REJECTION_REASON))
        .dropna(subset="reason")
        .distinct()
    )


def get_latest_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return each product's latest valid request (by id) among the given ``kinds``."""
    is_eligible = F.isnull(F.expr(_REQUEST_REJECTION_REASON)) & F.col(
        "request_kind"
    ).isin(*kinds)
    value_columns = ("request_kind", "target_stock", "transaction_id")
    return (
        requests.filter(is_eligible)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max("request_id").alias("request_id"),
            *(F.max_by(column, "request_id").alias(column) for column in value_columns),
        )
    )


def build_default_stock_targets(
    sites: DataFrame, levels: Mapping[int, int] = DEFAULT_STOCK_LEVELS
) -> DataFrame:
    """Build the same target stock ``levels`` for each distinct site."""
    stock_map = F.map_from_arrays(F.lit(list(levels)), F.lit(list(levels.values())))
    targets = F.explode(stock_map.cast("map<bigint, int>")).alias(
        "product_id", "target_stock"
    )
    return sites.select("site").distinct().select("site", targets)


def restock(inventory: DataFrame, targets: DataFrame) -> DataFrame:
    """Upsert one ``target_stock`` per product, overwriting the stock rather than incrementing it.

    Returns every product with its ``change_kind`` and its opening and closing stock. Additional
    columns in ``targets`` are preserved.
    """
    existing = _select_opening_stock(inventory).withColumn("listed", F.lit(True))
    change_kind = "IF(target_stock IS NULL, 'none', IF(listed, 'update', 'insert'))"
    return (
        existing.join(targets, list(PRODUCT_KEY), "full")
        .withColumn("change_kind", F.expr(change_kind))
        .withColumn("closing_stock", F.coalesce("target_stock", "opening_stock"))
        .drop("listed", "target_stock")
    )


def get_products_to_delete(inventory: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the keys of inventory products that have a valid delete request."""
    delete_requests = get_latest_requests(requests, DELETE)
    return inventory.join(delete_requests, list(PRODUCT_KEY), "left_semi").select(
        *PRODUCT_KEY
    )


def delete_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Remove the inventory, ledger or log rows that match ``products``, which must be distinct."""
    return skew_join_with_duplicates(
        df, products.select(*PRODUCT_KEY), PRODUCT_KEY, "left_anti"
    )


def _select_opening_stock(inventory: DataFrame) -> DataFrame:
    return inventory.selectExpr(*PRODUCT_KEY, "bigint(inventory) AS opening_stock")
