"""Settlement of orders against stock, and the resulting outcomes, ledger rows and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.allocation import BLOCK_LINES, ORDER_KEY, find_rejected_orders
from rainledger.operators.orders import (
    LEDGER_KEY,
    PRODUCT_KEY,
    filter_valid_lines,
    validate_orders,
    with_stock,
    with_transaction_id,
)
from rainledger.operators.skew import (
    SLICE_COLUMN,
    with_running_totals,
    skew_join,
    slice_by_range,
)
from rainledger.scratch import materialize


@dataclass(frozen=True)
class Settlement:
    """The settled lines, each with its opening ``stock``, and the file names of rejected orders."""

    lines: DataFrame
    refused: DataFrame

    def accepted_lines(self) -> DataFrame:
        """Return the lines of accepted orders, keeping their range slices by product and order."""
        return with_transaction_id(
            skew_join(self.lines, self.refused, [ORDER_KEY], "left_anti")
        )

    def refused_lines(self) -> DataFrame:
        """Return the lines of rejected orders, ready to be retried."""
        return skew_join(self.lines, self.refused, [ORDER_KEY], "left_semi").drop(
            "stock", SLICE_COLUMN
        )

    def decided_lines(self) -> DataFrame:
        """Return all lines, each flagged with whether its order was ``accepted``."""
        rejections = self.refused.withColumn("accepted", F.lit(False))
        return skew_join(self.lines, rejections, [ORDER_KEY], "left").fillna(
            {"accepted": True}
        )

    def turns(self) -> DataFrame:
        """Return the decided lines with ``stock_before``, the stock available before each order."""
        decided_lines = self.decided_lines()
        deductions = decided_lines.withColumn(
            "taken", F.expr("IF(accepted, amount, 0)")
        )
        running_totals = with_running_totals(
            deductions, PRODUCT_KEY, [ORDER_KEY], ["taken"]
        )
        return with_transaction_id(
            running_totals.selectExpr(
                *decided_lines.columns, "stock - taken_before AS stock_before"
            )
        )


def settle_orders(
    demand: DataFrame, inventory: DataFrame, block_lines: int = BLOCK_LINES
) -> Settlement:
    """Allocate stock to valid orders in file-name order, accepting or rejecting each in full.

    ``demand`` has one line per order and product, with a positive amount. A product that is missing
    from the inventory or has a null stock is treated as out of stock.
    """
    lines = slice_by_range(
        with_stock(demand, inventory).drop("product_known"), *PRODUCT_KEY, ORDER_KEY
    )
    return Settlement(lines, find_rejected_orders(lines, block_lines))


def validate_and_settle(
    routed_lines: DataFrame,
    inventory: DataFrame,
    ledger: DataFrame,
    files: DataFrame | None = None,
    used_ids: DataFrame | None = None,
) -> tuple[DataFrame, Settlement]:
    """Run ``validate_orders`` and return its results with the settlement of the valid orders."""
    validated_orders = validate_orders(routed_lines, inventory, ledger, files, used_ids)
    orders = materialize(validated_orders.drop("line_count", "category_count"))
    return orders, settle_orders(
        filter_valid_lines(routed_lines, orders).drop("category_id"), inventory
    )


def order_outcomes(orders: DataFrame, settlement: Settlement) -> DataFrame:
    """Return each validated order's outcome (``succeeded`` or ``failed``), reason and allocated units."""
    rejections = settlement.refused.withColumn("refusal", F.lit("stock"))
    return (
        orders.join(rejections, "file_name", "left")
        .withColumn("reason", F.coalesce("reason", "refusal"))
        .selectExpr(
            "file_name",
            "transaction_id",
            "IF(reason IS NULL, 'succeeded', 'failed') AS outcome",
            "reason",
            "IF(reason IS NULL, units, 0) AS units",
        )
    )


def retry_orders(
    orders: DataFrame, previous_settlement: Settlement, inventory: DataFrame
) -> DataFrame:
    """Retry orders rejected for insufficient stock against a new inventory and return the outcomes."""
    rejected_orders = orders.join(previous_settlement.refused, "file_name", "left_semi")
    return order_outcomes(
        rejected_orders, settle_orders(previous_settlement.refused_lines(), inventory)
    )


def build_ledger_rows(settlement: Settlement) -> DataFrame:
    """Build the ledger rows to append for the accepted orders."""
    return settlement.accepted_lines().select(*LEDGER_KEY, "amount")


def compute_shortfalls(settlement: Settlement) -> DataFrame:
    """Return the lines with insufficient stock and their shortfall in units. Null stock counts as 0."""
    return (
        settlement.turns()
        .withColumn("shortfall", F.expr("amount - nvl(stock_before, 0)"))
        .filter("shortfall > 0")
        .withColumnRenamed("stock_before", "stock_left")
    )


def compute_restock_needs(settlement: Settlement) -> DataFrame:
    """Compute the minimum stock level per product needed to fill every rejected order.

    Products that already have enough remaining stock are excluded.
    """
    return (
        settlement.decided_lines()
        .groupBy(*PRODUCT_KEY, "stock")
        .agg(
            F.expr("count_if(NOT accepted) AS orders_waiting"),
            F.expr("stock - sum(IF(accepted, amount, 0)) AS stock_left"),
            F.expr("sum(IF(accepted, 0, amount)) AS target_stock"),
        )
        .filter("target_stock > greatest(stock_left, 0)")
        .drop("stock")
    )


def compute_fill_rates(settlement: Settlement, sites: DataFrame) -> DataFrame:
    """Compute each site's fill rate and count orders that failed on a shortage there or elsewhere."""
    site_orders = (
        settlement.turns()
        .groupBy("site", ORDER_KEY, "accepted")
        .agg(
            F.expr("any(amount > nvl(stock_before, 0))").alias("short"),
            F.sum("amount").alias("units"),
        )
    )
    totals = site_orders.groupBy("site").agg(
        F.expr("count(*) AS order_count"),
        F.expr("count_if(accepted) AS succeeded"),
        F.expr("count_if(short) AS short_here"),
        F.expr("count_if(NOT accepted AND NOT short) AS short_elsewhere"),
        F.expr("sum(units) AS units_wanted"),
        F.expr("sum(IF(accepted, units, 0)) AS units_filled"),
    )
    all_site_totals = (
        sites.select("site").distinct().join(totals, "site", "left").fillna(0)
    )
    return all_site_totals.withColumn(
        "fill_rate", F.try_divide("units_filled", "units_wanted")
    )
