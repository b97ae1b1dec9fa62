"""Test order settlement against a worked example and a sequential reference implementation."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainledger.operators.inventory import apply_orders, get_closing_inventory, restock
from rainledger.operators.orders import route_orders
from rainledger.operators.settlement import (
    compute_restock_needs,
    settle_orders,
    validate_and_settle,
)
from rainledger.plans import orders as order_plans
from rainledger.sources.exports import Exports
from rainledger.tables import CATEGORY_SITES, INVENTORY, LEDGER, ORDER_LINES
from tests.odd_tables import LONG_ID, create_dataframe

DEMAND_SCHEMA = "file_name string, site string, product_id bigint, amount int"


def find_rejected_orders_sequentially(orders, stock):
    remaining_stock, rejected = dict(stock), []
    for name, demand in sorted(orders.items()):
        if all(
            amount <= (remaining_stock.get(product) or 0)
            for product, amount in demand.items()
        ):
            remaining_stock.update(
                {
                    product: remaining_stock[product] - amount
                    for product, amount in demand.items()
                }
            )
        else:
            rejected.append(name)
    return rejected


def assert_matches_sequential_settlement(spark, orders, stock, **options):
    """Assert that settlement rejects the same orders as the sequential reference, and return it.

    Products are given as integers. Products 2n and 2n + 1 share a product ID but belong to
    different sites.
    """

    def to_product_key(index):
        return f"site{index % 2}", index // 2

    lines = [
        (name, *to_product_key(p), amount)
        for name, demand in orders.items()
        for p, amount in demand.items()
    ]
    inventory_df = create_dataframe(
        spark, INVENTORY, [(*to_product_key(p), level) for p, level in stock.items()]
    )
    settlement = settle_orders(
        create_dataframe(spark, DEMAND_SCHEMA, lines), inventory_df, **options
    )
    rejected = sorted(row.file_name for row in settlement.refused.collect())
    assert rejected == find_rejected_orders_sequentially(orders, stock)
    return settlement


def generate_orders_and_stock(seed, order_count, product_count):
    """Generate random orders and scarce stock, with one hot product in half of the orders."""
    rng = random.Random(seed)
    orders = {}
    for order_index in range(order_count):
        products = rng.sample(range(1, product_count), rng.randint(1, 3)) + [0] * (
            order_index % 2
        )
        amounts = rng.choices(
            [1, 2, 3, 8, 2**31 - 1], [40, 20, 20, 20, 1], k=len(products)
        )
        orders[f"{order_index}.csv"] = dict(zip(products, amounts))
    stock = {
        p: rng.randint(0, 10 * order_count // product_count)
        for p in range(product_count)
    }
    return orders, {**stock, 0: order_count // 2, 1: None, 2: -3}


def test_outcomes_match_worked_example(spark, odd_dir):
    outcomes = order_plans.order_settlement(spark, odd_dir).collect()
    assert all((row.outcome == "succeeded") == (row.reason is None) for row in outcomes)
    assert {row.file_name: row.reason for row in outcomes} == {
        "t01.csv": None,
        "t02.csv": "stock",
        "t03.csv": None,
        "t04.csv": "stock",
        "t05.csv": "repeated_product",
        "t06.csv": "unknown_category",
        "t07.csv": "unknown_product",
        "t08.csv": "bad_amount",
        "t09.csv": None,
        "t10.csv": "stock",
        "10.csv": None,
        "2.csv": "stock",
        "x-2.csv": None,
        "x.CSV": None,
        "x.csv": "bad_id",
        "old.csv": "already_ordered",
        "abc": None,
        f"{LONG_ID}.csv": "bad_id",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}.csv": None,
        "\N{PACKAGE}" * 30 + ".csv": "stock",
    }


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    orders=st.dictionaries(
        st.text("aB1-.é", max_size=4),
        st.dictionaries(st.integers(0, 4), st.integers(1, 4), min_size=1, max_size=3),
        min_size=15,
        max_size=40,
    ),
    stock=st.dictionaries(
        st.integers(0, 4), st.integers(5, 25) | st.none(), min_size=4
    ),
)
def test_small_random_inputs_match_sequential_settlement(spark, orders, stock):
    assert_matches_sequential_settlement(spark, orders, stock)


def test_bounds_alone_match_sequential_settlement(spark):
    assert_matches_sequential_settlement(
        spark, *generate_orders_and_stock(1, 60, 12), block_lines=1
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_product_split_across_slices_matches_sequential_settlement(spark):
    orders, stock = generate_orders_and_stock(2, 2_000, 200)
    settlement = assert_matches_sequential_settlement(
        spark, orders, stock, block_lines=600
    )
    hot_product_lines = (
        settlement.turns()
        .filter("site = 'site0' AND product_id = 0")
        .sort("file_name")
        .collect()
    )
    assert len({line.slice_no for line in hot_product_lines}) > 1
    remaining_stock = stock[0]
    for line in hot_product_lines:
        assert line.stock_before == remaining_stock
        remaining_stock -= line.amount * line.accepted
    assert remaining_stock >= 0


def test_dependency_chain_rejects_alternate_orders(spark):
    orders = {f"{n:04}.csv": {n: 1, n + 1: 1} for n in range(1_000)}
    stock = dict.fromkeys(range(1_001), 1)
    settlement = assert_matches_sequential_settlement(
        spark, orders, stock, block_lines=700
    )
    assert settlement.refused.count() == 500


def test_settles_orders_exceeding_block_size(spark):
    orders = {
        f"{n}.csv": dict.fromkeys(range(29 * n, 29 * n + 30), 1) for n in range(4)
    }
    orders["z.csv"] = dict.fromkeys(range(120), 1)
    assert_matches_sequential_settlement(
        spark, orders, dict.fromkeys(range(120), 1), block_lines=20
    )


def test_restocking_to_required_levels_fills_all_rejected_orders(spark):
    orders, stock = generate_orders_and_stock(3, 100, 20)
    initial_settlement = assert_matches_sequential_settlement(spark, orders, stock)
    opening_df = initial_settlement.lines.selectExpr(
        "site", "product_id", "stock AS inventory"
    ).distinct()
    closing_df = get_closing_inventory(
        apply_orders(opening_df, initial_settlement.accepted_lines())
    )
    restocked_df = get_closing_inventory(
        restock(closing_df, compute_restock_needs(initial_settlement))
    )
    assert not initial_settlement.refused.isEmpty()
    assert settle_orders(
        initial_settlement.refused_lines(), restocked_df
    ).refused.isEmpty()


def test_settles_long_dependency_chain_with_default_settings(spark):
    orders = {f"{n:05}.csv": {n: 1, n + 1: 1} for n in range(5_000)}
    assert_matches_sequential_settlement(
        spark, orders, dict.fromkeys(range(len(orders) + 1), 1)
    )


def test_largest_generated_backlog_matches_sequential_settlement_without_single_partition(
    spark, plans_run
):
    exports = Exports(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    routed_df = route_orders(exports.read(ORDER_LINES), exports.read(CATEGORY_SITES))
    _, settlement = validate_and_settle(
        routed_df, exports.read(INVENTORY), exports.read(LEDGER)
    )
    orders, stock = {}, {}
    for line in settlement.lines.toArrow().to_pylist():
        product_key = line["site"], line["product_id"]
        orders.setdefault(line["file_name"], {})[product_key] = line["amount"]
        stock[product_key] = line["stock"]
    assert sorted(
        name for (name,) in settlement.refused.collect()
    ) == find_rejected_orders_sequentially(orders, stock)
    assert any("hashpartitioning(block" in plan for plan in plans_run)
    assert not any("SinglePartition" in plan for plan in plans_run)


def test_settles_empty_backlog(spark):
    assert_matches_sequential_settlement(spark, {}, {0: 1})
