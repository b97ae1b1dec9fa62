"""First-come, first-served allocation of stock to orders.

Orders are prioritised by file name. An order is accepted only if the stock left by earlier
*accepted* orders covers all its lines, and a rejected order consumes no stock. This rule is
sequential, but two bounds resolve most orders without knowing every earlier outcome:

* ``slack`` (lower bound) is the stock remaining after a line if every earlier order not yet rejected
  is accepted. An order with no negative slack is always accepted;
* ``room`` (upper bound) is the stock remaining if every earlier undecided order is rejected. An
  order with negative room is always rejected, and is flagged as ``doomed``.

Each iteration runs the same steps, regardless of input size:

1. Compute both bounds with distributed running totals. Undecided orders form the *queue*, which is
   pruned to the lines that have negative slack or precede such a line.
2. Group the orders linked by those lines into independent connected components.
3. Allocate all components in parallel, splitting large ones into blocks of consecutive orders. Each
   block tightens the bounds with its own decisions and defers orders that depend on an earlier block.

The first block of a component has no dependencies, so every iteration makes progress in every
component, and the result is identical to sequential allocation.
"""

from __future__ import annotations

import itertools
import logging
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.hashing import key_hash
from rainledger.operators.components import connected_components
from rainledger.operators.frames import union_by_name
from rainledger.operators.orders import PRODUCT_KEY
from rainledger.operators.skew import (
    SLICE_COLUMN,
    with_running_totals,
    skew_join,
    slice_by_range,
)
from rainledger.scratch import materialize, new_scratch_path, scratch_scope
from rainledger.session import ship_package

ORDER_KEY = "file_name"
BLOCK_LINES = 100_000

_LINE_COLUMNS = (ORDER_KEY, *PRODUCT_KEY, SLICE_COLUMN)
_QUEUE_COLUMNS = (*_LINE_COLUMNS, "claim", "slack", "room", "doomed")
_OUTPUT_ROWS = 10_000
_log = logging.getLogger(__name__)


def find_rejected_orders(
    lines: DataFrame, lines_per_block: int = BLOCK_LINES
) -> DataFrame:
    """Return the file names of orders rejected for insufficient stock, as a materialized DataFrame.

    ``lines`` must have an ``amount`` and the product's opening ``stock``, and be sliced by product
    and order key. ``lines_per_block`` limits per-task memory use and does not affect the result.
    """
    ship_package(lines.sparkSession)
    result_path = new_scratch_path(lines.sparkSession, "refused")
    with scratch_scope(lines.sparkSession):
        rejected_lines = union_by_name(
            _iter_allocation_queues(lines, lines_per_block)
        ).filter("doomed")
        return materialize(rejected_lines.select(ORDER_KEY).distinct(), result_path)


def allocate_blocks(contended_lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Allocate stock within each block and return the updated queue.

    Orders too large for a block pass through, to be resolved by the bounds alone.
    """
    # Reset ``doomed``: it is an order-level flag in the queue, but only line-level in this input.
    undecided = contended_lines.withColumn("doomed", F.lit(False))
    assigned = skew_join(
        undecided, _assign_blocks(contended_lines, lines_per_block), [ORDER_KEY]
    )
    fits_in_block = F.col("size") <= lines_per_block
    blocks = assigned.filter(fits_in_block).select("block", *_QUEUE_COLUMNS)
    queue = blocks.repartition("block").sortWithinPartitions("block", ORDER_KEY)
    queue = queue.mapInArrow(_allocate_partition, blocks.schema)
    return queue.select(*_QUEUE_COLUMNS).union(
        assigned.filter(~fits_in_block).select(*_QUEUE_COLUMNS)
    )


def _iter_allocation_queues(
    lines: DataFrame, lines_per_block: int
) -> Iterator[DataFrame]:
    """Yield the queue after each step. Every rejected order is flagged as ``doomed`` in one of them."""
    bounds = _compute_initial_bounds(lines)
    for iteration in itertools.count(1):
        _log.info("Settlement pass %d", iteration)
        yield (queue := _filter_at_risk_orders(materialize(bounds)))
        contended_lines = materialize(_tighten_bounds(queue))
        if contended_lines.isEmpty():
            return
        yield (queue := materialize(allocate_blocks(contended_lines, lines_per_block)))
        if queue.filter("NOT doomed").isEmpty():
            return
        bounds = _tighten_bounds(queue)


def _compute_initial_bounds(lines: DataFrame) -> DataFrame:
    """Compute bounds for lines of oversubscribed products; other lines cannot cause a rejection."""
    # A line that exceeds the opening stock is never filled, so it must not reduce other lines' slack.
    claims = lines.fillna({"stock": 0}).selectExpr(
        *_LINE_COLUMNS,
        "stock",
        "amount > stock AS doomed",
        "IF(amount > stock, 0, amount) AS claim",
    )
    return (
        with_running_totals(claims, PRODUCT_KEY, [ORDER_KEY], ["claim"])
        .filter("doomed OR claim_total > stock")
        .selectExpr(
            *_LINE_COLUMNS, "claim", "stock - claim_before - claim AS slack", "doomed"
        )
    )


def _tighten_bounds(queue: DataFrame) -> DataFrame:
    """Release rejected orders' claims to later lines and prune lines that no longer affect the result."""
    claims = queue.selectExpr(
        "*", "IF(doomed, claim, 0) AS returned", "IF(doomed, 0, claim) AS undecided"
    )
    totals = with_running_totals(
        claims.withColumn("short", F.expr("int(NOT doomed AND slack < 0)")),
        PRODUCT_KEY,
        [ORDER_KEY],
        ["returned", "undecided", "short"],
    )
    return (
        totals.filter("NOT doomed AND short_before < short_total")
        .withColumn("slack", F.expr("slack + returned_before"))
        .withColumn("room", F.expr("slack + undecided_before"))
        .withColumn("doomed", F.expr("room < 0"))
        .select(*_QUEUE_COLUMNS)
    )


def _filter_at_risk_orders(bounds: DataFrame) -> DataFrame:
    """Build the next queue from orders not guaranteed to succeed. Any ``doomed`` line rejects its order."""
    at_risk_orders = bounds.filter("doomed OR slack < 0").groupBy(ORDER_KEY)
    order_status = at_risk_orders.agg(F.bool_or("doomed").alias("doomed"))
    return materialize(skew_join(bounds.drop("doomed"), order_status, [ORDER_KEY]))


def _assign_blocks(contended_lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Return each order's ``size`` and ``block``, splitting components every ``lines_per_block`` lines.

    Products are identified by hash, which is safe because a collision only merges two components.
    """
    lines = contended_lines.select(ORDER_KEY, key_hash(PRODUCT_KEY).alias("product"))
    orders = lines.groupBy(ORDER_KEY).agg(
        F.min("product").alias("node"), F.count("*").alias("size")
    )
    roots = connected_components(
        skew_join(lines, orders, [ORDER_KEY]).select("node", "product")
    )
    grouped = skew_join(orders, roots, ["node"], "left").withColumn(
        "root", F.nvl("root", "node")
    )
    totals = with_running_totals(
        slice_by_range(grouped, "root", ORDER_KEY), ["root"], [ORDER_KEY], ["size"]
    )
    return totals.selectExpr(
        ORDER_KEY, "size", f"xxhash64(root, size_before DIV {lines_per_block}) AS block"
    )


def _allocate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    lines = (
        line
        for batch in itertools.chain([first_batch], batches)
        for line in batch.to_pylist()
    )
    blocks = itertools.groupby(lines, key=lambda line: line["block"])
    queue = (line for _, block in blocks for line in _allocate_block(block))
    while rows := list(itertools.islice(queue, _OUTPUT_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, first_batch.schema)


def _allocate_block(lines: Iterable[dict]) -> Iterator[dict]:
    """Allocate stock to orders sequentially and yield the lines of rejected or undecided orders."""
    allocated, released = Counter(), Counter()
    for _, order_lines in itertools.groupby(lines, key=lambda line: line[ORDER_KEY]):
        order = {(line["site"], line["product_id"]): line for line in order_lines}
        claims = {product: line["claim"] for product, line in order.items()}
        if any(line["room"] < allocated[product] for product, line in order.items()):
            released.update(claims)
            yield from ({**line, "doomed": True} for line in order.values())
        elif any(
            line["slack"] + released[product] < 0 for product, line in order.items()
        ):
            yield from order.values()
        else:
            allocated.update(claims)
