"""Validate entire site tables against their declared constraints. Nulls do not count as violations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.text import isin_ignore_case
from rainledger.operators.audit import ACTIONS, RELATIONS
from rainledger.operators.frames import union_by_name
from rainledger.operators.orders import LEDGER_KEY, MAX_ID_LENGTH, PRODUCT_KEY
from rainledger.operators.skew import broadcast_if_small, skew_join, split_by_keys
from rainledger.scratch import materialize, run_concurrently
from rainledger.tables import INVENTORY, LEDGER, LOG, Table

# Maximum length of a log record, in characters.
MAX_RECORD_LENGTH = 2_500


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary key, check constraints and foreign key to the inventory."""

    table: Table
    primary_key: Sequence[str]
    checks: Mapping[str, Callable[[], Column]]
    foreign_key: Sequence[str] = ()


def _is_valid_id_length() -> Column:
    return F.length("transaction_id") <= MAX_ID_LENGTH


INVENTORY_CONSTRAINTS = TableConstraints(
    INVENTORY, PRODUCT_KEY, {"range": lambda: F.col("inventory") >= 0}
)
LEDGER_CONSTRAINTS = TableConstraints(
    LEDGER,
    LEDGER_KEY,
    {"range": lambda: F.col("amount") >= 1, "id_length": _is_valid_id_length},
    foreign_key=PRODUCT_KEY,
)
LOG_CONSTRAINTS = TableConstraints(
    LOG,
    ("site", "row_id"),
    {
        "id_length": _is_valid_id_length,
        "record_length": lambda: F.length("log_record") <= MAX_RECORD_LENGTH,
        "relation_value": lambda: isin_ignore_case("relation_name", *RELATIONS),
        "action_value": lambda: isin_ignore_case("log_action", *ACTIONS),
    },
    foreign_key=PRODUCT_KEY,
)
# The inventory comes first because the other two depend on it.
SITE_CONSTRAINTS = (INVENTORY_CONSTRAINTS, LEDGER_CONSTRAINTS, LOG_CONSTRAINTS)


def check_constraints(
    rows: DataFrame, rules: TableConstraints, inventory: DataFrame
) -> DataFrame:
    """Return each distinct row with its number of ``copies`` and an array of its ``broken_rules``.

    Here a ``primary_key`` violation means that a *different* row has the same key.
    """
    columns = rules.table.columns
    check_columns = {
        f"_{name}": condition() for name, condition in rules.checks.items()
    }
    checked = _deduplicate_rows(rows.select(*columns), rules.primary_key).withColumns(
        check_columns
    )
    rule_names = ["primary_key", *rules.checks]
    if rules.foreign_key:
        orphan_keys = _find_orphan_keys(rows, rules.foreign_key, inventory)
        candidates, remaining = split_by_keys(checked, orphan_keys, rules.foreign_key)
        orphan_flags = orphan_keys.withColumn("_foreign_key", F.lit(False))
        checked = union_by_name(
            [remaining, skew_join(candidates, orphan_flags, rules.foreign_key, "left")]
        )
        rule_names.append("foreign_key")
    violations_sql = ", ".join(
        f"IF(NOT _{name}, array('{name}'), array())" for name in rule_names
    )
    return checked.selectExpr(
        *columns, "copies", f"concat({violations_sql}) AS broken_rules"
    )


def constraint_violations(
    rows: DataFrame,
    rules: TableConstraints,
    inventory: DataFrame,
    shown: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per distinct input row and violated ``rule_name``.

    Exact duplicates also violate the primary key. The output includes only the keys and the ``shown``
    columns (all by default). The table is scanned once and projected to those columns, a row hash
    and the failed checks. For valid rows, only the primary key is shuffled.
    """
    selected = {*(shown or rules.table.columns), *rules.primary_key, *rules.foreign_key}
    columns = [column for column in rules.table.columns if column in selected]
    failed_checks = F.array_compact(
        F.array(*(F.when(~check(), name) for name, check in rules.checks.items()))
    )
    row_hash = _version(rules.table.columns).alias("_version")
    projected = materialize(
        rows.select(*columns, row_hash, failed_checks.alias("_failed"))
    )

    duplicate_keys = (
        projected.groupBy(*rules.primary_key).count().filter("count > 1").drop("count")
    )
    key_checks = {"primary_key": lambda: materialize(duplicate_keys)}
    if rules.foreign_key:
        key_checks["foreign_key"] = lambda: _find_orphan_keys(
            projected, rules.foreign_key, inventory
        )
    violations = [projected.withColumn("rule_name", F.explode("_failed"))]
    for name, keys in zip(
        key_checks, run_concurrently(rows.sparkSession, *key_checks.values())
    ):
        candidates, _ = split_by_keys(projected, keys, keys.columns)
        invalid_rows = skew_join(candidates, keys, keys.columns, "left_semi")
        violations.append(invalid_rows.withColumn("rule_name", F.lit(name)))
    violation_counts = (
        union_by_name(violations).groupBy("rule_name", *columns, "_version").count()
    )
    return violation_counts.selectExpr(
        f"'{rules.table.name}' AS table_name", "rule_name", *columns, "count AS copies"
    )


def _find_orphan_keys(
    rows: DataFrame, key: Sequence[str], inventory: DataFrame
) -> DataFrame:
    """Materialize and return the distinct foreign key values missing from the inventory."""
    # Catalyst would push an anti join below the aggregation, shuffling every row by the key.
    combined = union_by_name(
        [rows.select(*key).dropna(), inventory.selectExpr(*key, "true AS listed")]
    )
    match_counts = combined.groupBy(*key).agg(F.count("listed").alias("listed"))
    return materialize(match_counts.filter("listed = 0").select(*key))


def _version(columns: Sequence[str]) -> Column:
    return F.expr(f"xxhash64({', '.join(f'{c}, isnull({c})' for c in columns)})")


def _deduplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows and count ``copies``; ``_primary_key`` is false where different rows share a key.

    Conflicting keys are detected first using 64-bit row hashes. There are usually none, in which
    case full rows are shuffled only for deduplication.
    """
    row_hash = _version(rows.columns)
    key_flags = rows.groupBy(*key).agg(
        (F.min(row_hash) == F.max(row_hash)).alias("_primary_key")
    )
    deduplicated = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    return skew_join(
        deduplicated,
        broadcast_if_small(key_flags.filter("NOT _primary_key")),
        key,
        "left",
    )
