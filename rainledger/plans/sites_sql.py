"""DuckDB SQL equivalents of :mod:`rainledger.plans.sites`."""

from string import ascii_lowercase, ascii_uppercase

from rainledger.plans.orders_sql import (
    ORDER_FOLDER_CTES,
    LATEST_RESTOCKS_CTE,
    build_settlement_ctes,
)

_RELATION = f"translate(relation_name, '{ascii_uppercase}', '{ascii_lowercase}')"
_ACTION = f"translate(log_action, '{ascii_uppercase}', '{ascii_lowercase}')"
_IS_LEDGER_INSERT = f"{_RELATION} = 'productsordered' AND {_ACTION} = 'insert'"

_VALIDATED_ROWS_CTES = f"""
site_rows AS (
    SELECT 'products_inventory' AS table_name, * FROM products_inventory
    UNION ALL BY NAME SELECT 'products_ordered' AS table_name, * FROM products_ordered
    UNION ALL BY NAME SELECT 'site_log' AS table_name, * FROM site_log
),
checked AS (
    SELECT r.*, p.inventory < 0 AS product_refused, list_filter([
        CASE WHEN r.product_id IS NOT NULL AND p.site IS NULL THEN 'foreign_key' END,
        CASE WHEN r.inventory < 0 OR amount < 1 THEN 'range' END,
        CASE WHEN length(transaction_id) > 30 THEN 'id_length' END,
        CASE WHEN length(log_record) > 2500 THEN 'record_length' END,
        CASE WHEN {_RELATION} NOT IN ('productsinventory', 'productsordered', 'locks')
             THEN 'relation_value' END,
        CASE WHEN {_ACTION} NOT IN ('read', 'insert', 'update', 'delete') THEN 'action_value' END
    ], lambda name: name IS NOT NULL) AS broken
    FROM (SELECT *, count(*) AS copies FROM site_rows GROUP BY ALL) r
    LEFT JOIN products_inventory p ON p.site = r.site AND p.product_id = r.product_id
)
"""

_RECOVERY_CTES = """
traced AS (
    SELECT *, NOT EXISTS (
        FROM products_ordered o
        WHERE o.transaction_id = l.transaction_id
          AND o.site = s.site AND o.product_id = l.product_id
    ) AS pending
    FROM (SELECT DISTINCT * FROM interrupted_orders) l
    LEFT JOIN category_sites s USING (category_id)
),
replayed AS (
    SELECT transaction_id, site, product_id, sum(amount)::BIGINT AS amount
    FROM traced SEMI JOIN products_inventory USING (site, product_id)
    WHERE pending
    GROUP BY ALL
),
recovered AS (
    SELECT site, product_id, inventory::BIGINT AS opening_stock, count(amount) AS lines_applied,
           coalesce(sum(amount), 0)::BIGINT AS units_applied,
           opening_stock - units_applied AS closing_stock
    FROM products_inventory LEFT JOIN replayed USING (site, product_id)
    GROUP BY site, product_id, inventory
)
"""

_DELETED_PRODUCTS_CTE = """
retired AS (
    SELECT site, product_id
    FROM products_inventory
    SEMI JOIN (FROM stock_requests WHERE request_kind = 'delete') USING (site, product_id)
)
"""


def _build_restock_sql(targets_table: str) -> str:
    return f"""
    SELECT site, product_id,
           CASE WHEN t.site IS NULL THEN 'none' WHEN i.site IS NULL THEN 'insert' ELSE 'update' END
               AS change_kind,
           inventory::BIGINT AS opening_stock,
           coalesce(target_stock, inventory)::BIGINT AS closing_stock,
           t.* EXCLUDE (site, product_id)
    FROM products_inventory i FULL JOIN {targets_table} t USING (site, product_id)
    """


SITE_CONSTRAINT_VIOLATIONS = f"""
WITH {_VALIDATED_ROWS_CTES}
SELECT table_name, unnest(broken || CASE WHEN copies > 1 THEN ['primary_key'] ELSE [] END)
           AS rule_name,
       site, product_id, transaction_id, row_id, copies
FROM checked
"""

SITE_TABLES_LOAD = f"""
WITH {_VALIDATED_ROWS_CTES}
SELECT table_name, site, sum(copies)::BIGINT AS rows_read, rows_read - count(*) AS copies_dropped,
       count(*) FILTER (len(broken) > 0 OR product_refused) AS rows_refused,
       count(*) - rows_refused AS rows_loaded
FROM checked
GROUP BY table_name, site
"""

INVENTORY_RESTOCK = f"""
WITH {LATEST_RESTOCKS_CTE}
SELECT site, product_id, change_kind, opening_stock, closing_stock, request_id
FROM ({_build_restock_sql("winners")})
"""

INVENTORY_DEFAULT_RESTOCK = f"""
WITH assortment AS (
    SELECT *, CASE WHEN product_id = 1 THEN 48 ELSE 41 END AS target_stock
    FROM (SELECT DISTINCT site, unnest(range(1, 14)) AS product_id FROM category_sites)
)
SELECT * EXCLUDE (target_stock) FROM ({_build_restock_sql("assortment")})
"""

REFUSED_STOCK_REQUESTS = """
SELECT DISTINCT request_id, transaction_id, site, product_id, request_kind, target_stock, CASE
    WHEN (request_kind IN ('restock', 'delete')) IS NOT TRUE THEN 'unknown_kind'
    WHEN site IS NULL OR product_id IS NULL THEN 'no_product'
    WHEN request_kind = 'delete' THEN NULL
    WHEN target_stock IS NULL THEN 'no_target'
    WHEN target_stock < 0 THEN 'negative_target'
END AS reason
FROM stock_requests
WHERE reason IS NOT NULL
"""

# Audit log entries, excluding the timestamp and message text.
RESTOCK_AUDIT_STEPS = f"""
WITH {LATEST_RESTOCKS_CTE}
SELECT site, product_id, unnest([1, 2]) AS step_no, transaction_id,
       'ProductsInventory' AS relation_name, unnest(['read', change_kind]) AS log_action,
       opening_stock AS stock_before, closing_stock AS stock_after
FROM ({_build_restock_sql("winners")})
WHERE change_kind <> 'none'
"""

PRODUCT_CASCADE_DELETE = f"""
WITH {_VALIDATED_ROWS_CTES}, {_DELETED_PRODUCTS_CTE}
SELECT table_name, site, product_id, transaction_id, row_id, coalesce(inventory, amount) AS quantity
FROM site_rows ANTI JOIN retired USING (site, product_id)
"""

PARTLY_APPLIED_ORDERS = f"""
WITH {_RECOVERY_CTES}
SELECT transaction_id, count(*) AS line_count, count(DISTINCT site) AS site_count,
       count(*) FILTER (pending) AS lines_pending,
       coalesce(sum(amount) FILTER (pending), 0)::BIGINT AS units_pending,
       count(DISTINCT site) FILTER (pending) AS sites_pending,
       CASE WHEN NOT bool_or(pending) THEN 'complete'
            WHEN bool_and(pending) THEN 'untouched'
            ELSE 'partial'
       END AS progress
FROM traced
GROUP BY transaction_id
"""

UNRECOVERABLE_ORDER_LINES = f"""
WITH {_RECOVERY_CTES}
SELECT transaction_id, category_id, product_id, amount, site,
       CASE WHEN site IS NULL THEN 'unknown_category' ELSE 'unknown_product' END AS reason
FROM traced ANTI JOIN products_inventory USING (site, product_id)
WHERE pending
"""

INTERRUPTED_ORDER_RECOVERY = f"WITH {_RECOVERY_CTES} SELECT * FROM recovered"

SITE_FULL_CYCLE = f"""
WITH RECURSIVE {_RECOVERY_CTES}, {_DELETED_PRODUCTS_CTE}, {LATEST_RESTOCKS_CTE},
shelves AS MATERIALIZED (
    SELECT site, product_id, coalesce(target_stock, closing_stock) AS inventory
    FROM (FROM recovered ANTI JOIN retired USING (site, product_id))
    FULL JOIN winners USING (site, product_id)
),
booked AS MATERIALIZED (
    FROM (FROM replayed UNION BY NAME FROM products_ordered)
    ANTI JOIN retired USING (site, product_id)
),
{ORDER_FOLDER_CTES}, {build_settlement_ctes("shelves", "booked")}
SELECT site, product_id, closing_stock, count(transaction_id) AS ledger_rows,
       coalesce(sum(amount), 0)::BIGINT AS ledger_units
FROM closing
LEFT JOIN (FROM booked UNION ALL BY NAME FROM turns WHERE accepted) USING (site, product_id)
GROUP BY site, product_id, closing_stock
"""

LEDGER_LOG_RECONCILIATION = f"""
SELECT transaction_id, site, product_id,
       CASE WHEN o.site IS NULL THEN 'not_in_ledger'
            WHEN entries IS NULL THEN 'not_logged'
            ELSE 'logged_again'
       END AS problem,
       coalesce(entries, 0) AS log_entries, amount
FROM (SELECT DISTINCT * FROM products_ordered) o
FULL JOIN (
    SELECT transaction_id, site, product_id, count(*) AS entries
    FROM (SELECT DISTINCT * FROM site_log)
    WHERE {_IS_LEDGER_INSERT} AND transaction_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
) USING (transaction_id, site, product_id)
WHERE o.site IS NULL OR entries IS DISTINCT FROM 1
"""

INVENTORY_LOG_DRIFT = f"""
WITH latest AS (
    SELECT site, product_id, row_id, TRY_CAST(
        regexp_extract(log_record, 'inventory=(-?[0-9]{{1,18}})([^0-9]|$)', 1) AS BIGINT
    ) AS logged_stock
    FROM site_log
    WHERE {_RELATION} = 'productsinventory' AND {_ACTION} IN ('insert', 'update')
      AND logged_stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, product_id ORDER BY row_id DESC) = 1
)
SELECT site, product_id, inventory, row_id, logged_stock,
       CASE WHEN row_id IS NULL THEN 'unlogged'
            WHEN logged_stock = inventory THEN 'match'
            ELSE 'drift'
       END AS verdict
FROM products_inventory LEFT JOIN latest USING (site, product_id)
"""

TRANSACTION_LOG_SUMMARY = f"""
SELECT transaction_id, count(*) AS entries, count(DISTINCT site) AS site_count,
       count(*) FILTER ({_IS_LEDGER_INSERT}) AS ledger_inserts,
       min(logged_at) AS started_at, max(logged_at) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS duration_ms,
       duration_ms > 18666 AS over_limit
FROM (SELECT DISTINCT * FROM site_log)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
"""

UNRELEASED_LOCKS = f"""
SELECT transaction_id, site, product_id, taken AS row_id,
       taken < max(taken) OVER (PARTITION BY site, product_id) AS superseded
FROM (
    SELECT transaction_id, site, product_id, max(row_id) AS last_entry,
           max(row_id) FILTER ({_ACTION} = 'insert') AS taken
    FROM site_log
    WHERE {_RELATION} = 'locks' AND {_ACTION} IN ('insert', 'delete')
      AND transaction_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY transaction_id, site, product_id
)
QUALIFY taken = last_entry
"""

STOCK_MOVEMENT_HISTORY = f"""
WITH entries AS (
    SELECT DISTINCT site, row_id, product_id, transaction_id, TRY_CAST(
        regexp_extract(log_record, 'inventory=(-?[0-9]{{1,18}})([^0-9]|$)', 1) AS BIGINT
    ) AS stock_after
    FROM site_log
    WHERE {_RELATION} = 'productsinventory' AND {_ACTION} IN ('insert', 'update')
      AND product_id IS NOT NULL AND stock_after IS NOT NULL
)
SELECT site, row_id, product_id, transaction_id,
       lag(stock_after) OVER (PARTITION BY site, product_id ORDER BY row_id) AS stock_before,
       stock_after, amount AS ledger_amount,
       CASE WHEN stock_before IS NULL THEN 'first'
            WHEN amount IS NULL THEN 'no_amount'
            WHEN stock_after = stock_before - amount THEN 'match'
            ELSE 'mismatch'
       END AS verdict
FROM entries
LEFT JOIN (SELECT DISTINCT * FROM products_ordered) USING (transaction_id, site, product_id)
"""

INTERRUPTED_ORDER_ROLLBACK = f"""
SELECT site, product_id, inventory::BIGINT AS opening_stock,
       count(*) FILTER (undone) AS lines_undone,
       coalesce(sum(amount) FILTER (undone), 0)::BIGINT AS units_returned,
       inventory + units_returned AS closing_stock, count(*) FILTER (NOT undone) AS ledger_rows
FROM products_inventory
LEFT JOIN (
    SELECT DISTINCT *,
           transaction_id IN (SELECT transaction_id FROM ({UNRECOVERABLE_ORDER_LINES})) AS undone
    FROM products_ordered
) USING (site, product_id)
GROUP BY site, product_id, inventory
"""
