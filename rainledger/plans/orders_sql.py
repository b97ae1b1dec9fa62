"""DuckDB SQL equivalents of :mod:`rainledger.plans.orders`.

The helpers return common table expressions (CTEs) for use in a ``WITH RECURSIVE`` clause.
"""

_TRANSACTION_ID = "left(file_name, -4) AS transaction_id"


def _parse_integer_field(name: str, sql_type: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    return f"TRY_CAST(regexp_extract({field_expr}, '^ *([+-]?[0-9]+) *$', 1) AS {sql_type})"


BACKLOG_CTES = """
lines AS (SELECT * FROM order_lines),
files AS (SELECT DISTINCT file_name, true AS readable FROM order_lines)
"""

ORDER_FOLDER_CTES = rf"""
file_rows AS (
    SELECT file_name, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n'),
        lambda line: replace(line, ' ', '') <> ''
    ) AS texts
    FROM order_files
),
file_fields AS (
    SELECT file_name, texts[1] AS header, list_transform(texts, lambda line: list_transform(
        regexp_extract_all(',' || line, ',(("[^"]*")*[^,]*)', 1),
        lambda field: regexp_replace(field, '^"([^"]*)"', '\1')
    )) AS records
    FROM file_rows
),
files AS (
    SELECT *, coalesce(records[1], []) AS names,
           list_has_all(names, ['categoryID', 'productID', 'amount']) AS readable
    FROM file_fields
),
lines AS (
    SELECT file_name, line_no, {_parse_integer_field("categoryID", "BIGINT")} AS category_id,
           {_parse_integer_field("productID", "BIGINT")} AS product_id, {_parse_integer_field("amount", "INTEGER")} AS amount
    FROM (
        SELECT file_name, names, unnest(records) AS fields, unnest(range(len(records))) AS line_no
        FROM files
        WHERE readable
    )
    WHERE line_no > 0
)
"""

LATEST_RESTOCKS_CTE = """
winners AS (
    SELECT * FROM stock_requests
    WHERE request_kind = 'restock' AND target_stock >= 0
      AND site IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, product_id ORDER BY request_id DESC) = 1
)
"""


def build_validation_ctes(
    inventory_table: str = "products_inventory", ledger_table: str = "products_ordered"
) -> str:
    """Build the ``routed`` line and ``checked`` order CTEs from ``lines`` and ``files``."""
    return f"""
    routed AS MATERIALIZED (
        SELECT l.*, i.inventory::BIGINT AS stock, i.site IS NOT NULL AS product_known, EXISTS (
            FROM {ledger_table} o
            WHERE o.transaction_id = l.transaction_id
              AND o.site = l.site AND o.product_id = l.product_id
        ) AS in_ledger
        FROM (SELECT *, {_TRANSACTION_ID} FROM lines LEFT JOIN category_sites USING (category_id)) l
        LEFT JOIN {inventory_table} i ON i.site = l.site AND i.product_id = l.product_id
    ),
    line_faults AS (
        SELECT file_name, count(*) AS line_count, count(DISTINCT category_id) AS category_count,
               sum(amount)::BIGINT AS units, CASE
                   WHEN bool_or(site IS NULL) THEN 'unknown_category'
                   WHEN bool_or(NOT product_known) THEN 'unknown_product'
                   WHEN bool_or(amount IS NULL OR amount < 1) THEN 'bad_amount'
                   WHEN count(DISTINCT (site, product_id)) < count(*) THEN 'repeated_product'
                   WHEN bool_or(in_ledger) THEN 'already_ordered'
               END AS fault
        FROM routed
        GROUP BY file_name
    ),
    checked AS MATERIALIZED (
        SELECT file_name, transaction_id, line_count, category_count, units, CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN length(transaction_id) > 30
              OR file_name > min(file_name) OVER (PARTITION BY transaction_id) THEN 'bad_id'
            ELSE fault
        END AS reason
        FROM (SELECT *, {_TRANSACTION_ID} FROM files) LEFT JOIN line_faults USING (file_name)
    ),
    demand AS MATERIALIZED (
        SELECT * FROM routed
        WHERE file_name IN (SELECT file_name FROM checked WHERE reason IS NULL)
    )
    """


def refusals(cte_name: str, demand_table: str) -> str:
    """Build CTEs that select the orders in ``demand_table`` rejected for insufficient stock.

    Uses fixed-point iteration: start with no rejections, then re-evaluate each order against the
    last result for earlier orders until convergence. The sequential outcome is the only fixed point.
    """
    return f"""
    {cte_name}_guesses(attempt, file_name, refused, changed) AS (
        SELECT DISTINCT 0, file_name, false, true FROM {demand_table}
        UNION ALL
        SELECT attempt + 1, file_name, bool_or(short), bool_or(short) <> refused
        FROM (
            SELECT *, bool_or(changed) OVER () AS go_on, amount > coalesce(stock, 0) - coalesce(
                sum(amount) FILTER (NOT refused) OVER (
                    PARTITION BY site, product_id ORDER BY file_name
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ), 0) AS short
            FROM {demand_table} JOIN {cte_name}_guesses USING (file_name)
        )
        WHERE go_on
        GROUP BY attempt, file_name, refused
    ),
    {cte_name} AS MATERIALIZED (
        SELECT file_name FROM {cte_name}_guesses QUALIFY refused AND attempt = max(attempt) OVER ()
    )
    """


def build_settlement_ctes(
    inventory_table: str = "products_inventory", ledger_table: str = "products_ordered"
) -> str:
    """Build the settlement CTEs, including ``turns`` (per valid line) and ``outcomes`` (per order)."""
    return f"""
    {build_validation_ctes(inventory_table, ledger_table)},
    {refusals("refusals", "demand")},
    turns AS MATERIALIZED (
        SELECT *, stock - coalesce(sum(amount) FILTER (accepted) OVER (
            PARTITION BY site, product_id ORDER BY file_name
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS stock_left
        FROM (SELECT *, file_name NOT IN (FROM refusals) AS accepted FROM demand)
    ),
    outcomes AS (
        SELECT file_name, transaction_id,
               CASE WHEN why IS NULL THEN 'succeeded' ELSE 'failed' END AS outcome, why AS reason,
               CASE WHEN why IS NULL THEN coalesce(units, 0) ELSE 0 END AS units
        FROM (
            SELECT *, CASE WHEN file_name IN (FROM refusals) THEN 'stock' ELSE reason END AS why
            FROM checked
        )
    ),
    closing AS (
        SELECT site, product_id, inventory::BIGINT AS opening_stock, count(amount) AS lines_taken,
               coalesce(sum(amount), 0)::BIGINT AS units_taken,
               opening_stock - units_taken AS closing_stock, max(file_name) AS last_order
        FROM {inventory_table} LEFT JOIN (FROM turns WHERE accepted) USING (site, product_id)
        GROUP BY site, product_id, inventory
    )
    """


_SETTLED_BACKLOG_CTES = f"WITH RECURSIVE {BACKLOG_CTES}, {build_settlement_ctes()}"
SETTLED_FOLDER_CTES = f"WITH RECURSIVE {ORDER_FOLDER_CTES}, {build_settlement_ctes()}"

ORDER_FILES_PARSE = f"""
WITH {ORDER_FOLDER_CTES}
SELECT file_name, line_no, {_TRANSACTION_ID}, category_id, product_id, amount FROM lines
"""

UNREADABLE_ORDER_FILES = f"""
WITH {ORDER_FOLDER_CTES}
SELECT file_name, coalesce(header, '') AS header, array_to_string(list_filter(
    ['categoryID', 'productID', 'amount'], lambda name: NOT list_contains(names, name)
), ',') AS missing_columns
FROM files
WHERE NOT readable
"""

ORDER_SITE_ROUTING = f"""
SELECT file_name, line_no, {_TRANSACTION_ID}, category_id, product_id, amount, site
FROM order_lines LEFT JOIN category_sites USING (category_id)
"""

ORDER_STOCK_CHECK = f"""
SELECT d.*, i.site IS NOT NULL AS product_known, inventory::BIGINT AS stock,
       coalesce(inventory >= amount, false) AS fits
FROM (
    SELECT file_name, site, product_id, count(*) AS line_count, sum(amount)::BIGINT AS amount
    FROM ({ORDER_SITE_ROUTING})
    GROUP BY ALL
) d
LEFT JOIN products_inventory i ON i.site = d.site AND i.product_id = d.product_id
"""

MOST_ORDERED_PRODUCTS = """
SELECT site, product_id, count(*) AS line_count,
       (sum(count(*)) OVER (PARTITION BY site))::BIGINT AS site_lines
FROM order_lines JOIN category_sites USING (category_id)
WHERE product_id IS NOT NULL
GROUP BY site, product_id
QUALIFY row_number() OVER (PARTITION BY site ORDER BY line_count DESC, product_id) <= 10
"""

ORDER_VALIDATION = f"WITH {BACKLOG_CTES}, {build_validation_ctes()} SELECT * EXCLUDE (units) FROM checked"
ORDER_SETTLEMENT = f"{_SETTLED_BACKLOG_CTES} SELECT * EXCLUDE (units) FROM outcomes"
ORDER_FOLDER_SETTLEMENT = f"{SETTLED_FOLDER_CTES} SELECT * FROM outcomes"
CLOSING_INVENTORY = (
    f"{_SETTLED_BACKLOG_CTES} SELECT * EXCLUDE (lines_taken) FROM closing"
)

ORDER_SETTLEMENT_RESTART = f"""
{_SETTLED_BACKLOG_CTES}
SELECT site, product_id, closing_stock, lines_taken AS ledger_rows_added,
       3 * lines_taken AS log_rows_added
FROM closing
"""

ORDER_LEDGER_APPEND = f"""
{_SETTLED_BACKLOG_CTES}
SELECT DISTINCT transaction_id, site, product_id, amount, false AS is_new FROM products_ordered
UNION ALL
SELECT transaction_id, site, product_id, amount, true FROM turns WHERE accepted
"""

# Audit log entries, excluding the timestamp and message text.
SETTLEMENT_AUDIT_STEPS = f"""
{_SETTLED_BACKLOG_CTES}
SELECT transaction_id, site, product_id, unnest([1, 2, 3]) AS step_no,
       unnest(['ProductsInventory', 'ProductsInventory', 'ProductsOrdered']) AS relation_name,
       unnest(['read', 'update', 'insert']) AS log_action,
       amount, stock_left AS stock_before, stock_left - amount AS stock_after
FROM turns
WHERE accepted
"""

ORDER_SHORTFALLS = f"""
{_SETTLED_BACKLOG_CTES}
SELECT file_name, line_no, site, product_id, amount, stock_left,
       amount - coalesce(stock_left, 0) AS shortfall
FROM turns
WHERE NOT accepted AND (stock_left IS NULL OR stock_left < amount)
"""

SITE_FILL_RATES = f"""
{_SETTLED_BACKLOG_CTES}
SELECT site, count(DISTINCT file_name) AS order_count,
       count(DISTINCT file_name) FILTER (accepted) AS succeeded,
       count(DISTINCT file_name) FILTER (coalesce(stock_left, 0) < amount) AS short_here,
       order_count - succeeded - short_here AS short_elsewhere,
       coalesce(sum(amount), 0)::BIGINT AS units_wanted,
       coalesce(sum(amount) FILTER (accepted), 0)::BIGINT AS units_filled,
       units_filled / nullif(units_wanted, 0) AS fill_rate
FROM (SELECT DISTINCT site FROM category_sites) LEFT JOIN turns USING (site)
GROUP BY site
"""

BACKLOG_RESTOCK_NEEDS = f"""
{_SETTLED_BACKLOG_CTES}
SELECT site, product_id, count(*) AS orders_waiting, closing_stock AS stock_left,
       sum(amount)::BIGINT AS target_stock
FROM turns JOIN closing USING (site, product_id)
WHERE NOT accepted
GROUP BY site, product_id, closing_stock
HAVING target_stock > coalesce(closing_stock, 0)
"""

RESTOCK_AND_RETRY_ORDERS = f"""
{_SETTLED_BACKLOG_CTES},
{LATEST_RESTOCKS_CTE},
waiting AS MATERIALIZED (
    SELECT file_name, t.transaction_id, site, product_id, amount,
           coalesce(target_stock, closing_stock) AS stock
    FROM turns t JOIN closing USING (site, product_id) LEFT JOIN winners USING (site, product_id)
    WHERE NOT accepted
),
{refusals("refused_again", "waiting")}
SELECT file_name, transaction_id, CASE WHEN failed THEN 'failed' ELSE 'succeeded' END AS outcome,
       CASE WHEN failed THEN 0 ELSE sum(amount)::BIGINT END AS units
FROM (SELECT *, file_name IN (FROM refused_again) AS failed FROM waiting)
GROUP BY file_name, transaction_id, failed
"""
