"""DuckDB SQL that reproduces the final results of :mod:`rainledger.plans.streams`."""

from rainledger.plans.feed_sql import DATED_OBSERVATIONS, PRECIP_CLEAN_READINGS
from rainledger.plans.orders_sql import SETTLED_FOLDER_CTES
from rainledger.plans.sites_sql import INVENTORY_LOG_DRIFT, PRODUCT_CASCADE_DELETE
from rainledger.plans.totals_sql import (
    build_rollup_union_sql,
    build_country_totals_sql,
    build_station_totals_sql,
)

_SUBSCRIBED_READINGS = (
    f"SELECT * FROM ({PRECIP_CLEAN_READINGS}) WHERE topic IN ('CA', 'TZ')"
)

INGESTED_TOTALS = build_rollup_union_sql(
    build_station_totals_sql(_SUBSCRIBED_READINGS),
    build_country_totals_sql(_SUBSCRIBED_READINGS),
)

LANDED_MESSAGES = """
SELECT topic, partition_id, msg_offset, received_at, msg_key, payload
FROM observation_messages
WHERE topic IN ('CA', 'TZ')
"""

DEDUPLICATED_TOTALS = build_country_totals_sql(f"""
    SELECT DISTINCT * EXCLUDE (topic, partition_id, msg_offset)
    FROM ({DATED_OBSERVATIONS})
    WHERE obs_variable = 'PRCP' AND q_flag IS NULL
    """)

STOCK_AFTER_ORDER_FILES = f"""
{SETTLED_FOLDER_CTES}
SELECT site, product_id, lines_taken AS orders_filled, units_taken, closing_stock FROM closing
"""

STOCK_AFTER_REQUESTS = """
SELECT site, product_id, coalesce(target_stock, inventory)::BIGINT AS closing_stock, request_id
FROM products_inventory
FULL JOIN (
    SELECT * FROM stock_requests
    WHERE site IS NOT NULL AND product_id IS NOT NULL
      AND (request_kind = 'delete' OR request_kind = 'restock' AND target_stock >= 0)
    QUALIFY row_number() OVER (PARTITION BY site, product_id ORDER BY request_id DESC) = 1
) USING (site, product_id)
WHERE request_kind IS DISTINCT FROM 'delete'
"""

TABLES_AFTER_REQUESTS = f"""
SELECT site, product_id, count(restocked) > 0 AS stocked, max(closing_stock) AS closing_stock,
       max(logged_stock) AS logged_stock,
       count(*) FILTER (table_name = 'products_ordered') AS ledger_rows,
       count(*) FILTER (table_name = 'site_log') AS old_log_rows,
       coalesce(bool_or(restocked), false) AS newly_logged
FROM (
    SELECT site, product_id, closing_stock, request_id IS NOT NULL AS restocked,
           CASE WHEN restocked THEN closing_stock ELSE logged_stock END AS logged_stock
    FROM ({STOCK_AFTER_REQUESTS}) LEFT JOIN ({INVENTORY_LOG_DRIFT}) USING (site, product_id)
    UNION ALL BY NAME
    SELECT site, product_id, table_name FROM ({PRODUCT_CASCADE_DELETE})
)
GROUP BY site, product_id
"""
