"""DuckDB SQL that states the result of the daily load: an independent check used by tests."""

from emporia.plans.activity_sql import DAILY_ACTIVE_DEVICES_SQL
from emporia.plans.orders_sql import ORDER_FACTS_SQL
from emporia.plans.sales_sql import SALE_DETAIL_SQL

# One build over the whole input, counted by day up to the last loaded one.
DAILY_TABLE_LOAD_SQL = f"""
WITH devices AS ({DAILY_ACTIVE_DEVICES_SQL}), facts AS ({ORDER_FACTS_SQL}), sales AS ({SALE_DETAIL_SQL})
SELECT 'daily_active_devices' AS table_name, log_date AS day, count(*) AS row_count, NULL::DECIMAL(20,2) AS amount
FROM devices WHERE log_date <= DATE '2024-06-07' GROUP BY log_date
UNION ALL
SELECT 'order_facts', create_date, count(*), coalesce(sum(total_amount), 0)::DECIMAL(20,2)
FROM facts WHERE create_date <= DATE '2024-06-07' GROUP BY create_date
UNION ALL
SELECT 'sale_detail', dt, count(*), coalesce(sum(sku_price), 0)::DECIMAL(20,2)
FROM sales WHERE dt <= DATE '2024-06-07' GROUP BY dt
"""
