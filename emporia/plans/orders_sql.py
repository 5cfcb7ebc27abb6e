"""Reference SQL (DuckDB dialect) for the order jobs, used by the tests. The served day is 2024-06-07."""

from emporia.plans.activity_sql import DAU_CTE, HOURS_CTE
from emporia.plans.ingest_sql import KEPT_ROWS_CTE


def _field(name: str, image: str = "a") -> str:
    """The last value named ``name`` in a row image (a list of name/value structs)."""
    return f"list_filter({image}, lambda x: x.name = '{name}')[-1].value"


_PLAIN_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_PLAIN_NUMBER}') THEN TRY_CAST({expr} AS DECIMAL(18,2)) END"


ORDER_TEXT_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                     "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                     "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]

IMAGES_CTE = f"""{KEPT_ROWS_CTE},
images AS (
    SELECT log_pos, row_index, executed_at AS arrival_time, r.after AS a FROM flat WHERE table_name = 'order_info'
),
raw_orders AS (
    SELECT log_pos, row_index, arrival_time, {", ".join(f"{_field(n)} AS {n}" for n in ORDER_TEXT_FIELDS)}
    FROM images
)"""


def _typed_column(name: str) -> str:
    if name == "consignee":
        return "CASE WHEN consignee IS NOT NULL THEN substr(consignee, 1, 1) || '**' END AS consignee"
    if name == "consignee_tel":
        return r"regexp_replace(consignee_tel, '([0-9]{3})[0-9]{4}([0-9]{4})', '\1****\2', 'g') AS consignee_tel"
    if name == "total_amount":
        return f"{_decimal('total_amount')} AS total_amount"
    return name


FACTS_CTE = f"""{IMAGES_CTE},
typed AS (
    SELECT {", ".join(_typed_column(n) for n in ORDER_TEXT_FIELDS)},
           CASE WHEN regexp_full_match(substr(create_time, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(substr(create_time, 1, 10) AS DATE) END AS create_date,
           substr(create_time, 12, 2) AS create_hour, log_pos, row_index
    FROM raw_orders WHERE length(create_time) >= 13
),
facts AS (
    SELECT * EXCLUDE (rn, row_index) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_pos DESC, row_index DESC) AS rn FROM typed)
    WHERE rn = 1
)"""

ORDER_FACTS_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"

ORDER_REJECTS_SQL = f"""
WITH {IMAGES_CTE}
SELECT log_pos, CAST(row_index AS INTEGER) AS row_index, id, create_time, 'bad_create_time' AS reason
FROM raw_orders WHERE create_time IS NULL OR length(create_time) < 13
"""

ORDER_LINES_SQL = f"""
WITH {KEPT_ROWS_CTE},
lines AS (SELECT log_pos, executed_at, r.after AS a FROM flat WHERE table_name = 'order_detail')
SELECT log_pos, {_field('id')} AS id, {_field('order_id')} AS order_id, {_field('sku_id')} AS sku_id,
       {_field('sku_name')} AS sku_name, {_field('img_url')} AS img_url,
       {_decimal(_field('order_price'))} AS order_price, {_field('sku_num')} AS sku_num,
       executed_at AS arrival_time
FROM lines
"""

ORDER_CURRENT_STATE_SQL = f"""
WITH entries AS (SELECT DISTINCT ON (log_pos) * FROM binlog_entries),
kept AS (
    SELECT * FROM entries WHERE database = 'shop_db' AND entry_type = 'ROWDATA' AND table_name = 'order_info'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
flat AS (
    SELECT log_pos, event_type, unnest(generate_series(0, len(rows) - 1)) AS row_index, unnest(rows) AS r
    FROM kept WHERE len(rows) > 0
),
events AS (
    SELECT log_pos, row_index, event_type,
           CASE WHEN event_type = 'DELETE' THEN r.before ELSE r.after END AS a FROM flat
),
last AS (
    SELECT * FROM (
        SELECT {_field('id')} AS id, event_type, log_pos, {_field('order_status')} AS order_status,
               {_field('operate_time')} AS operate_time, {_field('user_id')} AS user_id,
               {_decimal(_field('total_amount'))} AS total_amount,
               row_number() OVER (PARTITION BY {_field('id')} ORDER BY log_pos DESC, row_index DESC) AS rn
        FROM events)
    WHERE rn = 1
)
SELECT id, order_status, operate_time, user_id, total_amount, log_pos AS last_log_pos
FROM last WHERE event_type <> 'DELETE'
"""

ORDER_AMOUNT_TOTAL_SQL = f"""
WITH {FACTS_CTE}
SELECT DATE '2024-06-07' AS create_date,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS order_amount
FROM facts WHERE create_date = DATE '2024-06-07'
"""

ORDER_AMOUNT_HOURLY_SQL = f"""
WITH {FACTS_CTE}
SELECT create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS amount
FROM facts WHERE create_date = DATE '2024-06-07' GROUP BY create_hour
"""

AMOUNT_TODAY_VS_YESTERDAY_SQL = f"""
WITH {FACTS_CTE}, {HOURS_CTE},
per AS (
    SELECT create_hour,
           sum(total_amount) FILTER (WHERE create_date = DATE '2024-06-07') AS today,
           sum(total_amount) FILTER (WHERE create_date = DATE '2024-06-06') AS yesterday
    FROM facts GROUP BY create_hour
)
SELECT hour, CAST(coalesce(today, 0) AS DECIMAL(20,2)) AS today, CAST(coalesce(yesterday, 0) AS DECIMAL(20,2)) AS yesterday
FROM hours LEFT JOIN per ON per.create_hour = hours.hour
"""

SALES_BY_PROVINCE_SQL = f"""
WITH {FACTS_CTE},
per AS (
    SELECT province_id, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS amount
    FROM facts WHERE create_date = DATE '2024-06-07' GROUP BY province_id
)
SELECT province_id, p.name AS province_name, orders, amount
FROM per LEFT JOIN base_province p ON CAST(p.id AS VARCHAR) = per.province_id
"""

REALTIME_TOTALS_SQL = f"""
WITH {FACTS_CTE}, {DAU_CTE},
firsts AS (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(*) FROM dau WHERE log_date = DATE '2024-06-07') AS DECIMAL(20,2)) AS value
UNION ALL
SELECT 'new_mid', '新增设备',
       CAST((SELECT count(*) FROM firsts WHERE first_day = DATE '2024-06-07') AS DECIMAL(20,2))
UNION ALL
SELECT 'order_amount', '新增交易额',
       CAST((SELECT coalesce(sum(total_amount), 0) FROM facts WHERE create_date = DATE '2024-06-07') AS DECIMAL(20,2))
"""

DASHBOARD_REFRESH_SQL = f"""
WITH {FACTS_CTE}, {DAU_CTE}, {HOURS_CTE},
d AS (
    SELECT log_hour, count(*) FILTER (WHERE log_date = DATE '2024-06-07') AS today,
           count(*) FILTER (WHERE log_date = DATE '2024-06-06') AS yesterday
    FROM dau GROUP BY log_hour
),
o AS (
    SELECT create_hour, sum(total_amount) FILTER (WHERE create_date = DATE '2024-06-07') AS today,
           sum(total_amount) FILTER (WHERE create_date = DATE '2024-06-06') AS yesterday
    FROM facts GROUP BY create_hour
)
SELECT 'dau' AS metric, hour, CAST(coalesce(today, 0) AS DECIMAL(20,2)) AS today,
       CAST(coalesce(yesterday, 0) AS DECIMAL(20,2)) AS yesterday
FROM hours LEFT JOIN d ON d.log_hour = hours.hour
UNION ALL
SELECT 'order_amount', hour, CAST(coalesce(today, 0) AS DECIMAL(20,2)), CAST(coalesce(yesterday, 0) AS DECIMAL(20,2))
FROM hours LEFT JOIN o ON o.create_hour = hours.hour
"""
