"""Reference SQL (DuckDB dialect) for the sale-detail jobs, used by the tests."""

from emporia.plans.orders_sql import IMAGES_CTE, _decimal, _field

ARRIVALS_CTE = f"""{IMAGES_CTE},
orders AS (
    SELECT id AS order_id, log_pos AS order_log_pos, row_index AS order_row_index, arrival_time AS order_arrival,
           order_status, create_time, user_id
    FROM raw_orders
),
lines AS (
    SELECT {_field('id')} AS line_id, {_field('order_id')} AS line_order_id, log_pos AS line_log_pos,
           row_index AS line_row_index, executed_at AS line_arrival, {_field('sku_id')} AS sku_id,
           {_field('sku_name')} AS sku_name, {_decimal(_field('order_price'))} AS sku_price,
           {_field('sku_num')} AS sku_num
    FROM (SELECT log_pos, row_index, executed_at, r.after AS a FROM flat WHERE table_name = 'order_detail')
),
pairs AS (
    SELECT * FROM orders JOIN lines ON lines.line_order_id = orders.order_id
     AND abs(epoch_us(line_arrival) - epoch_us(order_arrival)) <= 1800000000
)"""

SALES_CTE = f"""{ARRIVALS_CTE},
dated AS (
    SELECT *, CASE WHEN regexp_full_match(substr(create_time, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN TRY_CAST(substr(create_time, 1, 10) AS DATE) END AS dt
    FROM pairs
),
enriched AS (
    SELECT line_id AS order_detail_id, order_id, order_status, dated.create_time, user_id, sku_id, sku_name, sku_price,
           u.gender AS user_gender, CAST(floor(date_diff('day', u.birthday, dt) / 365) AS INTEGER) AS user_age,
           u.user_level, dt, sku_num,
           row_number() OVER (PARTITION BY line_id ORDER BY line_log_pos DESC, order_log_pos DESC,
                                                       line_row_index DESC, order_row_index DESC) AS rn
    FROM dated JOIN user_info u ON CAST(u.id AS VARCHAR) = dated.user_id
    WHERE dt IS NOT NULL
),
sales AS (SELECT * EXCLUDE (rn) FROM enriched WHERE rn = 1)"""

SALE_COLUMNS = ("order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_name, sku_price, "
                "user_gender, user_age, user_level, dt")

ORDER_DETAIL_PAIRS_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT order_id, order_log_pos, line_id, line_log_pos, order_arrival, line_arrival FROM pairs
"""

ORDER_DETAIL_FULL_JOIN_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT CASE WHEN order_log_pos IS NOT NULL THEN order_id ELSE line_order_id END AS order_id,
       order_log_pos, line_id, line_log_pos,
       CASE WHEN order_log_pos IS NOT NULL AND line_log_pos IS NOT NULL THEN 'matched'
            WHEN line_log_pos IS NULL THEN 'order_only' ELSE 'line_only' END AS status
FROM orders FULL OUTER JOIN lines ON lines.line_order_id = orders.order_id
"""

UNMATCHED_ORDER_LINES_SQL = f"""
WITH {ARRIVALS_CTE},
gaps AS (
    SELECT line_log_pos, line_row_index, line_id, line_order_id,
           min(abs(epoch_us(line_arrival) - epoch_us(order_arrival))) AS gap_us
    FROM lines LEFT JOIN orders ON orders.order_id = lines.line_order_id
    GROUP BY ALL
)
SELECT line_log_pos, line_id, line_order_id AS order_id, CAST(gap_us // 1000000 AS BIGINT) AS gap_seconds,
       CASE WHEN gap_us IS NULL THEN 'no_order' ELSE 'out_of_bound' END AS reason
FROM gaps WHERE gap_us IS NULL OR gap_us > 1800000000
"""

SALE_DETAIL_SQL = f"WITH {SALES_CTE} SELECT {SALE_COLUMNS} FROM sales"

DISTINCT_BUYERS_SQL = f"WITH {ARRIVALS_CTE} SELECT DISTINCT user_id FROM pairs WHERE user_id IS NOT NULL"

USER_DIMENSION_SQL = """
SELECT CAST(id AS VARCHAR) AS id, login_name, user_level, strftime(birthday, '%Y-%m-%d') AS birthday, gender
FROM user_info
"""

LOOKUP_USERS_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT CAST(id AS VARCHAR) AS id, login_name, user_level, strftime(birthday, '%Y-%m-%d') AS birthday, gender
FROM user_info WHERE CAST(id AS VARCHAR) IN (SELECT user_id FROM pairs WHERE user_id IS NOT NULL)
"""

USER_SKU_DAILY_SUMMARY_SQL = f"""
WITH {SALES_CTE},
q AS (SELECT *, CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN TRY_CAST(sku_num AS BIGINT) END AS qty
      FROM sales),
per AS (
    SELECT dt, user_id, sku_id, CAST(coalesce(sum(qty), 0) AS BIGINT) AS quantity,
           count(DISTINCT order_id) AS orders,
           CAST(coalesce(sum(sku_price * qty), 0) AS DECIMAL(20,2)) AS amount
    FROM q GROUP BY dt, user_id, sku_id
)
SELECT dt, user_id, sku_id, s.sku_name, s.tm_id, s.category3_id, quantity, orders, amount
FROM per LEFT JOIN sku_info s ON CAST(s.id AS VARCHAR) = per.sku_id
"""

# Exact distinct buyers per day; the approximate job must stay within its error bound of these.
APPROX_DAILY_BUYERS_EXACT_SQL = f"""
WITH {SALES_CTE}
SELECT dt, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_buyers FROM sales GROUP BY dt
"""
