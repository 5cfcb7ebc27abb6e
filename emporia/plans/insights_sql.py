"""Reference SQL (DuckDB dialect) for the jobs across logs and orders, used by the tests."""

from emporia.plans.activity_sql import DAU_CTE, LAUNCHES_CTE
from emporia.plans.ingest_sql import EVENT_LOGS_SQL
from emporia.plans.orders_sql import FACTS_CTE, IMAGES_CTE, ORDER_LINES_SQL
from emporia.plans.sales_sql import SALES_CTE

DEVICE_RETENTION_SQL = f"""
WITH {DAU_CTE},
firsts AS (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid),
grid AS (
    SELECT first_day, count(*) AS cohort_size,
           unnest(range(0, date_diff('day', first_day, (SELECT max(log_date) FROM dau)) + 1)) AS day_no
    FROM firsts GROUP BY first_day
),
cells AS (SELECT first_day, date_diff('day', first_day, log_date) AS day_no, count(*) AS n
          FROM dau JOIN firsts USING (mid) GROUP BY ALL)
SELECT first_day, CAST(day_no AS INTEGER), cohort_size, coalesce(n, 0), coalesce(n, 0) / cohort_size
FROM grid LEFT JOIN cells USING (first_day, day_no)
"""

PURCHASE_FUNNEL_SQL = f"""
WITH {IMAGES_CTE}, {LAUNCHES_CTE},
actions AS ({EVENT_LOGS_SQL}),
acts AS (
    SELECT 1 AS n, log_date AS day, uid AS account, ts FROM launches
    UNION ALL SELECT 2, log_date, uid, ts FROM actions WHERE event_id = 'clickItem'
    UNION ALL SELECT 3, log_date, uid, ts FROM actions WHERE event_id = 'addCart'
    UNION ALL SELECT 4, CAST(arrival_time AS DATE), user_id, epoch_ms(arrival_time) FROM raw_orders
),
s1 AS (SELECT day, account, min(ts) AS at1 FROM acts WHERE n = 1 AND account <> '' GROUP BY ALL),
s2 AS (SELECT day, account, min(ts) AS at2 FROM acts JOIN s1 USING (day, account) WHERE n = 2 AND ts >= at1 GROUP BY ALL),
s3 AS (SELECT day, account, min(ts) AS at3 FROM acts JOIN s2 USING (day, account) WHERE n = 3 AND ts >= at2 GROUP BY ALL),
s4 AS (SELECT day, account, min(ts) AS at4 FROM acts JOIN s3 USING (day, account) WHERE n = 4 AND ts >= at3 GROUP BY ALL),
counted AS (SELECT day, count(at1) AS a, count(at2) AS b, count(at3) AS c, count(at4) AS d
            FROM s1 LEFT JOIN s2 USING (day, account) LEFT JOIN s3 USING (day, account) LEFT JOIN s4 USING (day, account)
            GROUP BY day)
SELECT day, 1, 'launch', a, a / a FROM counted
UNION ALL SELECT day, 2, 'click', b, b / a FROM counted
UNION ALL SELECT day, 3, 'cart', c, c / a FROM counted
UNION ALL SELECT day, 4, 'order', d, d / a FROM counted
"""

ORDER_ATTRIBUTION_SQL = f"""
WITH {FACTS_CTE}, {LAUNCHES_CTE},
moments AS (SELECT DISTINCT log_pos, epoch_ms(arrival_time) AS taken_at FROM images),
tried AS (
    SELECT f.id, f.user_id, f.create_date, f.total_amount, l.post_id, l.mid, l.channel, (taken_at - l.ts) // 1000 AS seconds,
           row_number() OVER (PARTITION BY f.id ORDER BY l.ts DESC NULLS LAST, l.post_id DESC) AS rn
    FROM facts f JOIN moments USING (log_pos)
    LEFT JOIN launches l ON l.uid = f.user_id AND f.user_id <> '' AND l.log_type = 'startup' AND l.ts <= taken_at
)
SELECT * EXCLUDE (rn) FROM tried WHERE rn = 1
"""

PRODUCT_DAY_SUMMARY_SQL = f"""
WITH {SALES_CTE},
acted AS (
    SELECT log_date AS day, item_id AS sku_id, count(*) FILTER (event_id = 'clickItem') AS clicks,
           count(*) FILTER (event_id = 'addCart') AS carts, count(*) FILTER (event_id = 'addFavor') AS favors,
           count(*) FILTER (event_id = 'addComment') AS comments, count(*) FILTER (event_id = 'coupon') AS coupons,
           count(DISTINCT mid) AS devices
    FROM ({EVENT_LOGS_SQL})
    WHERE item_id IS NOT NULL AND event_id IN ('clickItem', 'addCart', 'addFavor', 'addComment', 'coupon') GROUP BY ALL
),
q AS (SELECT *, CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN TRY_CAST(sku_num AS BIGINT) END AS qty FROM sales),
sold AS (SELECT dt AS day, sku_id, count(DISTINCT order_id) AS orders, sum(qty) AS quantity, sum(sku_price * qty) AS amount
         FROM q WHERE sku_id IS NOT NULL GROUP BY ALL)
SELECT day, sku_id, s.sku_name, s.tm_id, s.category3_id, coalesce(clicks, 0), coalesce(carts, 0), coalesce(favors, 0),
       coalesce(comments, 0), coalesce(coupons, 0), coalesce(devices, 0), coalesce(orders, 0),
       CAST(coalesce(quantity, 0) AS BIGINT), CAST(coalesce(amount, 0) AS DECIMAL(20,2))
FROM acted FULL JOIN sold USING (day, sku_id) LEFT JOIN sku_info s ON CAST(s.id AS VARCHAR) = sku_id
"""

BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (SELECT DISTINCT order_id, sku_id FROM ({ORDER_LINES_SQL}) WHERE order_id <> '' AND sku_id <> ''),
n AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id),
pairs AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders, a.n, b.n, orders * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n)
FROM pairs JOIN n a ON a.sku_id = sku_a JOIN n b ON b.sku_id = sku_b
"""
