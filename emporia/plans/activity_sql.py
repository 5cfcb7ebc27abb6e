"""Reference SQL (DuckDB dialect) for the daily active device jobs, used by the tests.

Defaults: the served day is 2024-06-07 and the incremental cut is
2024-06-07 12:00:00 UTC.
"""

from emporia.plans.ingest_sql import LAUNCH_LOGS_SQL

LAUNCHES_CTE = f"launches AS ({LAUNCH_LOGS_SQL})"

DAU_CTE = f"""{LAUNCHES_CTE},
dau AS (
    SELECT log_date, mid, uid, app_id, area, os, channel, log_type, version, ts, log_hour, post_id
    FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, post_id) AS rn
          FROM launches WHERE mid IS NOT NULL)
    WHERE rn = 1
)"""

DAILY_ACTIVE_DEVICES_SQL = f"WITH {DAU_CTE} SELECT * FROM dau"

UNSEEN_DEVICES_SQL = f"""
WITH {LAUNCHES_CTE},
cut AS (SELECT epoch_ms(TIMESTAMPTZ '2024-06-07 12:00:00+00') AS ms),
seen AS (SELECT DISTINCT log_date, mid FROM launches, cut WHERE mid IS NOT NULL AND ts < cut.ms),
later AS (SELECT launches.* FROM launches, cut WHERE mid IS NOT NULL AND ts >= cut.ms)
SELECT log_date, mid, uid, app_id, area, os, channel, log_type, version, ts, log_hour, post_id
FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, post_id) AS rn FROM later
      WHERE (log_date, mid) NOT IN (SELECT (log_date, mid) FROM seen))
WHERE rn = 1
"""

DAU_TOTAL_SQL = f"""
WITH {DAU_CTE}
SELECT DATE '2024-06-07' AS log_date, count(*) AS dau FROM dau WHERE log_date = DATE '2024-06-07'
"""

DAU_HOURLY_SQL = f"""
WITH {DAU_CTE}
SELECT log_hour, count(*) AS dau FROM dau WHERE log_date = DATE '2024-06-07' GROUP BY log_hour
"""

HOURS_CTE = "hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))"

DAU_HOURLY_FILLED_SQL = f"""
WITH {DAU_CTE}, {HOURS_CTE},
per AS (SELECT log_hour, count(*) AS dau FROM dau WHERE log_date = DATE '2024-06-07' GROUP BY log_hour)
SELECT hour AS log_hour, coalesce(dau, 0) AS dau FROM hours LEFT JOIN per ON per.log_hour = hours.hour
"""

DAU_TODAY_VS_YESTERDAY_SQL = f"""
WITH {DAU_CTE}, {HOURS_CTE},
per AS (
    SELECT log_hour, count(*) FILTER (WHERE log_date = DATE '2024-06-07') AS today,
           count(*) FILTER (WHERE log_date = DATE '2024-06-06') AS yesterday
    FROM dau GROUP BY log_hour
)
SELECT hour AS log_hour, coalesce(today, 0) AS today, coalesce(yesterday, 0) AS yesterday
FROM hours LEFT JOIN per ON per.log_hour = hours.hour
"""

NEW_DEVICES_SQL = f"""
WITH {DAU_CTE},
firsts AS (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid)
SELECT DATE '2024-06-07' AS log_date, count(*) FILTER (WHERE first_day = DATE '2024-06-07') AS new_mid FROM firsts
"""

# Exact distinct devices per day; the approximate job must stay within its error bound of these.
DAU_APPROX_EXACT_SQL = f"""
WITH {DAU_CTE}
SELECT log_date, CAST(count(*) AS DOUBLE) AS approx_dau FROM dau GROUP BY log_date
"""

FIRST_SEEN_DEVICES_SQL = f"WITH {DAU_CTE} SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid"
