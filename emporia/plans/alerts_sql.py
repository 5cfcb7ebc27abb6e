"""Reference SQL (DuckDB dialect) for the coupon-abuse jobs, used by the tests.

Windows are 5 minutes long and start at every multiple of 6 seconds since
the epoch; each action lies in 50 of them.
"""

from emporia.plans.ingest_sql import EVENT_LOGS_SQL

WINDOWED_CTE = f"""
actions AS (SELECT * FROM ({EVENT_LOGS_SQL}) WHERE mid IS NOT NULL),
windowed AS (
    SELECT *, (ts // 6000) * 6000 - k * 6000 AS start FROM actions, range(50) t(k)
),
profiles AS (
    SELECT mid, start,
           list_sort(list_distinct(coalesce(list(uid) FILTER (WHERE event_id = 'coupon' AND uid IS NOT NULL), []))) AS uids,
           list_sort(list_distinct(coalesce(list(item_id) FILTER (WHERE event_id = 'coupon' AND item_id IS NOT NULL), []))) AS items,
           count(*) AS event_count,
           coalesce(bool_or(event_id = 'clickItem'), false) AS clicked,
           coalesce(list(event_id ORDER BY ts, post_id) FILTER (WHERE event_id IS NOT NULL), []) AS events
    FROM windowed GROUP BY mid, start
)"""

DEVICE_ACTIVITY_PROFILE_SQL = f"""
WITH {WINDOWED_CTE}
SELECT mid, make_timestamp(start * 1000) AS window_start, make_timestamp((start + 300000) * 1000) AS window_end,
       uids AS coupon_uids, items AS coupon_items, event_count, clicked
FROM profiles
"""

ALERT_WINDOWS_CTE = f"""{WINDOWED_CTE},
alert_windows AS (
    SELECT mid, make_timestamp(start * 1000) AS window_start, make_timestamp((start + 300000) * 1000) AS window_end,
           uids, items AS item_ids, events, start + 300000 AS ts
    FROM profiles WHERE len(uids) >= 3 AND NOT clicked
)"""

COUPON_ALERT_WINDOWS_SQL = f"WITH {ALERT_WINDOWS_CTE} SELECT * FROM alert_windows"

COUPON_ALERTS_SQL = f"""
WITH {ALERT_WINDOWS_CTE}
SELECT alert_id, mid, uids, item_ids, events, ts FROM (
    SELECT mid || '_' || CAST(ts // 60000 AS VARCHAR) AS alert_id, *,
           row_number() OVER (PARTITION BY mid || '_' || CAST(ts // 60000 AS VARCHAR) ORDER BY ts DESC) AS rn
    FROM alert_windows)
WHERE rn = 1
"""

# Follows every chain of links from each device to all others, so it suits small inputs only.
COUPON_RINGS_SQL = f"""
WITH RECURSIVE {ALERT_WINDOWS_CTE},
links AS MATERIALIZED (SELECT DISTINCT mid, unnest(uids) AS uid FROM alert_windows),
neighbours AS MATERIALIZED (SELECT DISTINCT a.mid, b.mid AS other FROM links a JOIN links b USING (uid)),
reached AS (
    SELECT mid, other FROM neighbours
    UNION
    SELECT r.mid, n.other FROM reached r JOIN neighbours n ON n.mid = r.other
),
rings AS (SELECT mid, min(other) AS ring_id FROM reached GROUP BY mid),
members AS (
    SELECT 'device' AS member_type, mid AS member, ring_id FROM rings
    UNION
    SELECT 'account', uid, ring_id FROM links JOIN rings USING (mid)
)
SELECT *, count(*) FILTER (WHERE member_type = 'device') OVER (PARTITION BY ring_id) AS ring_devices,
       count(*) FILTER (WHERE member_type = 'account') OVER (PARTITION BY ring_id) AS ring_accounts
FROM members
"""
