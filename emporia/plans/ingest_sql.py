"""Reference SQL (DuckDB dialect) for the ingest jobs, used by the tests as an independent check.

Each constant computes the same result as the job of the same name, over
views named after the input tables, with the jobs' default parameters.
"""

# Well-formed posts with epoch-millisecond stamps and their UTC day and hour.
STAMPED_POSTS_CTE = """
stamped AS (
    SELECT post_id, received_at, body,
           epoch_us(received_at) // 1000 AS ts,
           CAST(timezone('UTC', received_at) AS DATE) AS log_date,
           strftime(timezone('UTC', received_at), '%H') AS log_hour,
           CASE WHEN contains(body, 'startup') THEN 'startup' ELSE 'event' END AS topic
    FROM log_posts
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)"""

LAUNCH_LOGS_SQL = f"""
WITH {STAMPED_POSTS_CTE}
SELECT post_id,
       json_extract_string(body, '$.mid') AS mid,
       json_extract_string(body, '$.uid') AS uid,
       json_extract_string(body, '$.appId') AS app_id,
       json_extract_string(body, '$.area') AS area,
       json_extract_string(body, '$.os') AS os,
       json_extract_string(body, '$.channel') AS channel,
       json_extract_string(body, '$.logType') AS log_type,
       json_extract_string(body, '$.version') AS version,
       ts, log_date, log_hour
FROM stamped WHERE topic = 'startup'
"""

EVENT_LOGS_SQL = f"""
WITH {STAMPED_POSTS_CTE}
SELECT post_id,
       json_extract_string(body, '$.mid') AS mid,
       json_extract_string(body, '$.uid') AS uid,
       json_extract_string(body, '$.appId') AS app_id,
       json_extract_string(body, '$.area') AS area,
       json_extract_string(body, '$.os') AS os,
       json_extract_string(body, '$.logType') AS log_type,
       json_extract_string(body, '$.eventId') AS event_id,
       json_extract_string(body, '$.pageId') AS page_id,
       json_extract_string(body, '$.nextPageId') AS next_page_id,
       json_extract_string(body, '$.itemId') AS item_id,
       ts, log_date, log_hour
FROM stamped WHERE topic = 'event'
"""

MISROUTED_LOGS_SQL = f"""
WITH {STAMPED_POSTS_CTE},
typed AS (
    SELECT post_id, json_extract_string(body, '$.mid') AS mid,
           json_extract_string(body, '$.logType') AS log_type, topic AS text_topic
    FROM stamped
)
SELECT post_id, mid, log_type, text_topic,
       CASE WHEN log_type = 'startup' THEN 'startup' ELSE 'event' END AS type_topic
FROM typed
WHERE text_topic <> CASE WHEN log_type = 'startup' THEN 'startup' ELSE 'event' END
"""

LATE_POSTS_SQL = """
WITH running AS (
    SELECT post_id, received_at,
           max(received_at) OVER (ORDER BY post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM log_posts
)
SELECT post_id, received_at, (epoch_us(high) - epoch_us(received_at)) // 1000 AS behind_ms
FROM running
WHERE epoch_us(high) - epoch_us(received_at) > 60000000
"""

# Distinct change-feed entries and the rows of those the ingest keeps.
KEPT_ROWS_CTE = """
entries AS (SELECT DISTINCT ON (log_pos) * FROM binlog_entries),
kept AS (
    SELECT * FROM entries
    WHERE database = 'shop_db' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
      AND table_name IN ('order_info', 'order_detail') AND len(rows) > 0
),
flat AS (
    SELECT log_pos, executed_at, table_name,
           unnest(generate_series(0, len(rows) - 1)) AS row_index, unnest(rows) AS r
    FROM kept
)"""

CDC_DROPPED_ENTRIES_SQL = """
WITH entries AS (SELECT DISTINCT ON (log_pos) * FROM binlog_entries),
reasons AS (
    SELECT CASE
        WHEN entry_type IS NULL OR entry_type <> 'ROWDATA' THEN 'not_rowdata'
        WHEN database IS NULL OR database <> 'shop_db' THEN 'other_database'
        WHEN table_name IS NULL OR table_name NOT IN ('order_info', 'order_detail') THEN 'other_table'
        WHEN event_type IS NULL OR event_type <> 'INSERT' THEN 'not_insert'
        WHEN rows IS NULL OR len(rows) = 0 THEN 'no_rows'
    END AS reason
    FROM entries
)
SELECT reason, count(*) AS entries FROM reasons WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'redelivered', CAST(count(*) - count(DISTINCT log_pos) AS BIGINT) FROM binlog_entries
HAVING count(*) - count(DISTINCT log_pos) > 0
"""

# Kept change-feed rows with their raw after lists (the flattened value must equal each list as a map).
CDC_INGEST_SQL = f"""
WITH {KEPT_ROWS_CTE}
SELECT log_pos, CAST(row_index AS INTEGER) AS row_index, table_name AS topic, executed_at AS arrival_time,
       r.after AS after_list
FROM flat
"""
