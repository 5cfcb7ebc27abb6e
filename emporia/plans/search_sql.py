"""Reference SQL (DuckDB dialect) for the keyword-search jobs, used by the tests.

Defaults: day 2024-06-07, keyword '青峰', page 1 of size 10, facet field
user_level, top-k field user_gender with k = 2.
"""

from emporia.plans.sales_sql import SALE_COLUMNS, SALES_CTE

# The tokenizer pattern: cleaned dictionary words (longest first), one Han character, a letter/digit run.
PATTERN_CTE = r"""
words AS (
    SELECT DISTINCT lower(regexp_replace(word, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')) AS w
    FROM search_dictionary
),
pat AS (
    SELECT concat_ws('|',
        string_agg(regexp_replace(w, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g'), '|' ORDER BY length(w) DESC, w),
        '\p{Han}', '[a-z0-9]+') AS p
    FROM words WHERE w <> ''
)"""

TOKENIZE_PRODUCT_NAMES_SQL = f"""
WITH {PATTERN_CTE}
SELECT id AS sku_id, sku_name, coalesce(regexp_extract_all(lower(sku_name), (SELECT p FROM pat)), []) AS tokens
FROM sku_info
"""

HITS_CTE = f"""{SALES_CTE}, {PATTERN_CTE},
docs AS (
    SELECT *, coalesce(regexp_extract_all(lower(sku_name), (SELECT p FROM pat)), []) AS tokens
    FROM sales WHERE dt = DATE '2024-06-07'
),
kw AS (SELECT list_distinct(coalesce(regexp_extract_all(lower('青峰'), (SELECT p FROM pat)), [])) AS q),
stats AS (SELECT count(*) AS n, avg(len(tokens)) AS avgdl FROM docs),
terms AS (SELECT unnest(q) AS t FROM kw),
dfs AS (SELECT t, count(*) FILTER (WHERE list_contains(tokens, t)) AS df FROM terms, docs GROUP BY t),
matched AS (SELECT docs.* FROM docs, kw WHERE len(q) > 0 AND list_has_all(tokens, q)),
scored AS (
    SELECT m.order_detail_id,
           sum(ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5))
               * len(list_filter(m.tokens, lambda x: x = dfs.t)) * 2.2
               / (len(list_filter(m.tokens, lambda x: x = dfs.t)) + 1.2 * (0.25 + 0.75 * len(m.tokens) / stats.avgdl))) AS score
    FROM matched m, dfs, stats GROUP BY m.order_detail_id
),
hits AS (
    SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, m.order_detail_id) AS INTEGER) AS rank,
           score, m.*
    FROM matched m JOIN scored USING (order_detail_id)
)"""

KEYWORD_SEARCH_HITS_SQL = f"WITH {HITS_CTE} SELECT rank, score, {SALE_COLUMNS} FROM hits"

SEARCH_PAGE_SQL = f"WITH {HITS_CTE} SELECT rank, score, {SALE_COLUMNS} FROM hits WHERE rank > 0 AND rank <= 10"

SEARCH_TOTAL_SQL = f"WITH {HITS_CTE} SELECT count(*) AS total FROM hits"

GENDER_DISTRIBUTION_SQL = f"""
WITH {HITS_CTE},
buckets AS (SELECT user_gender AS gender, count(*) AS value FROM hits WHERE user_gender IS NOT NULL GROUP BY 1)
SELECT gender, CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS name, value
FROM buckets ORDER BY value DESC, gender LIMIT 2
"""

AGE_BAND_DISTRIBUTION_SQL = f"""
WITH {HITS_CTE}
SELECT '20以下' AS name, count(*) FILTER (WHERE user_age < 20) AS value FROM hits
UNION ALL SELECT '20以上30以下', count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) FROM hits
UNION ALL SELECT '30以上', count(*) FILTER (WHERE user_age >= 30) FROM hits
"""

TERMS_FACET_SQL = f"""
WITH {HITS_CTE}
SELECT user_level AS value, count(*) AS hits FROM hits WHERE user_level IS NOT NULL GROUP BY user_level
"""

TOP_K_TERMS_SQL = f"""
WITH {HITS_CTE},
buckets AS (SELECT user_gender AS value, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, value) AS INTEGER) AS rank, value, hits
FROM buckets ORDER BY hits DESC, value LIMIT 2
"""

FACET_SHARE_SQL = f"""
WITH {HITS_CTE},
g AS (SELECT user_gender AS bucket, count(*) AS value FROM hits WHERE user_gender IS NOT NULL
      GROUP BY 1 ORDER BY value DESC, bucket LIMIT 2),
buckets AS (
    SELECT 'gender' AS facet, bucket, CASE WHEN bucket = 'M' THEN '男' ELSE '女' END AS name, value FROM g
    UNION ALL SELECT 'age', '20以下', '20以下', count(*) FILTER (WHERE user_age < 20) FROM hits
    UNION ALL SELECT 'age', '20以上30以下', '20以上30以下', count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) FROM hits
    UNION ALL SELECT 'age', '30以上', '30以上', count(*) FILTER (WHERE user_age >= 30) FROM hits
)
SELECT facet, bucket, name, value,
       CASE WHEN sum(value) OVER (PARTITION BY facet) <> 0
            THEN 100.0 * value / sum(value) OVER (PARTITION BY facet) END AS percent
FROM buckets
"""

SEARCH_REQUESTS_ANSWER_SQL = f"""
WITH {SALES_CTE}, {PATTERN_CTE},
docs AS (SELECT dt, coalesce(regexp_extract_all(lower(sku_name), (SELECT p FROM pat)), []) AS tokens FROM sales),
reqs AS (
    SELECT request_id, startpage, size,
           CASE WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     OR TRY_CAST(date AS DATE) IS NULL THEN 'bad_date'
                WHEN startpage IS NULL OR size IS NULL OR startpage < 1 OR size < 1 THEN 'bad_page'
                ELSE 'ok' END AS status,
           TRY_CAST(date AS DATE) AS day,
           list_distinct(coalesce(regexp_extract_all(lower(keyword), (SELECT p FROM pat)), [])) AS q
    FROM search_requests
),
totals AS (
    SELECT request_id,
           (SELECT count(*) FROM docs WHERE docs.dt = reqs.day AND len(reqs.q) > 0
                                        AND list_has_all(docs.tokens, reqs.q)) AS hits
    FROM reqs WHERE status = 'ok'
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN CAST(hits AS BIGINT) END AS total,
       CASE WHEN status = 'ok' THEN CAST(greatest(0, least(size, hits - (startpage - 1) * size)) AS INTEGER) END AS page_rows
FROM reqs LEFT JOIN totals USING (request_id)
"""
