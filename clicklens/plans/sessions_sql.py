"""Reference SQL (DuckDB dialect) for the per-session reports, used by the tests."""

from clicklens.sources.actions_sql import USER_ACTIONS_SQL, ids

SESSION_PAGE_PATHS_SQL = f"""
SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages, count(*) AS n_actions
FROM ({USER_ACTIONS_SQL}) a GROUP BY session_id
"""

SESSION_CLICK_ORDER_LISTS_SQL = f"""
SELECT session_id,
       list_sort(coalesce(list(click_product_id) FILTER (WHERE click_product_id IS NOT NULL),
                          []::BIGINT[])) AS clicked,
       list_sort(coalesce(flatten(list({ids('order_product_ids')})
                                  FILTER (WHERE order_product_ids IS NOT NULL)),
                          []::BIGINT[])) AS ordered
FROM ({USER_ACTIONS_SQL}) a
WHERE click_product_id IS NOT NULL OR order_product_ids IS NOT NULL
GROUP BY session_id
"""

SESSION_PAGE_STATS_SQL = f"""
SELECT session_id, CAST(len(p) AS INTEGER) AS n_pages, list_max(p) AS max_page,
       list_contains(p, 1) AS saw_page_1, p[1:3] AS lowest3,
       array_to_string(p, ',') AS pages_text
FROM (SELECT session_id, list_sort(list(page_id)) AS p
      FROM ({USER_ACTIONS_SQL}) a GROUP BY session_id) s
"""

PAGE_JUMP_CONVERSION_SQL = f"""
WITH a AS (SELECT * FROM ({USER_ACTIONS_SQL}) x),
     steps AS (SELECT page_id AS from_page,
                      lead(page_id) OVER (PARTITION BY session_id
                                          ORDER BY action_time, page_id, received_at) AS to_page
               FROM a),
     jumps AS (SELECT from_page, to_page, count(*) AS jumps FROM steps
               WHERE to_page IS NOT NULL GROUP BY 1, 2),
     visits AS (SELECT page_id AS from_page, count(*) AS visits FROM a GROUP BY 1)
SELECT from_page, to_page, jumps, visits, jumps / visits AS rate
FROM jumps JOIN visits USING (from_page)
"""

SESSION_DURATION_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(date_diff('second', min_t, max_t) / 60) AS BIGINT) AS minutes,
       count(*) AS sessions
FROM (SELECT session_id, min(action_time) AS min_t, max(action_time) AS max_t
      FROM ({USER_ACTIONS_SQL}) a GROUP BY session_id) s
GROUP BY 1
"""
