"""Reference SQL (DuckDB dialect) for the user, search and visit reports."""

from clicklens.plans.weblog_sql import PARSE_ACCESS_LOG_SQL
from clicklens.sources.actions_sql import USER_ACTIONS_SQL, USER_ACTIONS_TABLE_SQL, ids

USER_PROFILES_SQL = f"""
WITH a AS (SELECT DISTINCT * EXCLUDE (received_at) FROM ({USER_ACTIONS_TABLE_SQL}) x),
     cat AS (SELECT user_id, click_category_id AS v FROM a WHERE click_category_id IS NOT NULL
             GROUP BY user_id, click_category_id
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, v) = 1),
     city AS (SELECT user_id, city_id AS v FROM a GROUP BY user_id, city_id
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, v) = 1)
SELECT user_id, min(action_time) AS first_seen, max(action_time) AS last_seen,
       count(DISTINCT date) AS active_days, count(DISTINCT session_id) AS sessions,
       count(search_keyword) AS searches, count(click_category_id) AS clicks,
       count(order_category_ids) AS orders, count(pay_category_ids) AS pays,
       any_value(cat.v) AS top_category_id, any_value(city.v) AS main_city_id
FROM a LEFT JOIN cat USING (user_id) LEFT JOIN city USING (user_id) GROUP BY user_id
"""

USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, date FROM ({USER_ACTIONS_SQL}) a),
     f AS (SELECT *, min(date) OVER (PARTITION BY user_id) AS first_date FROM d),
     n AS (SELECT first_date, CAST(CAST(date AS DATE) - CAST(first_date AS DATE) AS INT) AS day_number,
                  count(*) AS active_users FROM f GROUP BY ALL)
SELECT first_date, day_number,
       max(active_users) FILTER (WHERE day_number = 0) OVER (PARTITION BY first_date) AS cohort_users,
       active_users, active_users / cohort_users AS retention
FROM n
"""

REPEAT_BUYERS_SQL = f"""
SELECT user_id, min(date) AS first_pay_date, max(date) AS last_pay_date,
       count(DISTINCT date) AS pay_days
FROM ({USER_ACTIONS_SQL}) a WHERE pay_category_ids IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT date) > 1
"""

KEYWORD_TO_CLICK_CONVERSION_SQL = f"""
WITH a AS (SELECT * FROM ({USER_ACTIONS_SQL}) x),
     s AS (SELECT session_id, search_keyword, min(action_time) AS t FROM a
           WHERE search_keyword IS NOT NULL GROUP BY ALL)
SELECT search_keyword, count(*) AS sessions, count_if(hit) AS converted,
       count_if(hit) / count(*) AS rate
FROM (SELECT s.*, EXISTS (SELECT 1 FROM a WHERE a.session_id = s.session_id
                          AND a.click_product_id IS NOT NULL AND a.action_time > s.t) AS hit FROM s)
GROUP BY search_keyword
"""

UNPAID_ORDER_ITEMS_SQL = f"""
WITH a AS (SELECT * FROM ({USER_ACTIONS_SQL}) x),
     o AS (SELECT user_id, product_id, max(t) AS last_ordered_at
           FROM (SELECT user_id, action_time AS t, unnest({ids('order_product_ids')}) AS product_id
                 FROM a WHERE order_product_ids IS NOT NULL) GROUP BY ALL),
     p AS (SELECT user_id, product_id, max(t) AS last_paid_at
           FROM (SELECT user_id, action_time AS t, unnest({ids('pay_product_ids')}) AS product_id
                 FROM a WHERE pay_product_ids IS NOT NULL) GROUP BY ALL)
SELECT user_id, product_id, product_name, last_ordered_at, last_paid_at
FROM o LEFT JOIN p USING (user_id, product_id) LEFT JOIN product_info USING (product_id)
WHERE last_paid_at IS NULL OR last_paid_at < last_ordered_at
"""

WEB_LOG_VISITS_SQL = f"""
WITH r AS (SELECT * FROM ({PARSE_ACCESS_LOG_SQL}) x),
     g AS (SELECT *, coalesce(request_time - lag(request_time) OVER w > INTERVAL 30 MINUTE, true) AS new
           FROM r WINDOW w AS (PARTITION BY ip ORDER BY request_time)),
     v AS (SELECT *, count_if(new) OVER (PARTITION BY ip ORDER BY request_time) AS visit FROM g)
SELECT ip, min(request_time) AS visit_start, max(request_time) AS visit_end, count(*) AS hits,
       first(url ORDER BY request_time, url) AS entry_url,
       first(url ORDER BY request_time DESC, url) AS exit_url
FROM v GROUP BY ip, visit
"""
