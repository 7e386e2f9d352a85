"""Reference SQL (DuckDB dialect) for the product, user, keyword and hour reports."""

from clicklens.sources.actions_sql import USER_ACTIONS_SQL, ids

PRODUCTS_TOUCHED_SQL = f"""
SELECT session_id, click_product_id AS product_id, 'click' AS source
FROM ({USER_ACTIONS_SQL}) a WHERE click_product_id IS NOT NULL
UNION ALL
SELECT session_id, unnest({ids('order_product_ids')}), 'order'
FROM ({USER_ACTIONS_SQL}) a WHERE order_product_ids IS NOT NULL
UNION ALL
SELECT session_id, unnest({ids('pay_product_ids')}), 'pay'
FROM ({USER_ACTIONS_SQL}) a WHERE pay_product_ids IS NOT NULL
"""

PRODUCTS_CLICKED_NEVER_ORDERED_SQL = f"""
WITH a AS (SELECT * FROM ({USER_ACTIONS_SQL}) x),
     ordered AS (SELECT DISTINCT unnest({ids('order_product_ids')}) AS product_id
                 FROM a WHERE order_product_ids IS NOT NULL)
SELECT click_product_id AS product_id FROM a
WHERE click_product_id IS NOT NULL
  AND click_product_id NOT IN (SELECT product_id FROM ordered)
"""

CITY_COUNT_MAP_PER_PRODUCT_SQL = f"""
SELECT product_id, map_from_entries(list(struct_pack(k := city_id, v := n))) AS city_counts
FROM (SELECT click_product_id AS product_id, city_id, count(*) AS n
      FROM ({USER_ACTIONS_SQL}) a WHERE click_product_id IS NOT NULL GROUP BY 1, 2) c
GROUP BY product_id
"""

USERS_CLICKED_AND_PAID_SQL = f"""
SELECT user_id FROM ({USER_ACTIONS_SQL}) a
GROUP BY user_id
HAVING bool_or(click_category_id IS NOT NULL) AND bool_or(pay_category_ids IS NOT NULL)
"""

KEYWORD_FREQUENCY_SQL = f"""
SELECT search_keyword, count(*) AS n FROM ({USER_ACTIONS_SQL}) a
WHERE search_keyword IS NOT NULL GROUP BY search_keyword
"""

HOURLY_ACTION_KINDS_SQL = f"""
SELECT CAST(hour(action_time) AS INTEGER) AS hour,
       count(search_keyword) AS searches, count(click_category_id) AS clicks,
       count(order_category_ids) AS orders, count(pay_category_ids) AS pays
FROM ({USER_ACTIONS_SQL}) a GROUP BY 1
"""

TOP_PRODUCTS_BY_SHOP_TYPE_SQL = f"""
SELECT shop_type, product_id, product_name, clicks, CAST(rn AS INTEGER) AS rn
FROM (SELECT p.shop_type, c.product_id, p.product_name, c.clicks,
             row_number() OVER (PARTITION BY p.shop_type ORDER BY c.clicks DESC,
                                c.product_id) AS rn
      FROM (SELECT click_product_id AS product_id, count(*) AS clicks
            FROM ({USER_ACTIONS_SQL}) a WHERE click_product_id IS NOT NULL GROUP BY 1) c
      JOIN product_info p ON p.product_id = c.product_id) r
WHERE rn <= 10
"""

BUSIEST_USER_SHARE_SQL = f"""
WITH a AS (SELECT * FROM ({USER_ACTIONS_SQL}) x),
     per_user AS (SELECT date, user_id, count(*) AS actions FROM a GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY actions DESC,
                                             user_id) AS rn FROM per_user),
     totals AS (SELECT date, count(*) AS total FROM a GROUP BY 1)
SELECT r.date, r.user_id, r.actions, t.total, r.actions / t.total AS share
FROM ranked r JOIN totals t USING (date) WHERE r.rn = 1
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
SELECT n_actions, count(*) AS sessions
FROM (SELECT session_id, count(*) AS n_actions FROM ({USER_ACTIONS_SQL}) a
      GROUP BY session_id) s
GROUP BY n_actions
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) AS arrival_day,
       count(*) AS lines,
       count(*) FILTER (WHERE epoch(received_at) - epoch(action_time) > 3600) AS late_lines,
       CAST(floor(max(epoch(received_at) - epoch(action_time)) / 3600) AS BIGINT)
         AS max_delay_hours
FROM ({USER_ACTIONS_SQL}) a GROUP BY 1
"""
