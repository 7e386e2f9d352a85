"""Reference SQL (DuckDB dialect) for the category reports, used by the tests.

Each constant runs over views named after the tables (``visit_log``, ``city_info``...).
"""

from clicklens.sources.actions_sql import USER_ACTIONS_SQL, ids

# Category events under the first-kind rule: click, else orders, else pays.
_FIRST_KIND_EVENTS = f"""
SELECT session_id, action_time, date, unnest(cats) AS category_id, kind
FROM (SELECT session_id, action_time, date,
             CASE WHEN click_category_id IS NOT NULL THEN [click_category_id]
                  WHEN order_category_ids IS NOT NULL THEN {ids('order_category_ids')}
                  ELSE {ids('pay_category_ids')} END AS cats,
             CASE WHEN click_category_id IS NOT NULL THEN 'click'
                  WHEN order_category_ids IS NOT NULL THEN 'order'
                  ELSE 'pay' END AS kind
      FROM ({USER_ACTIONS_SQL}) a
      WHERE click_category_id IS NOT NULL OR order_category_ids IS NOT NULL
         OR pay_category_ids IS NOT NULL) e
"""

# Category events with the three kinds counted independently.
_INDEPENDENT_EVENTS = f"""
SELECT click_category_id AS category_id, 'click' AS kind
FROM ({USER_ACTIONS_SQL}) a WHERE click_category_id IS NOT NULL
UNION ALL
SELECT unnest({ids('order_category_ids')}), 'order'
FROM ({USER_ACTIONS_SQL}) a WHERE order_category_ids IS NOT NULL
UNION ALL
SELECT unnest({ids('pay_category_ids')}), 'pay'
FROM ({USER_ACTIONS_SQL}) a WHERE pay_category_ids IS NOT NULL
"""

_COUNTS = """
count(*) FILTER (WHERE kind = 'click') AS clicks,
count(*) FILTER (WHERE kind = 'order') AS orders,
count(*) FILTER (WHERE kind = 'pay') AS pays
"""

CATEGORY_ACTION_COUNTS_SQL = f"""
SELECT category_id, {_COUNTS} FROM ({_FIRST_KIND_EVENTS}) e GROUP BY category_id
"""

EXPLODE_CATEGORY_EVENTS_SQL = f"""
SELECT session_id, action_time, category_id, kind FROM ({_FIRST_KIND_EVENTS}) e
"""

TOP_CATEGORIES_SQL = f"""
SELECT category_id, clicks, orders, pays, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC,
                                            category_id) AS rn
      FROM ({CATEGORY_ACTION_COUNTS_SQL}) c) r
WHERE rn <= 10
"""

TOP_CATEGORIES_REPORT_SQL = f"""
SELECT rn, concat_ws(',', category_id, clicks, orders, pays) AS line
FROM ({TOP_CATEGORIES_SQL}) t
"""

TOP_CATEGORIES_BY_DAY_SQL = f"""
SELECT date, category_id, clicks, orders, pays, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY clicks DESC, orders DESC,
                                   pays DESC, category_id) AS rn
      FROM (SELECT date, category_id, {_COUNTS} FROM ({_FIRST_KIND_EVENTS}) e
            GROUP BY date, category_id) c) r
WHERE rn <= 10
"""

TOP_CLICKED_CATEGORIES_SQL = f"""
SELECT category_id, clicks, orders, pays, CAST(rn AS INTEGER) AS rn
FROM (SELECT *, row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC,
                                            category_id) AS rn
      FROM (SELECT category_id, {_COUNTS} FROM ({_INDEPENDENT_EVENTS}) e
            GROUP BY category_id) c
      WHERE clicks > 0) r
WHERE rn <= 10
"""

TOP_SESSIONS_PER_CATEGORY_SQL = f"""
SELECT category_id, session_id, clicks, CAST(rn AS INTEGER) AS rn
FROM (SELECT category_id, session_id, clicks,
             row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rn
      FROM (SELECT click_category_id AS category_id, session_id, count(*) AS clicks
            FROM ({USER_ACTIONS_SQL}) a
            WHERE click_category_id IN (SELECT category_id FROM ({TOP_CATEGORIES_SQL}) t)
            GROUP BY 1, 2) c) r
WHERE rn <= 10
"""

ZIP_CLICK_AND_ORDER_RANKINGS_SQL = f"""
WITH c AS (SELECT category_id, {_COUNTS} FROM ({_INDEPENDENT_EVENTS}) e GROUP BY category_id),
     k AS (SELECT * FROM c WHERE clicks > 0 AND orders > 0),
     a AS (SELECT category_id, row_number() OVER (ORDER BY clicks DESC, category_id) - 1 AS pos
           FROM k),
     b AS (SELECT category_id, row_number() OVER (ORDER BY orders DESC, category_id) - 1 AS pos
           FROM k)
SELECT a.pos AS pos, a.category_id AS by_clicks, b.category_id AS by_orders
FROM a JOIN b USING (pos)
"""

AREA_CATEGORY_CLICK_GRID_SQL = f"""
WITH a AS (SELECT * FROM ({USER_ACTIONS_SQL}) x),
     areas AS (SELECT DISTINCT area FROM city_info),
     cats AS (SELECT DISTINCT click_category_id AS category_id FROM a
              WHERE click_category_id IS NOT NULL),
     n AS (SELECT c.area, a.click_category_id AS category_id, count(*) AS clicks
           FROM a JOIN city_info c ON a.city_id = c.city_id
           WHERE a.click_category_id IS NOT NULL GROUP BY 1, 2)
SELECT areas.area, cats.category_id, coalesce(n.clicks, 0) AS clicks
FROM areas CROSS JOIN cats
LEFT JOIN n ON n.area = areas.area AND n.category_id = cats.category_id
"""

# Share text of a remark: hundredths of a percent, ties to even, in whole numbers.
_WHOLE = "({n} * 10000 // {total})"
_REST = "({n} * 10000 % {total})"
_HUNDREDTHS = (f"CAST({_WHOLE} + CASE WHEN 2 * {_REST} > {{total}} OR (2 * {_REST} = {{total}} "
               f"AND {_WHOLE} % 2 = 1) THEN 1 ELSE 0 END AS BIGINT)")
_SHARE = f"printf('%d.%02d%%', {_HUNDREDTHS} // 100, {_HUNDREDTHS} % 100)"

CATEGORY_CITY_SHARE_SQL = f"""
WITH per_name AS (
       SELECT a.click_category_id AS category_id, c.city_name, count(*) AS n
       FROM ({USER_ACTIONS_SQL}) a JOIN city_info c ON a.city_id = c.city_id
       WHERE a.click_category_id IS NOT NULL GROUP BY 1, 2),
     ranked AS (
       SELECT *, sum(n) OVER (PARTITION BY category_id) AS total,
              row_number() OVER (PARTITION BY category_id ORDER BY n DESC, city_name) AS r
       FROM per_name)
SELECT category_id, CAST(max(total) AS BIGINT) AS clicks,
       string_agg(city_name || {_SHARE.format(n='n', total='total')}, ' ' ORDER BY r)
         FILTER (WHERE r <= 2)
       || ' 其他' || {_SHARE.format(n='(max(total) - sum(n) FILTER (WHERE r <= 2))',
                                   total='max(total)')} AS result
FROM ranked GROUP BY category_id
"""

DAILY_CLICK_STRINGS_SQL = f"""
SELECT category_id, string_agg(date || ':' || n, ',' ORDER BY date) AS daily_clicks
FROM (SELECT click_category_id AS category_id, date, count(*) AS n
      FROM ({USER_ACTIONS_SQL}) a WHERE click_category_id IS NOT NULL GROUP BY 1, 2) d
GROUP BY category_id
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT category_id, clicks, orders, pays,
       CASE WHEN clicks > 0 THEN orders / clicks END AS order_rate,
       CASE WHEN orders > 0 THEN pays / orders END AS pay_rate
FROM (SELECT category_id, {_COUNTS} FROM ({_INDEPENDENT_EVENTS}) e GROUP BY category_id) c
"""
