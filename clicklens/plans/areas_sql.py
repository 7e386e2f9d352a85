"""Reference SQL (DuckDB dialect) for the area and catalogue reports, used by the tests."""

from clicklens.sources.actions_sql import USER_ACTIONS_SQL, USER_ACTIONS_TABLE_SQL

ENRICH_CLICKS_SQL = f"""
SELECT c.city_id, c.city_name, c.area, p.product_name, a.click_product_id
FROM ({USER_ACTIONS_SQL}) a
JOIN product_info p ON a.click_product_id = p.product_id
JOIN city_info c ON a.city_id = c.city_id
"""

ACTIONS_WITH_CITY_SQL = f"""
SELECT a.*, c.city_name, c.area
FROM ({USER_ACTIONS_TABLE_SQL}) a LEFT JOIN city_info c ON a.city_id = c.city_id
"""

_PER_PRODUCT = f"""
SELECT c.area, a.click_product_id AS product_id, count(*) AS clickcount
FROM ({USER_ACTIONS_SQL}) a
JOIN city_info c ON a.city_id = c.city_id
WHERE a.click_product_id IN (SELECT product_id FROM product_info)
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_AREA_SQL = f"""
SELECT r.area, r.product_id, p.product_name, r.clickcount, CAST(r.rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY area ORDER BY clickcount DESC) AS rank
      FROM ({_PER_PRODUCT}) x) r
JOIN product_info p ON p.product_id = r.product_id
WHERE r.rank <= 3
"""

_SHARE = "printf('%.2f%%', {n} / {total} * 100)"


def _with_city_share(sep: str) -> str:
    return f"""
WITH per_name AS (
       SELECT c.area, a.click_product_id AS product_id, c.city_name, count(*) AS n
       FROM ({USER_ACTIONS_SQL}) a JOIN city_info c ON a.city_id = c.city_id
       WHERE a.click_product_id IN (SELECT product_id FROM product_info)
       GROUP BY 1, 2, 3),
     ranked AS (
       SELECT *, sum(n) OVER (PARTITION BY area, product_id) AS total,
              row_number() OVER (PARTITION BY area, product_id ORDER BY n DESC, city_name) AS r
       FROM per_name),
     remarks AS (
       SELECT area, product_id,
              string_agg(city_name || {_SHARE.format(n='n', total='total')}, '{sep}' ORDER BY r)
                FILTER (WHERE r <= 2)
              || '{sep}其他' || {_SHARE.format(n='(max(total) - sum(n) FILTER (WHERE r <= 2))',
                                              total='max(total)')} AS result
       FROM ranked GROUP BY area, product_id)
SELECT t.*, m.result
FROM ({TOP_PRODUCTS_BY_AREA_SQL}) t JOIN remarks m USING (area, product_id)
"""


TOP_PRODUCTS_WITH_CITY_SHARE_SQL = _with_city_share(" ")
TOP_PRODUCTS_WITH_CITY_SHARE_COMPACT_SQL = _with_city_share("")

TOP_KEYWORDS_BY_AREA_SQL = f"""
SELECT area, search_keyword, n, CAST(rank AS INTEGER) AS rank
FROM (SELECT area, search_keyword, n, rank() OVER (PARTITION BY area ORDER BY n DESC) AS rank
      FROM (SELECT c.area, a.search_keyword, count(*) AS n
            FROM ({USER_ACTIONS_SQL}) a JOIN city_info c ON a.city_id = c.city_id
            WHERE a.search_keyword IS NOT NULL GROUP BY 1, 2) x) r
WHERE rank <= 3
"""

DAILY_ACTIVE_USERS_BY_AREA_SQL = f"""
SELECT a.date, c.area, count(DISTINCT a.user_id) AS users
FROM ({USER_ACTIONS_SQL}) a JOIN city_info c ON a.city_id = c.city_id
GROUP BY 1, 2
"""

KEYWORD_CITIES_SQL = f"""
WITH per_name AS (
       SELECT a.search_keyword, c.city_name, count(*) AS n
       FROM ({USER_ACTIONS_SQL}) a JOIN city_info c ON a.city_id = c.city_id
       WHERE a.search_keyword IS NOT NULL GROUP BY 1, 2),
     ranked AS (
       SELECT *, sum(n) OVER (PARTITION BY search_keyword) AS total,
              row_number() OVER (PARTITION BY search_keyword ORDER BY n DESC, city_name) AS r
       FROM per_name)
SELECT search_keyword, CAST(max(total) AS BIGINT) AS searches,
       string_agg(city_name || {_SHARE.format(n='n', total='total')}, ' ' ORDER BY r)
         FILTER (WHERE r <= 2)
       || ' 其他' || {_SHARE.format(n='(max(total) - sum(n) FILTER (WHERE r <= 2))',
                                   total='max(total)')} AS result
FROM ranked GROUP BY search_keyword
"""
