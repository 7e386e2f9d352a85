"""Reference SQL (DuckDB dialect) for the typed user actions, used to check the parser.

``USER_ACTIONS_SQL`` selects the typed actions of the valid ``visit_log`` lines, plus the
raw ``line``; report SQL wraps it as ``WITH actions AS (...)``.
"""

def user_actions_over(source: str) -> str:
    """Typed actions (plus ``line``) of the valid lines of ``source`` (line, received_at)."""
    return _PARSE.replace("visit_log", source)


_PARSE = r"""
SELECT f[1] AS date,
       CAST(f[2] AS BIGINT) AS user_id,
       f[3] AS session_id,
       CAST(f[4] AS BIGINT) AS page_id,
       CAST(f[5] AS TIMESTAMP) AS action_time,
       NULLIF(f[6], 'null') AS search_keyword,
       NULLIF(CAST(f[7] AS BIGINT), -1) AS click_category_id,
       NULLIF(CAST(f[8] AS BIGINT), -1) AS click_product_id,
       NULLIF(f[9], 'null') AS order_category_ids,
       NULLIF(f[10], 'null') AS order_product_ids,
       NULLIF(f[11], 'null') AS pay_category_ids,
       NULLIF(f[12], 'null') AS pay_product_ids,
       CAST(f[13] AS BIGINT) AS city_id,
       received_at,
       line
FROM (SELECT line, received_at,
             string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                               ELSE line END, '_') AS f
      FROM visit_log) raw
WHERE len(f) >= 13
  AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[1] AS DATE) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_cast(f[5] AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[8], '-?[0-9]+') AND try_cast(f[8] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[9], 'null|-?[0-9]+(,-?[0-9]+)*,*')
  AND regexp_full_match(f[10], 'null|-?[0-9]+(,-?[0-9]+)*,*')
  AND regexp_full_match(f[11], 'null|-?[0-9]+(,-?[0-9]+)*,*')
  AND regexp_full_match(f[12], 'null|-?[0-9]+(,-?[0-9]+)*,*')
  AND regexp_full_match(f[13], '-?[0-9]+') AND try_cast(f[13] AS BIGINT) IS NOT NULL
"""

USER_ACTIONS_SQL = user_actions_over("visit_log")

#: Typed actions without the raw line, in the column order of the Spark table.
USER_ACTIONS_TABLE_SQL = f"""
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
       click_product_id, order_category_ids, order_product_ids, pay_category_ids,
       pay_product_ids, city_id, received_at
FROM ({USER_ACTIONS_SQL}) a
"""


def ids(column: str) -> str:
    """DuckDB expression: a validated comma-separated id list as a list of BIGINT."""
    return f"list_transform(string_split(rtrim({column}, ','), ','), lambda x: CAST(x AS BIGINT))"


def action_table_over(source: str) -> str:
    """Typed actions of ``source`` without the raw line, in the Spark table's column order."""
    return USER_ACTIONS_TABLE_SQL.replace(USER_ACTIONS_SQL, user_actions_over(source))
