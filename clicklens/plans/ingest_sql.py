"""Reference SQL (DuckDB dialect) for the ingest and layout jobs, used by the tests."""

from clicklens.sources.actions_sql import USER_ACTIONS_SQL, USER_ACTIONS_TABLE_SQL

INGEST_USER_ACTIONS_SQL = USER_ACTIONS_TABLE_SQL
SNAPSHOT_USER_ACTIONS_SQL = USER_ACTIONS_TABLE_SQL
INCREMENTAL_ACTION_LOAD_SQL = USER_ACTIONS_TABLE_SQL
WRITE_ACTIONS_BY_CITY_HASH_SQL = USER_ACTIONS_TABLE_SQL
WRITE_ACTIONS_BY_TIME_RANGE_SQL = USER_ACTIONS_TABLE_SQL
RESIZE_ACTION_FILES_SQL = USER_ACTIONS_TABLE_SQL

READ_ONE_DAY_PARTITION_SQL = f"""
SELECT * FROM ({USER_ACTIONS_TABLE_SQL}) a WHERE date = '2024-03-15'
"""

DEDUPE_USER_ACTIONS_SQL = f"""
SELECT * EXCLUDE (received_at), min(received_at) AS received_at
FROM ({USER_ACTIONS_TABLE_SQL}) a GROUP BY ALL
"""

EXPORT_ACTION_LINES_SQL = f"""
SELECT array_to_string(string_split(CASE WHEN suffix(line, chr(13))
                                         THEN left(line, length(line) - 1) ELSE line END,
                                    '_')[1:13], '_') AS line
FROM ({USER_ACTIONS_SQL}) a
"""

OBSERVED_CLICK_TOTAL_SQL = f"""
SELECT count(click_category_id) AS clicks, count(*) AS actions FROM ({USER_ACTIONS_SQL}) a
"""

NUMBER_ACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY action_time, received_at, line) - 1 AS idx,
       date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
       click_product_id, order_category_ids, order_product_ids, pay_category_ids,
       pay_product_ids, city_id, received_at
FROM ({USER_ACTIONS_SQL}) a
"""
