"""Reference SQL (DuckDB dialect) for the connector jobs, used by the tests."""

from clicklens.plans.categories_sql import CATEGORY_ACTION_COUNTS_SQL
from clicklens.sources.actions_sql import USER_ACTIONS_SQL

CATEGORY_PAIRS_SEQUENCE_FILE_SQL = f"""
SELECT category_id, clicks FROM ({CATEGORY_ACTION_COUNTS_SQL}) c
"""

PERSON_TO_CELLS_SQL = """
SELECT CAST(id AS VARCHAR) AS row_key, 'info' AS family, 'name' AS qualifier, name AS value,
       CAST(id AS VARCHAR) || ':info:name:' || name AS line
FROM person WHERE name IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR), 'info', 'age', CAST(age AS VARCHAR),
       CAST(id AS VARCHAR) || ':info:age:' || CAST(age AS VARCHAR)
FROM person WHERE age IS NOT NULL
"""

PUBLISH_CATALOG_TABLES_SQL = f"""
SELECT 'user_visit_action' AS table_name, count(*) AS rows FROM ({USER_ACTIONS_SQL}) a
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info
"""

CELL_HISTORY_SQL = """
WITH v AS (SELECT row_key, family, qualifier, version, max(value) AS value
           FROM cell_puts GROUP BY 1, 2, 3, 4),
     changes AS (SELECT * FROM v
                 QUALIFY lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY version)
                         IS DISTINCT FROM value)
SELECT row_key, family, qualifier, value, version AS valid_from,
       lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to
FROM changes
"""
