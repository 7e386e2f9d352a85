"""Reference SQL (DuckDB dialect) for the employee reports, used by the tests."""

EMPLOYEE_RECORDS_SQL = """
SELECT CASE WHEN json_type(json, '$.name') = 'VARCHAR'
            THEN json_extract_string(json, '$.name') END AS name,
       CASE WHEN json_type(json, '$.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(json, '$.salary') AS DOUBLE) END AS salary
FROM employee_json
WHERE json_valid(json) AND json_type(json) = 'OBJECT'
"""

INGEST_EMPLOYEE_JSON_SQL = EMPLOYEE_RECORDS_SQL

SALARY_SUM_OR_ZERO_SQL = f"""
SELECT coalesce(sum(salary), 0.0) AS total FROM ({EMPLOYEE_RECORDS_SQL}) e
"""

SALARY_MEAN_OR_NAN_SQL = f"""
SELECT coalesce(avg(salary), 'NaN'::DOUBLE) AS mean FROM ({EMPLOYEE_RECORDS_SQL}) e
"""

SALARY_MEAN_BY_NAME_SQL_SQL = f"""
SELECT name, coalesce(avg(salary), 'NaN'::DOUBLE) AS avg_salary
FROM ({EMPLOYEE_RECORDS_SQL}) e GROUP BY name
"""

# A cut-off object isn't valid JSON; keys come once per object here.
LOAD_UNDECLARED_JSON_SQL = """
WITH valid AS (SELECT CAST(json AS JSON) AS j FROM employee_json
               WHERE json_valid(json) AND json_type(json) = 'OBJECT'),
     fields AS (SELECT j, unnest(json_keys(j)) AS field FROM valid),
     kinds AS (SELECT field, json_type(json_extract(j, '$."' || field || '"')) AS kind FROM fields)
SELECT field,
       CASE WHEN count(*) FILTER (WHERE kind <> 'NULL') = 0 THEN 'string'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) FILTER (WHERE kind <> 'NULL') THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (WHERE kind <> 'NULL') THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') FILTER (WHERE kind <> 'NULL') THEN 'boolean'
            ELSE 'string' END AS type,
       count(*) FILTER (WHERE kind <> 'NULL') AS filled
FROM kinds GROUP BY field
"""
