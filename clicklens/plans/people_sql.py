"""Reference SQL (DuckDB dialect) for the person and employee reports, used by the tests."""

GROUP_PEOPLE_BY_INITIAL_SQL = """
SELECT substring(name, 1, 1) AS initial, list_sort(list(name)) AS names
FROM person WHERE name IS NOT NULL AND name <> '' GROUP BY 1
"""

SORT_PEOPLE_BY_NAME_AGE_SQL = """
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, age ASC NULLS LAST, id) - 1 AS pos,
       id, name, age
FROM person
"""

GREET_PEOPLE_SQL = "SELECT id, 'hello:' || coalesce(name, 'null') AS greeting FROM person"

WRITE_PEOPLE_BY_AGE_PARITY_SQL = """
SELECT id, name, age, CAST(((coalesce(age, 0) % 2) + 2) % 2 AS INTEGER) AS bucket FROM person
"""
