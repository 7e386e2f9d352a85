"""Reference SQL (DuckDB dialect) for the web-log reports, used by the tests."""

# Fields of a log line split on single spaces with trailing empty fields dropped.
_FIELDS = """
SELECT line,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS f
FROM access_log
"""

_REQUESTS = f"""
SELECT f[1] AS ip,
       try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS request_time,
       f[6] AS method, f[7] AS url
FROM ({_FIELDS}) x
WHERE len(f) >= 7
  AND regexp_full_match(f[4], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
"""

REQUEST_PATHS_SQL = f"SELECT f[7] AS url FROM ({_FIELDS}) x WHERE len(f) >= 7"

HITS_BY_HOUR_SQL = f"""
SELECT substr(f[4], 12, 2) AS hour, count(*) AS hits
FROM ({_FIELDS}) x WHERE len(f) >= 4 AND length(f[4]) >= 13 GROUP BY 1
"""

PARSE_ACCESS_LOG_SQL = _REQUESTS

TOP_REQUEST_PATHS_SQL = f"""
SELECT url, hits, CAST(rn AS INTEGER) AS rn
FROM (SELECT url, count(*) AS hits, row_number() OVER (ORDER BY count(*) DESC, url) AS rn
      FROM ({REQUEST_PATHS_SQL}) u GROUP BY url) r
WHERE rn <= 10
"""

HITS_BY_DAY_AND_HOUR_SQL = f"""
SELECT CAST(request_time AS DATE) AS day, CAST(hour(request_time) AS INTEGER) AS hour,
       count(*) AS hits
FROM ({_REQUESTS}) r GROUP BY 1, 2
"""

SUM_OF_DAILY_PEAK_HITS_SQL = f"""
SELECT coalesce(CAST(sum(peak) AS DOUBLE), 0.0) AS total
FROM (SELECT day, max(hits) AS peak FROM ({HITS_BY_DAY_AND_HOUR_SQL}) h GROUP BY day) p
"""
