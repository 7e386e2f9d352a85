"""Reference SQL (DuckDB dialect) for the word-feed reports, used by the tests."""

# Words of a line split on single spaces, trailing empty tokens dropped.
WORDS = """
CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({WORDS}) AS word FROM word_feed) w GROUP BY word
"""

_MAIN_WORDS = f"""
SELECT unnest({WORDS}) AS word, floor(epoch(sent_at) / 3600) AS hour, "offset"
FROM word_feed WHERE channel = 'a'
"""

FOLD_HOURLY_WORD_COUNTS_SQL = f"""
SELECT word, count(*) + 5 * count(DISTINCT hour) AS n FROM ({_MAIN_WORDS}) w GROUP BY word
"""

COMBINE_HOURLY_WORD_COUNTS_SQL = f"""
SELECT word, count(*) + 4 * count(DISTINCT hour) AS n FROM ({_MAIN_WORDS}) w GROUP BY word
"""

COLLECT_MINUTE_BUCKETS_SQL = """
SELECT to_timestamp(floor(epoch(sent_at) / 60) * 60) AS minute,
       list_sort(list("offset")) AS offsets
FROM word_feed WHERE channel = 'a' GROUP BY 1
"""

ZIP_CHANNEL_LINES_BY_MINUTE_SQL = """
WITH m AS (SELECT channel, "offset", to_timestamp(floor(epoch(sent_at) / 60) * 60) AS minute
           FROM word_feed WHERE channel IN ('a', 'b')),
     r AS (SELECT channel, "offset", minute,
                  row_number() OVER (PARTITION BY channel, minute ORDER BY "offset") - 1 AS pos
           FROM m),
     a AS (SELECT minute, pos, "offset" AS a_offset FROM r WHERE channel = 'a'),
     b AS (SELECT minute, pos, "offset" AS b_offset FROM r WHERE channel = 'b')
SELECT coalesce(a.minute, b.minute) AS minute, coalesce(a.pos, b.pos) AS pos,
       coalesce(a_offset, 0) AS a_offset, coalesce(b_offset, 0) AS b_offset
FROM a FULL JOIN b ON a.minute = b.minute AND a.pos = b.pos
"""
