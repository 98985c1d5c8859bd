"""Reference SQL (DuckDB dialect) for the landed-file jobs."""

TEXT_LINES = "(SELECT path, line_no, line AS value FROM file_lines WHERE starts_with(path, 'text/'))"

# Raw tokens with Java split rules: trailing separator runs dropped, an empty
# line is one empty token, a separator-only line has none.
_SEP = "[^A-Za-z0-9_]+"
RAW_TOKENS = f"""
CASE WHEN value = '' THEN ['']
     WHEN regexp_replace(value, '{_SEP}$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(value, '{_SEP}$', ''), '{_SEP}') END
"""

READ_TEXT_LINES = f"SELECT * FROM {TEXT_LINES}"

WORD_COUNT = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(value), '{_SEP}')) AS word FROM {TEXT_LINES})
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_RAW = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({RAW_TOKENS}) AS word FROM {TEXT_LINES})
GROUP BY word
"""

_OCCURRENCES = f"""
(SELECT path, line_no, CAST(generate_subscripts(tok, 1) - 1 AS INTEGER) AS position,
        unnest(tok) AS word
 FROM (SELECT path, line_no, {RAW_TOKENS} AS tok FROM {TEXT_LINES}))
"""

_WORD_SET = "(SELECT line FROM file_lines WHERE path = 'stopwords/words.txt')"

KEEP_LISTED_WORDS = f"""
SELECT path, line_no, position, word, 1 AS one FROM {_OCCURRENCES}
WHERE word IN {_WORD_SET}
"""

DROP_STOP_WORDS = f"""
SELECT path, line_no, position, word, 1 AS one FROM {_OCCURRENCES}
WHERE word NOT IN {_WORD_SET}
"""

FILTER_LIKE = f"SELECT * FROM ({WORD_COUNT_RAW}) WHERE word LIKE 'F%'"

WORD_FREQUENCY_SQL = f"""
SELECT word, count(*) AS frequency FROM (SELECT unnest({RAW_TOKENS}) AS word FROM {TEXT_LINES})
GROUP BY word HAVING count(*) = 2
"""

OBSERVE_METRICS = WORD_COUNT_RAW

_SCORES = r"""
(SELECT *, CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS f
 FROM (SELECT path, line_no, line, rtrim(line, ',') AS t FROM file_lines
       WHERE starts_with(path, 'scores/')))
"""

_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

VALID_SCORES = f"""
(SELECT f[1] AS season, f[2] AS player, f[3] AS play_num,
        CAST(f[4] AS INTEGER) AS first_court, CAST(f[5] AS DOUBLE) AS time,
        CAST(f[6] AS DOUBLE) AS assists, CAST(f[7] AS DOUBLE) AS steals,
        CAST(f[8] AS DOUBLE) AS blocks, CAST(f[9] AS DOUBLE) AS scores
 FROM {_SCORES}
 WHERE len(f) >= 9 AND regexp_full_match(f[4], '[+-]?[0-9]+')
   AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
   AND regexp_full_match(f[5], {_DEC}) AND regexp_full_match(f[6], {_DEC})
   AND regexp_full_match(f[7], {_DEC}) AND regexp_full_match(f[8], {_DEC})
   AND regexp_full_match(f[9], {_DEC}))
"""

TOP_SCORERS = f"""
SELECT player, count(season) AS num FROM {VALID_SCORES}
GROUP BY player ORDER BY num DESC, player LIMIT 3
"""

UNION_TABLES = f"""
SELECT 't1' AS source, word, count FROM ({WORD_COUNT_RAW}) WHERE word LIKE 'F%'
UNION ALL
SELECT 't2', word, count(*) FROM (
  SELECT unnest({RAW_TOKENS}) AS word FROM (
    SELECT DISTINCT "partition", "offset", value FROM topic_log
    WHERE topic = 'word_lines' AND value IS NOT NULL))
GROUP BY word
"""

WORD_COUNTS_CELL_STORE = f"""
SELECT word AS row_key, 'cf' AS family, 'count' AS qualifier, CAST(count AS VARCHAR) AS value
FROM ({WORD_COUNT})
"""

# Typed score rows; equal to every score line when none is malformed (the
# strict read fails otherwise).
READ_CSV_STRICT = f"SELECT * FROM {VALID_SCORES}"
