"""Reference SQL (DuckDB dialect) for the clickstream jobs.

Each constant states what a job returns over views named after the landed
tables; tests run it in DuckDB and compare with the Spark result.
"""

# Distinct action messages with their parse verdict.
PARSED_ACTIONS = r"""
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", line, broker_ts FROM action_feed
), split AS (
  SELECT *, regexp_replace(line, ',+$', '') AS t FROM msgs
), fields AS (
  SELECT *, CASE WHEN t = '' THEN 0 ELSE len(string_split(t, ',')) END AS nf,
         string_split(t, ',') AS f
  FROM split
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS p,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS s
  FROM fields
), verdict AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null'
                 WHEN nf < 4 THEN 'too_few_fields'
                 WHEN u IS NULL OR p IS NULL OR s IS NULL THEN 'bad_number' END AS reason
  FROM typed
)
SELECT topic, "partition", "offset", reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN u END AS user_id,
       CASE WHEN reason IS NULL THEN p END AS product_id,
       CASE WHEN reason IS NULL THEN to_timestamp(s) END AS event_ts,
       CASE WHEN reason IS NULL THEN f[4] END AS action,
       reason, broker_ts
FROM verdict
"""

VALID_ACTIONS = f"(SELECT * FROM ({PARSED_ACTIONS}) WHERE valid)"

# Events per product in every 10 s window sliding by 5 s.
SLIDING_COUNTS = f"""
SELECT to_timestamp((floor(epoch(event_ts) / 5) + k) * 5) AS window_end,
       product_id, count(*) AS action_times
FROM {VALID_ACTIONS} v, (VALUES (1), (2)) ks(k)
GROUP BY ALL
"""

RANK_BY_COUNT = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY window_end
              ORDER BY action_times DESC, product_id) - 1 AS INTEGER) AS rank_no
FROM ({SLIDING_COUNTS})
"""

RANK_BY_ID = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY product_id) - 1 AS INTEGER)
          AS rank_no
FROM ({SLIDING_COUNTS})
"""

HOT_PRODUCTS = f"SELECT * FROM ({RANK_BY_COUNT}) WHERE rank_no < 5"

LABEL_WINDOW_ROWS = f"""
SELECT *, strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS label
FROM ({SLIDING_COUNTS})
"""
