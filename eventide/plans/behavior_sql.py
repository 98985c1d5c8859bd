"""Reference SQL (DuckDB dialect) for the behaviour jobs.

Written the direct way (whole-key windows), which states the result
independently of the segmented plans the jobs use.
"""

from eventide.plans.clickstream_sql import PARSED_ACTIONS, VALID_ACTIONS

CODED = f"""(SELECT *, CAST(action AS INTEGER) AS code FROM {VALID_ACTIONS}
             WHERE action IN ('1', '2', '3'))"""

USER_HISTORY = f"""
SELECT user_id, product_id, count(*) AS times FROM {VALID_ACTIONS} GROUP BY ALL
"""

PRODUCT_HISTORY = f"""
SELECT product_id, user_id, count(*) AS times FROM {VALID_ACTIONS} GROUP BY ALL
"""

USER_PORTRAIT = f"""
WITH j AS (SELECT a.user_id, p.country, p.color, p.style
           FROM {VALID_ACTIONS} a JOIN products p USING (product_id))
SELECT user_id, dimension, value, count(*) AS times FROM (
  SELECT user_id, 'country' AS dimension, country AS value FROM j
  UNION ALL SELECT user_id, 'color', color FROM j
  UNION ALL SELECT user_id, 'style', style FROM j)
WHERE value IS NOT NULL GROUP BY ALL
"""

PRODUCT_PORTRAIT = f"""
WITH j AS (SELECT a.product_id, s.sex, s.age
           FROM {VALID_ACTIONS} a JOIN shoppers s USING (user_id)),
b AS (SELECT product_id,
        CASE sex WHEN '1' THEN 'man' WHEN '0' THEN 'woman' END AS sex_v,
        CASE WHEN regexp_full_match(age, '[0-9]+') THEN
          CASE WHEN CAST(age AS HUGEINT) BETWEEN 10 AND 59
               THEN CAST(CAST(floor(CAST(age AS HUGEINT) / 10) * 10 AS BIGINT) AS VARCHAR) || 's'
               ELSE '0s' END END AS age_v
      FROM j)
SELECT product_id, dimension, value, count(*) AS times FROM (
  SELECT product_id, 'sex' AS dimension, sex_v AS value FROM b
  UNION ALL SELECT product_id, 'age', age_v FROM b)
WHERE value IS NOT NULL GROUP BY ALL
"""

PORTRAIT_NORM = f"""
WITH p AS ({PRODUCT_PORTRAIT}),
c AS (SELECT product_id,
        CAST(coalesce(sum(times) FILTER (value = 'man'), 0) AS BIGINT) AS man,
        CAST(coalesce(sum(times) FILTER (value = 'woman'), 0) AS BIGINT) AS woman,
        CAST(coalesce(sum(times) FILTER (value = '10s'), 0) AS BIGINT) AS age_10,
        CAST(coalesce(sum(times) FILTER (value = '20s'), 0) AS BIGINT) AS age_20,
        CAST(coalesce(sum(times) FILTER (value = '30s'), 0) AS BIGINT) AS age_30,
        CAST(coalesce(sum(times) FILTER (value = '40s'), 0) AS BIGINT) AS age_40,
        CAST(coalesce(sum(times) FILTER (value = '50s'), 0) AS BIGINT) AS age_50,
        CAST(0 AS BIGINT) AS age_60
      FROM p GROUP BY product_id)
SELECT *, man*man + woman*woman + age_10*age_10 + age_20*age_20 + age_30*age_30
          + age_40*age_40 + age_50*age_50 + age_60*age_60 AS norm FROM c
"""

INTEREST_WEIGHTS = f"""
WITH o AS (
  SELECT *, lag(code) OVER w AS pc, lag(event_ts) OVER w AS pt FROM {CODED}
  WINDOW w AS (PARTITION BY user_id, product_id
               ORDER BY event_ts, broker_ts, topic, "partition", "offset"))
SELECT topic, "partition", "offset", user_id, product_id, event_ts, code AS action,
       CAST(CASE WHEN pc IS NOT NULL AND pc <> 3 AND epoch(event_ts) - epoch(pt) < 100
                      AND code > pc THEN code - pc ELSE 1 END AS INTEGER) AS weight
FROM o
"""

INTEREST_SCORES = f"""
SELECT user_id, product_id, CAST(sum(weight) AS BIGINT) AS interest, count(*) AS events
FROM ({INTEREST_WEIGHTS}) GROUP BY ALL
"""

WINDOW_REDUCE = f"""
SELECT user_id, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, count(*) AS events,
       CAST(sum(code) AS BIGINT) AS action_sum, count(DISTINCT product_id) AS products
FROM {CODED} GROUP BY ALL
"""

RUNNING_FOLD = f"""
SELECT topic, "partition", "offset", user_id, product_id,
       '1=' || string_agg(action, '=') OVER (
          PARTITION BY user_id, product_id
          ORDER BY event_ts, broker_ts, topic, "partition", "offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acc
FROM {VALID_ACTIONS}
"""

# The pairwise mean as a recursive walk over each key's ordered events.
RUNNING_REDUCE = f"""
WITH RECURSIVE o AS (
  SELECT topic, "partition", "offset", user_id, product_id, code,
         row_number() OVER (PARTITION BY user_id, product_id
                            ORDER BY event_ts, broker_ts, topic, "partition", "offset") AS rn
  FROM {CODED}),
r AS (
  SELECT topic, "partition", "offset", user_id, product_id, rn, CAST(code AS BIGINT) AS acc
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.topic, o."partition", o."offset", o.user_id, o.product_id, o.rn,
         CAST(trunc((r.acc + o.code) / 2) AS BIGINT)
  FROM r JOIN o ON o.user_id = r.user_id AND o.product_id = r.product_id AND o.rn = r.rn + 1)
SELECT topic, "partition", "offset", user_id, product_id, acc FROM r
"""

TO_RETRACT_STREAM = f"""
WITH r AS (
  SELECT user_id, code,
         row_number() OVER w AS change_no, sum(code) OVER w AS total
  FROM {CODED}
  WINDOW w AS (PARTITION BY user_id ORDER BY broker_ts, topic, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_id, change_no, true AS is_insert, CAST(total AS BIGINT) AS total FROM r
UNION ALL
SELECT user_id, change_no, false, CAST(total - code AS BIGINT) FROM r WHERE change_no > 1
"""

LATE_EVENTS = f"""
WITH a AS (
  SELECT topic, "partition", "offset", event_ts,
         max(event_ts) OVER (ORDER BY broker_ts, topic, "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM {VALID_ACTIONS}),
e AS (SELECT *, to_timestamp((floor(epoch(event_ts) / 5) + 1) * 5) AS e1,
             to_timestamp((floor(epoch(event_ts) / 5) + 2) * 5) AS e2 FROM a)
SELECT topic, "partition", "offset", event_ts, prior_max_ts,
       CAST(coalesce(CAST(e1 <= prior_max_ts AS INTEGER) + CAST(e2 <= prior_max_ts AS INTEGER), 0)
            AS INTEGER) AS late_windows,
       coalesce(CAST(e1 <= prior_max_ts AS INTEGER) + CAST(e2 <= prior_max_ts AS INTEGER), 0) = 0
         AS on_time
FROM e
"""

HOT_PRODUCTS_STREAM = f"""
WITH a AS (
  SELECT product_id, event_ts,
         max(event_ts) OVER (ORDER BY broker_ts, topic, "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM {VALID_ACTIONS}),
p AS (SELECT product_id, prior_max_ts,
             to_timestamp((floor(epoch(event_ts) / 5) + k) * 5) AS window_end
      FROM a, (VALUES (1), (2)) ks(k)),
c AS (SELECT window_end, product_id, count(*) AS action_times FROM p
      WHERE (prior_max_ts IS NULL OR window_end > prior_max_ts)
        AND window_end <= (SELECT max(event_ts) FROM {VALID_ACTIONS})
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_end
                  ORDER BY action_times DESC, product_id) - 1 AS INTEGER) AS rank_no FROM c)
SELECT * FROM r WHERE rank_no < 5
"""

UNION_STREAMS_SQL = f"""
WITH t AS (SELECT topic, "partition", "offset", user_id, product_id,
                  CASE WHEN regexp_full_match(action, '[+-]?[0-9]+')
                       THEN TRY_CAST(action AS INTEGER) END AS amount
           FROM {VALID_ACTIONS})
SELECT * FROM t WHERE topic = 'user_actions' AND amount > 2
UNION ALL
SELECT * FROM t WHERE topic = 'user_actions_v2' AND amount < 2
"""

ACTION_LOG_TO_CELLS = f"""
WITH k AS (
  SELECT CAST(user_id AS VARCHAR) || '_' || CAST(product_id AS VARCHAR) || '_'
           || CAST(CAST(floor(epoch(event_ts)) AS BIGINT) AS VARCHAR) AS row_key,
         user_id, product_id, CAST(floor(epoch(event_ts)) AS BIGINT) AS sec, action,
         row_number() OVER (PARTITION BY user_id, product_id, CAST(floor(epoch(event_ts)) AS BIGINT)
                            ORDER BY broker_ts DESC, "offset" DESC) AS rn
  FROM {VALID_ACTIONS}),
l AS (SELECT * FROM k WHERE rn = 1)
SELECT row_key, 'log' AS family, 'userid' AS qualifier, CAST(user_id AS VARCHAR) AS value FROM l
UNION ALL SELECT row_key, 'log', 'productid', CAST(product_id AS VARCHAR) FROM l
UNION ALL SELECT row_key, 'log', 'time', CAST(sec AS VARCHAR) FROM l
UNION ALL SELECT row_key, 'log', 'action', action FROM l
"""


PRODUCT_ACTION_FUNNEL = f"""
SELECT product_id, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
       count(*) FILTER (code = 1) AS views, count(*) FILTER (code = 2) AS shares,
       count(*) FILTER (code = 3) AS buys,
       CASE WHEN count(*) FILTER (code = 1) > 0
            THEN count(*) FILTER (code = 3) / count(*) FILTER (code = 1) END AS buy_rate
FROM {CODED} GROUP BY ALL
"""

SHOPPER_TOP_INTERESTS = f"""
SELECT user_id, CAST(rn - 1 AS INTEGER) AS rank_no, product_id, interest, events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY interest DESC, events DESC, product_id) AS rn
  FROM ({INTEREST_SCORES}))
WHERE rn <= 3
"""

QUARANTINE_SUMMARY = f"""
SELECT topic, date_trunc('hour', broker_ts) AS hour, reason, count(*) AS lines
FROM ({PARSED_ACTIONS}) WHERE NOT valid GROUP BY ALL
"""


SHOPPER_SESSIONS = f"""
WITH a AS (SELECT *, coalesce(event_ts - lag(event_ts) OVER w >= INTERVAL 30 MINUTE, true) AS opens
           FROM {VALID_ACTIONS} WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
b AS (SELECT *, count(*) FILTER (WHERE opens) OVER (
        PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS visit FROM a)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
       count(DISTINCT product_id) AS products, count(*) FILTER (WHERE action = '3') AS buys
FROM b GROUP BY user_id, visit
"""

RECOMMEND_PRODUCTS = f"""
WITH seen AS ({USER_HISTORY}), likes AS ({USER_PORTRAIT}),
uses AS (SELECT product_id, sum(times) AS uses FROM seen GROUP BY ALL),
fit AS (SELECT user_id, product_id, sum(times) AS match FROM likes JOIN (
          SELECT product_id, 'country' AS dimension, country AS value FROM products
          UNION ALL SELECT product_id, 'color', color FROM products
          UNION ALL SELECT product_id, 'style', style FROM products) USING (dimension, value) GROUP BY ALL)
SELECT user_id, product_id, CAST(match AS BIGINT) AS match, CAST(row_number() OVER (
         PARTITION BY user_id ORDER BY match DESC, coalesce(uses, 0) DESC, product_id) - 1 AS INTEGER) AS rank_no
FROM fit ANTI JOIN seen USING (user_id, product_id) LEFT JOIN uses USING (product_id)
QUALIFY rank_no < 5
"""
