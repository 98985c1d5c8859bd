"""Reference SQL (DuckDB dialect) for the topic-log, queue and store jobs."""

_SEP = "[^A-Za-z0-9_]+"


def _distinct(topic_filter: str, cols: str = '"partition", "offset", value, broker_ts') -> str:
    return f"(SELECT DISTINCT topic, {cols} FROM topic_log WHERE {topic_filter})"


LINES = _distinct("topic = 'word_lines'")

# JSON object values as DuckDB JSON (null for anything else).
def _json(src: str, col: str = "value") -> str:
    return (f"(SELECT *, CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
            f"THEN CAST({col} AS JSON) END AS j FROM {src})")


ALERT_RELAY_BY_FIELD = f"""
SELECT "partition", "offset", coalesce(json_extract_string(j, '$.type'), 'alerts_other') AS topic,
       coalesce(json_extract_string(j, '$.recover'), '') AS tag,
       coalesce(json_extract_string(j, '$.host'), '') AS key, value AS body
FROM {_json(_distinct("topic = 'alerts'"))} WHERE j IS NOT NULL
"""

ALERT_ROUTING = f"""
SELECT "partition", "offset", json_extract_string(j, '$.type') AS type,
       CASE json_extract_string(j, '$.type') WHEN 'MIDDLEWARE' THEN 1 WHEN 'HEALTH_CHECK' THEN 2
            WHEN 'DOCKER' THEN 3 END AS route,
       coalesce(CASE WHEN json_type(j, '$.recover') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$.recover') AS BOOLEAN) END, false) AS recover,
       CASE WHEN coalesce(CASE WHEN json_type(j, '$.recover') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$.recover') AS BOOLEAN) END, false)
            THEN 'recovery' ELSE 'alert' END AS kind
FROM {_json(_distinct("topic = 'alerts'"))}
WHERE json_type(j, '$.type') = 'VARCHAR'
  AND json_extract_string(j, '$.type') IN ('MIDDLEWARE', 'HEALTH_CHECK', 'DOCKER')
"""

ALERT_INCIDENTS = f"""
WITH a AS (
  SELECT json_extract_string(j, '$.type') AS type, json_extract_string(j, '$.host') AS host,
         broker_ts, "partition" AS p, "offset" AS o,
         coalesce(json_type(j, '$.recover') = 'BOOLEAN' AND CAST(json_extract(j, '$.recover') AS BOOLEAN), false) AS rec
  FROM {_json(_distinct("topic = 'alerts'"))}
  WHERE json_type(j, '$.type') = 'VARCHAR' AND json_type(j, '$.host') = 'VARCHAR'),
b AS (SELECT *, coalesce(NOT lag(rec) OVER w, false) AS is_open FROM a
      WINDOW w AS (PARTITION BY type, host ORDER BY broker_ts, p, o)),
c AS (SELECT *, count(*) FILTER (WHERE NOT rec AND NOT is_open) OVER (
        PARTITION BY type, host ORDER BY broker_ts, p, o) AS incident_no
      FROM b WHERE is_open OR NOT rec)
SELECT type, host, incident_no, min(broker_ts) FILTER (WHERE NOT rec) AS opened_at,
       count(*) FILTER (WHERE NOT rec) AS alerts, max(broker_ts) FILTER (WHERE rec) AS recovered_at
FROM c GROUP BY ALL
"""

_WORDS = f"""
(SELECT "partition", "offset", broker_ts, CAST(generate_subscripts(tok, 1) - 1 AS INTEGER) AS position,
        unnest(tok) AS word
 FROM (SELECT *, list_filter(regexp_split_to_array(lower(value), '{_SEP}'), lambda x: x <> '') AS tok
       FROM {LINES}))
"""

RUNNING_WORD_COUNT = f"""
SELECT "partition", "offset", position, word,
       count(*) OVER (PARTITION BY word ORDER BY broker_ts, "partition", "offset", position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM {_WORDS}
"""

WORD_COUNTS_HASH_SYNC = f"SELECT word, count(*) AS count FROM {_WORDS} GROUP BY word"

LINES_TO_CELLS_BY_TIME = f"""
SELECT CAST(epoch_us(broker_ts) // 1000 AS VARCHAR) || '_' || CAST("partition" AS VARCHAR) || '_'
         || CAST("offset" AS VARCHAR) AS row_key, 'cf' AS family, 'line' AS qualifier, value
FROM {LINES} WHERE value IS NOT NULL
"""

LINES_TO_CELLS_BY_SEQUENCE = f"""
SELECT CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS row_key,
       'cf' AS family, 'line' AS qualifier, value
FROM {LINES} WHERE value IS NOT NULL
"""

LINES_DAILY_TEXT = f"""
SELECT strftime(broker_ts AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d') AS dt, value AS line
FROM {LINES} WHERE value IS NOT NULL
"""

LINES_ROLLING_TEXT = f"SELECT value AS line FROM {LINES} WHERE value IS NOT NULL"

LINES_TOPIC_TIMESTAMPED = f"""
SELECT "partition" AS source_partition, "offset" AS source_offset, 'lines_out' AS topic, value,
       broker_ts AS timestamp
FROM {LINES}
"""

_TXN = _distinct("topic = 'txn_values'", '"partition", "offset", msg_key, value')


def _field_text(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') NOT IN ('NULL') "
            f"THEN json_extract_string({j}, '{path}') END")


TOPIC_ONCE_RELAY = f"""
SELECT CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS message_id,
       'txn_out' AS topic, value FROM {_TXN}
"""

READ_TOPIC_WITH_METADATA = f"""
SELECT CASE WHEN json_valid(msg_key) AND json_type(msg_key) = 'OBJECT'
             AND json_type(msg_key, '$.seq') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(msg_key, '$.seq') AS BIGINT) END AS seq,
       {_field_text('j', '$.value')} AS value,
       {{'topic': topic, 'partition': "partition", 'offset': "offset"}} AS metadata
FROM {_json(_TXN)}
"""

EXACTLY_ONCE_VALUES_LOAD = f"""
SELECT "partition" AS source_partition, "offset" AS source_offset,
       {_field_text('j', '$.value')} AS value
FROM {_json(_TXN)}
"""

_METRICS = _distinct("topic = 'metrics'", '"partition", "offset", value, broker_ts')

REPLAY_FROM_TIMESTAMP = f"""
WITH s AS (SELECT "partition", min("offset") AS start FROM {_METRICS}
           WHERE broker_ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL)
SELECT m."partition", m."offset", m.value, m.broker_ts FROM {_METRICS} m
JOIN s ON m."partition" = s."partition" AND m."offset" >= s.start
"""

READ_TOPIC_PATTERN = f"""
SELECT topic, "partition", "offset", value, broker_ts
FROM {_distinct("regexp_full_match(topic, 'metrics.*')")}
"""

READ_TOPIC_FROM_POSITION = f'SELECT "partition", "offset", value FROM {_METRICS}'

_PASSAGES = _distinct("topic = 'passages'")

PARSED_PASSAGES = f"""
(SELECT "partition", "offset", broker_ts, p_time IS NOT NULL AND regexp_full_match(p_time, '[0-9]+')
          AS valid, plate, p_time
 FROM (SELECT *, coalesce({_field_text('j', '$.plateNo')}, {_field_text('j', '$.plate_no')}) AS plate,
              coalesce({_field_text('j', '$.passingTime')}, {_field_text('j', '$.passing_time')})
                AS p_time
       FROM {_json(_PASSAGES)}))
"""

PARSE_PASSAGES = f"""
SELECT "partition", "offset", valid, CASE WHEN valid THEN plate END AS plate_no,
       CASE WHEN valid THEN make_timestamp(CAST(p_time AS BIGINT) * 1000) END AS passing_ts
FROM {PARSED_PASSAGES}
"""

PASSAGES_DAILY_PARQUET = f"""
WITH v AS (SELECT "partition", "offset", broker_ts, plate AS plate_no,
                  make_timestamp(CAST(p_time AS BIGINT) * 1000) AS passing_ts
           FROM {PARSED_PASSAGES} WHERE valid),
a AS (SELECT *, max(passing_ts) OVER (ORDER BY broker_ts, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
             make_timestamp(CAST((floor(epoch_us(passing_ts) / 60000000) + 1) * 60000000 AS BIGINT))
               AS wend
      FROM v)
SELECT "partition", "offset", plate_no, passing_ts,
       strftime(timezone('Asia/Shanghai', CAST(passing_ts AS TIMESTAMP) AT TIME ZONE 'UTC'),
                '%Y-%m-%d') AS dt
FROM a WHERE (prior IS NULL OR wend > prior) AND wend <= (SELECT max(passing_ts) FROM v)
"""

_STUDENTS = f"""
(SELECT "partition" AS source_partition, "offset" AS source_offset, value,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
        {_field_text('j', '$.name')} AS name, {_field_text('j', '$.password')} AS password,
        CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(json_extract(j, '$.age') AS INTEGER)
             WHEN json_type(j, '$.age') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(j, '$.age'), '[0-9]+')
               THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age
 FROM {_json(_distinct("topic = 'student'"))})
"""

STUDENTS_TO_DB_ROWS = f"""
SELECT source_partition, source_offset, id, name, password, age FROM {_STUDENTS}
WHERE id IS NOT NULL
"""

STUDENT_TABLE_SCAN = f"""
SELECT id, trim(name) AS name, trim(password) AS password, age FROM {_STUDENTS}
WHERE id IS NOT NULL
"""

_DECODED = f"""
(SELECT topic, "partition", "offset",
        json_type(j, '$.name') = 'VARCHAR' AS has_name,
        CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
               THEN CAST(json_extract(j, '$.timestamp') AS BIGINT)
             WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]+')
               THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ms,
        j
 FROM {_json(_distinct("topic IN ('metrics', 'metrics_archive')"))})
"""

DECODED_METRICS = f"""
SELECT topic, "partition", "offset", coalesce(has_name AND ms IS NOT NULL, false) AS valid,
       CASE WHEN has_name AND ms IS NOT NULL THEN json_extract_string(j, '$.name') END AS name,
       CASE WHEN has_name AND ms IS NOT NULL THEN make_timestamp(ms * 1000) END AS event_ts,
       CASE WHEN has_name AND ms IS NOT NULL THEN
         coalesce(CAST(json_extract(j, '$.fields') AS MAP(VARCHAR, DOUBLE)), MAP {{}}) END AS fields,
       CASE WHEN has_name AND ms IS NOT NULL THEN
         coalesce(CAST(json_extract(j, '$.tags') AS MAP(VARCHAR, VARCHAR)), MAP {{}}) END AS tags
FROM {_DECODED}
"""

_VALID_METRICS = f"(SELECT * FROM ({DECODED_METRICS}) WHERE valid AND topic = 'metrics')"

# Without the percentiles, which may differ within their error.
METRICS_ROLLUP = f"""
SELECT name, host_ip, field, level, date_trunc(level, event_ts) AS window_start,
       count(*) AS n, min(v) AS low, max(v) AS high, avg(v) AS mean
FROM (SELECT name, tags['host_ip'] AS host_ip, event_ts, unnest(map_keys(fields)) AS field,
             unnest(map_values(fields)) AS v FROM ({DECODED_METRICS}) WHERE valid),
     (VALUES ('hour'), ('day')) levels(level)
WHERE v IS NOT NULL GROUP BY ALL
"""

# A telling reading changes a series if the telling one before it said otherwise.
METRIC_ALERTS = f"""
SELECT * EXCLUDE (broker_ts, newest, before) FROM (
  SELECT *, lag(recover, 1, true) OVER w AS before FROM (
    SELECT *, used_percent < 80 AS recover, FROM (
      SELECT m."partition", m."offset", name, tags['host_ip'] AS host_ip, event_ts, broker_ts,
             fields['used_percent'] AS used_percent,
             max(event_ts) OVER (PARTITION BY name, tags['host_ip'] ORDER BY broker_ts, m."partition", m."offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM {_VALID_METRICS} m JOIN {_METRICS} raw ON m."partition" = raw."partition" AND m."offset" = raw."offset"
      WHERE fields['used_percent'] IS NOT NULL)
    WHERE (newest IS NULL OR event_ts > newest) AND (used_percent >= 90 OR used_percent < 80))
  WINDOW w AS (PARTITION BY name, host_ip ORDER BY broker_ts, "partition", "offset"))
WHERE recover <> before
"""

TUMBLING_SUM = f"""
SELECT name, tags['host_ip'] AS host_ip, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
       CAST(sum(CAST(fields['used'] AS BIGINT)) AS BIGINT) AS used_sum, count(*) AS n
FROM {_VALID_METRICS} GROUP BY ALL
"""

SLIDING_SUM = f"""
SELECT name, tags['host_ip'] AS host_ip,
       make_timestamp(CAST((floor(epoch_us(event_ts) / 30000000) + k) * 30000000 AS BIGINT))
         AS window_end,
       CAST(sum(CAST(fields['used'] AS BIGINT)) AS BIGINT) AS used_sum, count(*) AS n
FROM {_VALID_METRICS}, (VALUES (1), (2)) ks(k) GROUP BY ALL
"""

WATERMARK_BOUNDED_LAG = f"""
SELECT "partition", "offset", event_ts,
       max(event_ts) OVER w AS running_max_ts, max(event_ts) OVER w AS clamped_ts,
       max(event_ts) OVER w - INTERVAL 5 SECOND AS watermark
FROM {_VALID_METRICS}
WINDOW w AS (PARTITION BY "partition" ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_HOST_ROWS = f"""
(SELECT tags['host_ip'] AS host_ip, event_ts, CAST(fields['used'] AS BIGINT) AS used,
        row_number() OVER (PARTITION BY tags['host_ip'] ORDER BY event_ts, "partition", "offset")
          AS rn
 FROM {_VALID_METRICS} WHERE name = 'mem' AND fields['used'] IS NOT NULL)
"""

COUNT_WINDOW_TUMBLING = f"""
SELECT host_ip, CAST((rn - 1) // 100 + 1 AS BIGINT) AS block_no,
       CAST(sum(used) AS BIGINT) AS used_sum, arg_max(event_ts, rn) AS last_ts
FROM {_HOST_ROWS} GROUP BY ALL HAVING count(*) = 100
"""

COUNT_WINDOW_SLIDING = f"""
SELECT host_ip, rn AS row_no, CAST(s AS BIGINT) AS used_sum, CAST(c AS BIGINT) AS rows_in_window
FROM (SELECT host_ip, rn,
             sum(used) OVER (PARTITION BY host_ip ORDER BY rn
                             ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS s,
             count(*) OVER (PARTITION BY host_ip ORDER BY rn
                            ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS c
      FROM {_HOST_ROWS})
WHERE rn % 10 = 0
"""

_ADDRESS = "(SELECT * FROM mq_messages WHERE topic = 'address')"
_LAST_WORD = ("CASE WHEN regexp_replace(body, '[ \\t\\n\\r]+$', '') <> '' THEN "
              "list_last(regexp_split_to_array(regexp_replace(body, '[ \\t\\n\\r]+$', ''), "
              "'[ \\t\\n\\r]+')) END")

READ_TAGGED_TOPIC = f"""
SELECT queue_id, queue_offset, msg_keys AS id, body AS address, born_ts AS event_ts
FROM {_ADDRESS} WHERE tags = 'TagA'
"""

EXTRACT_PROVINCE = f"""
SELECT queue_id, queue_offset, redelivered, msg_keys AS id, {_LAST_WORD} AS province
FROM {_ADDRESS}
"""

PROVINCE_TAGGED_RELAY = f"""
SELECT queue_id, queue_offset, 'province' AS topic, '' AS tag, coalesce(msg_keys, '') AS key,
       {_LAST_WORD} AS body, born_ts AS event_ts
FROM {_ADDRESS}
"""

DELAY_MESSAGES = f"""
SELECT queue_id, queue_offset, CAST(lvl AS INTEGER) AS level, CAST(d AS BIGINT) AS delay_seconds,
       store_ts + to_seconds(d) AS deliver_at
FROM (SELECT *, least(greatest(coalesce(delay_level, 0), 0), 18) AS lvl,
             [0, 1, 5, 10, 30, 60, 120, 180, 240, 300, 360, 420, 480, 540, 600, 1200, 1800, 3600,
              7200][least(greatest(coalesce(delay_level, 0), 0), 18) + 1] AS d
      FROM {_ADDRESS})
"""

QUEUE_DEDUP_READ = """
SELECT queue_id, queue_offset, correlation_id, body, store_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY correlation_id
             ORDER BY store_ts, queue_id, queue_offset, redelivered) AS rn
  FROM mq_messages WHERE topic = 'metric_queue')
WHERE correlation_id IS NULL OR rn = 1
"""

REPLAY_FROM_OFFSETS = """
WITH s AS (SELECT topic, queue_id, max(committed_offset) AS start FROM consumer_offsets
           WHERE consumer_group = 'audit' AND committed_offset IS NOT NULL GROUP BY ALL)
SELECT m.topic, m.queue_id, m.queue_offset, m.body, m.redelivered
FROM mq_messages m JOIN s ON m.topic = s.topic AND m.queue_id = s.queue_id
WHERE m.queue_offset >= s.start
"""

INCREMENTAL_READ = """
WITH q AS (SELECT queue_id, max(queue_offset) AS last FROM mq_messages WHERE topic = 'address'
           GROUP BY ALL),
o AS (SELECT queue_id, max(restored_offset) AS r, max(committed_offset) AS c FROM consumer_offsets
      WHERE consumer_group = 'province-relay' AND topic = 'address' GROUP BY ALL),
s AS (SELECT q.queue_id, coalesce(o.r, o.c, q.last + 1) AS start FROM q LEFT JOIN o USING (queue_id))
SELECT m.queue_id, m.queue_offset, m.msg_keys, m.body, m.born_ts
FROM mq_messages m JOIN s USING (queue_id)
WHERE m.topic = 'address' AND m.queue_offset >= s.start
"""

SCAN_CELLS_COLUMN = """
SELECT row_key, arg_max(value, version) AS value FROM cell_versions
WHERE table_name = 'user_profile' AND family = 'info' AND qualifier = 'name' GROUP BY row_key
"""

FILTER_PREFIX = f"SELECT * FROM ({SCAN_CELLS_COLUMN}) WHERE starts_with(value, 'Ka')"

SCAN_CELLS_RANGE = """
SELECT row_key, coalesce(string_agg(value, ',' ORDER BY qualifier), '') AS csv FROM (
  SELECT row_key, qualifier, arg_max(value, version) AS value FROM cell_versions
  WHERE table_name = 'user_profile' AND family = 'info' AND row_key >= '1001' AND row_key < '1004'
  GROUP BY ALL)
GROUP BY row_key
"""

PREVIOUS_DAY_KEY_EXPORT = """
SELECT 'imei_user_' || "user" AS key, max(name) AS value, -1 AS expire, true AS global
FROM daily_names
WHERE dt = '20260305' AND "user" IS NOT NULL AND name IS NOT NULL
  AND length("user") >= 5 AND length(name) >= 5
  AND NOT starts_with("user", '-') AND NOT starts_with("user", '$')
  AND NOT starts_with(name, '-') AND NOT starts_with(name, '$')
GROUP BY 1
"""

PROJECT_RENAME = "SELECT country AS origin, product_id AS id, color AS c FROM products"

REVENUE_BY_CUSTOMER = """
SELECT c.c_custkey AS c_id, c.c_name, sum(o.o_totalprice) AS rev_sum
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE n.n_name = 'NATION_6'
GROUP BY ALL
"""

_CLEAN = "map_from_entries(list_filter(map_entries({m}), lambda e: e.value IS NOT NULL))"
_BODY = ("json_object('name', name, 'timestamp', epoch_us(event_ts) // 1000, 'fields', "
         + _CLEAN.format(m="fields") + ", 'tags', " + _CLEAN.format(m="tags") + ")")

METRICS_TOPIC_RELAY = f"""
SELECT "partition" AS source_partition, "offset" AS source_offset, 'metrics_out' AS topic,
       {_BODY} AS value
FROM {_VALID_METRICS}
"""

METRICS_SEARCH_INDEX = f"""
SELECT 'metric_' || name AS index_name,
       topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS doc_id,
       {_BODY} AS body
FROM ({DECODED_METRICS}) WHERE valid
"""

METRICS_QUEUE_RELAY = f"""
SELECT 'metrics_q' AS queue,
       topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR)
         AS correlation_id,
       {_BODY} AS body
FROM {_VALID_METRICS}
"""

METRICS_RESUME_LOAD = f"""
SELECT d.* FROM ({DECODED_METRICS}) d JOIN topic_positions p USING (topic, "partition")
WHERE p.consumer_group = 'metrics-loader' AND d."offset" >= p.committed_offset
"""

SEARCH_INDEX_REPAIR = f"""
WITH r AS (SELECT DISTINCT * FROM index_responses),
a AS (SELECT topic || '-' || "partition" || '-' || "offset" AS doc_id, count(*) AS attempts,
             coalesce(bool_or(status BETWEEN 200 AND 299), false) AS ok,
             last(coalesce(list_contains(error_types, 'rejected_execution_exception'), false) ORDER BY attempt) AS busy
      FROM r GROUP BY ALL)
SELECT doc_id, index_name, coalesce(attempts, 0) AS attempts,
       CASE WHEN attempts IS NULL THEN 'unsent' WHEN busy THEN 'retry' ELSE 'failed' END AS route
FROM ({METRICS_SEARCH_INDEX}) LEFT JOIN a USING (doc_id) WHERE ok IS NOT TRUE
"""
