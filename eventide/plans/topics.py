"""Jobs over the landed topic log: routing, text lines, records, metrics, relays.

Each job selects its topics (a filter pushed into the Parquet scan), keeps
one row per distinct message and works on whole columns with built-in
expressions. Jobs that store or send their result write under the session's shared
folder and return a scan of what they wrote; streaming jobs keep their
checkpoint beside their output, so a rerun with the same ``out_dir`` resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import java_string_hash
from eventide.functions.metrics import metric_json
from eventide.functions.text import word_tokens
from eventide.functions.timefmt import local_text
from eventide.operators import cells as cell_ops
from eventide.operators import metrics, ordered, records, sessions
from eventide.session import run_dir
from eventide.sinks.ledger import LedgerTable
from eventide.sinks.search import Post, deliver
from eventide.sinks.tables import write_table
from eventide.sources.tables import distinct_messages, read_table, topic_messages, topic_rows
from eventide.streaming.runner import distinct_stream_messages, is_folder, run_available, stream_table

SHANGHAI = "Asia/Shanghai"
METRIC_TOPICS = ["metrics", "metrics_archive"]


def _parsed(spark: SparkSession, base_dir: str, topics: list[str] | str, parser,
            key: list[str], valid_only: bool = False) -> DataFrame:
    """Parse landed rows, keep one per message identity, then filter on validity.

    Parsing before the de-duplication keeps the parse in one projection (with
    shared subexpressions); the validity filter sits above the aggregate on a
    materialised column, so it is never inlined into the scan.
    """
    parsed = distinct_messages(parser(topic_rows(spark, base_dir, topics)), key)
    return parsed.where(F.col("valid")) if valid_only else parsed


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct text-line messages with a value."""
    return topic_messages(spark, base_dir, "word_lines", ["value", "broker_ts"]).where(
        F.col("value").isNotNull())


# --- alerts -----------------------------------------------------------------

def alert_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts routed by type and split by recovery, one folder per branch, one pass."""
    routed = _parsed(spark, base_dir, "alerts", records.alert_branches,
                     ["partition", "offset"]).where(F.col("route").isNotNull())
    out = run_dir(spark, "alert_routing")
    return write_table(routed, f"{out}/alerts", partition_by=["route", "kind"])


def alert_relay_by_field(spark: SparkSession, base_dir: str, topic_field: str = "type",
                         tag_field: str = "recover", key_field: str = "host",
                         default_topic: str = "alerts_other", default_tag: str = "") -> DataFrame:
    """Alerts relayed to the topic, tag and key that their own fields name.

    A missing or null field gives its default, a missing key ``''``. Values
    that are no JSON object go to quarantine in the same pass.
    """
    def addressed(rows: DataFrame) -> DataFrame:
        alert = records.json_object(F.col("value"))
        spelled = records.json_object(records.numbers_as_text(F.col("value")))

        def text(field: str, default: str) -> F.Column:
            return F.coalesce(F.try_variant_get(spelled, f"$.{field}", "string"), F.lit(default))
        return rows.select("partition", "offset", text(topic_field, default_topic).alias("topic"),
                           text(tag_field, default_tag).alias("tag"), text(key_field, "").alias("key"),
                           F.col("value").alias("body"), alert.isNotNull().alias("valid"))

    relayed = _parsed(spark, base_dir, "alerts", addressed, ["partition", "offset"])
    out = run_dir(spark, "alert_relay_by_field")
    stored = write_table(relayed, f"{out}/outbound", partition_by=["valid"], mode="append")
    return stored.where("valid").drop("valid")


def alert_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each host was in trouble: alerts and recoveries joined into incidents."""
    alerts = _parsed(spark, base_dir, "alerts", records.alert_states, ["partition", "offset"])
    return sessions.alert_incidents(alerts.where("type is not null and host is not null"))


# --- text lines ---------------------------------------------------------------

def running_word_count(spark: SparkSession, base_dir: str,
                       segment_seconds: int = ordered.SEGMENT_SECONDS) -> DataFrame:
    """Running count of each word, one row per occurrence, in arrival order.

    Per-word order is split by receive minute, so a very common word is
    counted across many tasks and stitched with per-minute offsets.
    """
    occ = topic_messages(spark, base_dir, "word_lines", ["value", "broker_ts"]).select(
        "partition", "offset", "broker_ts",
        F.posexplode(word_tokens(F.col("value"))).alias("position", "word"))
    running = ordered.running_sum(
        occ, ["word"], ["broker_ts", "partition", "offset", "position"],
        ordered.time_segment("broker_ts", segment_seconds), None, "total")
    return running.select("partition", "offset", F.col("position").cast("int"), "word", "total")


def word_counts_hash_sync(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Streaming word counts upserted into the ``word_counts`` hash.

    The stream aggregates counts per word (update mode) and every micro-batch
    appends ``(word, count, batch_id)`` to the hash table; the hash's content
    is the count of the latest batch per word. A replayed batch rewrites the
    same counts under the same batch id, so replays never raise a count.
    """
    out = out_dir or run_dir(spark, "word_counts_hash_sync")
    lines = distinct_stream_messages(
        stream_table(spark, base_dir, "topic_log").where(F.col("topic") == "word_lines"))
    counts = (lines.select(F.explode(word_tokens(F.col("value"))).alias("word"))
              .groupBy("word").count())
    table = f"{out}/word_counts"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.select("word", F.col("count").cast("bigint"), F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").parquet(f"{table}/batch={batch_id}"))

    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/_checkpoint")
    stored = spark.read.schema("word string, count bigint, batch_id bigint").parquet(table)
    return stored.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def lines_to_cells_by_time(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Stream text lines into a cell table keyed by receive time and position."""
    out = out_dir or run_dir(spark, "lines_to_cells_by_time")
    table = f"{out}/cells"
    lines = distinct_stream_messages(
        stream_table(spark, base_dir, "topic_log").where(F.col("topic") == "word_lines"))
    cells = cell_ops.line_cells(lines, cell_ops.time_key())
    run_available(cells.writeStream.format("parquet").option("path", table), f"{out}/_checkpoint")
    return spark.read.schema("row_key string, family string, qualifier string, value string") \
        .parquet(table)


def lines_to_cells_by_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines as cells keyed by source partition and offset."""
    cells = cell_ops.line_cells(_lines(spark, base_dir), cell_ops.position_key())
    return write_table(cells, f"{run_dir(spark, 'lines_to_cells_by_sequence')}/cells")


def filter_by_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = topic_messages(spark, base_dir, "word_lines", ["value"])
    hashed = msgs.select("partition", "offset", java_string_hash(F.col("value")).alias("hash"),
                         "value")
    return hashed.where(F.col("hash") > 95)


def lines_daily_text(spark: SparkSession, base_dir: str,
                     max_records_per_file: int = 2_000_000) -> DataFrame:
    """Lines written verbatim into one text folder per Shanghai receive date.

    Files roll by record count (about 400 MB of typical lines per file).
    """
    out = f"{run_dir(spark, 'lines_daily_text')}/lines"
    dated = _lines(spark, base_dir).select(local_text(F.col("broker_ts"), "yyyy-MM-dd", SHANGHAI)
                                           .alias("dt"), F.col("value"))
    # No shuffle by day: every task writes its own files into each day's
    # folder, so one busy day is spread over all tasks.
    (dated.write.mode("overwrite").partitionBy("dt")
     .option("maxRecordsPerFile", max_records_per_file).text(out))
    back = spark.read.text(out, lineSep="\n")
    return back.select(F.col("dt").cast("string").alias("dt"), F.col("value").alias("line"))


def lines_rolling_text(spark: SparkSession, base_dir: str,
                       max_records_per_file: int = 5_000, out_dir: str | None = None) -> DataFrame:
    """Lines streamed into one folder of small rolling text files.

    The file sink's commit log makes the output exactly-once across
    restarts; files roll by record count (about 1 MB of typical lines).
    """
    out = out_dir or run_dir(spark, "lines_rolling_text")
    lines = distinct_stream_messages(
        stream_table(spark, base_dir, "topic_log").where(F.col("topic") == "word_lines"))
    text = lines.where(F.col("value").isNotNull()).select("value")
    run_available(text.writeStream.format("text").option("path", f"{out}/lines")
                  .option("maxRecordsPerFile", max_records_per_file), f"{out}/_checkpoint")
    # Only the line feed ends a line; a value with one in it reads back as two.
    return spark.read.text(f"{out}/lines", lineSep="\n").select(F.col("value").alias("line"))


def lines_topic_timestamped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines copied to topic ``lines_out`` keeping the source broker time."""
    msgs = topic_messages(spark, base_dir, "word_lines", ["value", "broker_ts"])
    out = msgs.select(F.col("partition").alias("source_partition"),
                      F.col("offset").alias("source_offset"), F.lit("lines_out").alias("topic"),
                      "value", F.col("broker_ts").alias("timestamp"))
    return write_table(out, f"{run_dir(spark, 'lines_topic_timestamped')}/outbound")


# --- students -----------------------------------------------------------------

STUDENT_ROW = "source_partition int, source_offset bigint, id bigint, name string, " \
              "password string, age int"


def sample_by_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students whose message text has an even Java string hash, parsed."""
    msgs = topic_messages(spark, base_dir, "student", ["value"])
    hashed = msgs.withColumn("hash", java_string_hash(F.col("value"))).where(
        F.col("hash") % 2 == 0)
    parsed = records.parse_students(hashed, carry=("hash",))
    return parsed.where("valid").select("source_partition", "source_offset", "hash", "id",
                                        "name", "password", "age")


def _student_stream_load(spark: SparkSession, base_dir: str, out: str,
                         trigger_seconds: int | None = None):
    table = LedgerTable(f"{out}/students")
    rejects = LedgerTable(f"{out}/rejects")
    msgs = distinct_stream_messages(
        stream_table(spark, base_dir, "topic_log").where(F.col("topic") == "student"))
    parsed = records.parse_students(msgs)

    def insert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.write_batch(batch.where("valid").select(*STUDENT_ROW_COLS), batch_id)
        rejects.write_batch(batch.where("not valid").select(
            "source_partition", "source_offset", "value"), batch_id)
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(insert)
    if trigger_seconds:
        # Live: one micro-batch, hence one insert, per window of processing time.
        query = (writer.option("checkpointLocation", f"{out}/_checkpoint")
                 .trigger(processingTime=f"{trigger_seconds} seconds").start())
        return table, out, query
    run_available(writer, f"{out}/_checkpoint")
    return table, out, None


STUDENT_ROW_COLS = [c.split()[0] for c in STUDENT_ROW.split(", ")]


def students_to_db_rows(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """One inserted row per parsed student message, exactly once per message."""
    table, _, _ = _student_stream_load(spark, base_dir, out_dir or run_dir(spark, "students_to_db_rows"))
    return table.read(spark, STUDENT_ROW + ", insert_time timestamp").select(*STUDENT_ROW_COLS)


def start_student_batches(spark: SparkSession, base_dir: str, out_dir: str, window_seconds: int = 60):
    """Insert what has landed once in each window of processing time, until stopped.

    A window without new messages makes no micro-batch, so it inserts nothing.
    Returns the table and the running query.
    """
    table, _, query = _student_stream_load(spark, base_dir, out_dir, window_seconds)
    return table, query


def students_to_db_batches(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Student rows inserted in one batch per minute: runs through the first window and stops.

    What has landed by then is that window's batch. With the same ``out_dir``,
    the next run inserts what has landed since.
    """
    table, query = start_student_batches(spark, base_dir, out_dir or run_dir(spark, "students_to_db_batches"))
    try:
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    return table.read(spark, STUDENT_ROW + ", insert_time timestamp").select(*STUDENT_ROW_COLS)


def student_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full scan of the loaded student table with name and password trimmed."""
    loaded = students_to_db_rows(spark, base_dir)
    return loaded.select("id", F.trim("name").alias("name"),
                         F.trim("password").alias("password"), "age")


# --- passages -----------------------------------------------------------------

def parse_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir, "passages", records.parse_passages,
                   ["partition", "offset"]).drop("broker_ts")


def passages_daily_parquet(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Passages streamed into daily Parquet folders, released per closed minute.

    The job keeps its own arrival-by-arrival watermark and the passages of
    still-open windows between micro-batches, checkpoints its source
    position, and commits each batch once (see ``eventide.streaming.passages``).
    """
    from eventide.streaming import passages as stream_job
    out = out_dir or run_dir(spark, "passages_daily_parquet")
    state = stream_job.start(spark, stream_job.passage_stream(
        spark, base_dir, glob="topic_log.parquet"), out)
    return stream_job.read_results(spark, state)


# --- transaction values ---------------------------------------------------------

def read_topic_with_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = topic_messages(spark, base_dir, "txn_values", ["msg_key", "value"])
    return msgs.select(
        records.json_integer(records.json_object(F.col("msg_key")), "$.seq").alias("seq"),
        records.value_field(F.col("value")).alias("value"),
        F.struct("topic", "partition", "offset").alias("metadata"))


def start_values_load(spark: SparkSession, messages: DataFrame, out_dir: str,
                      trigger: str | None = "10 seconds", before_commit=None):
    """Load transaction values from a message stream through a committed-batch ledger.

    Each micro-batch is staged and then committed with one ledger record; a
    failed batch stays invisible and is redone on restart, and a replayed
    batch that already committed is skipped. With ``trigger`` the query runs
    live, one batch per interval; with ``None`` it drains what is there and
    stops. ``before_commit(batch_id)`` runs between staging and commit.
    Returns the ledger table (and the running query when live).
    """
    table = LedgerTable(f"{out_dir}/values")
    values = distinct_stream_messages(messages.where(F.col("topic") == "txn_values"))
    rows = values.select(F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"),
                         records.value_field(F.col("value")).alias("value"))
    writer = rows.writeStream.foreachBatch(table.foreach_batch(before_commit=before_commit))
    if trigger is None:
        run_available(writer, f"{out_dir}/_checkpoint")
        return table, None
    query = (writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(processingTime=trigger).start())
    return table, query


def exactly_once_values_load(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Transaction values loaded exactly once; returns the committed rows."""
    table, _ = start_values_load(spark, stream_table(spark, base_dir, "topic_log"),
                                 out_dir or run_dir(spark, "exactly_once_values_load"), trigger=None)
    return table.read(spark, "source_partition int, source_offset bigint, value string, "
                             "insert_time timestamp")


def topic_once_relay(spark: SparkSession, base_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Transaction values relayed to ``txn_out`` exactly once across restarts.

    The message id is the source position, the stream de-duplicates landed
    copies, and the file sink commits each micro-batch once per checkpoint.
    """
    out = out_dir or run_dir(spark, "topic_once_relay")
    msgs = distinct_stream_messages(
        stream_table(spark, base_dir, "topic_log").where(F.col("topic") == "txn_values"))
    relay = msgs.select(F.concat_ws("-", "partition", "offset").alias("message_id"),
                        F.lit("txn_out").alias("topic"), "value")
    run_available(relay.writeStream.format("parquet").option("path", f"{out}/outbound"),
                  f"{out}/_checkpoint")
    return spark.read.schema("message_id string, topic string, value string").parquet(
        f"{out}/outbound")


# --- topic reads ------------------------------------------------------------------

def replay_from_timestamp(spark: SparkSession, base_dir: str,
                          start: str = "2026-03-05 00:00:00") -> DataFrame:
    from eventide.operators.messages import replay_from_timestamp as replay
    msgs = topic_messages(spark, base_dir, "metrics", ["value", "broker_ts"])
    return replay(msgs, start).select("partition", "offset", "value", "broker_ts")


def read_topic_pattern(spark: SparkSession, base_dir: str, pattern: str = "metrics.*") -> DataFrame:
    """Every topic whose whole name matches ``pattern``, as one message set."""
    log = read_table(spark, base_dir, "topic_log")
    picked = log.where(F.col("topic").rlike(f"^(?:{pattern})\\z"))
    return picked.select("topic", "partition", "offset", "value", "broker_ts").dropDuplicates(
        ["topic", "partition", "offset"])


def _start_offsets(spark: SparkSession, base_dir: str, topic: str, group: str | None) -> DataFrame:
    """(partition, start): the group's committed offset, or else the present end."""
    ends = (read_table(spark, base_dir, "topic_log").where(F.col("topic") == topic)
            .groupBy("partition").agg((F.max("offset") + 1).alias("end")))
    if group is None:
        return ends.withColumnRenamed("end", "start")
    committed = (read_table(spark, base_dir, "topic_positions")
                 .where((F.col("topic") == topic) & (F.col("consumer_group") == group))
                 .groupBy("partition").agg(F.max("committed_offset").alias("committed")))
    return ends.join(committed, "partition", "full").select(
        "partition", F.coalesce("committed", "end").alias("start"))


def read_topic_from_position(spark: SparkSession, base_dir: str, topic: str = "metrics",
                             position: str = "earliest", group: str = "metrics-loader",
                             out_dir: str | None = None) -> DataFrame:
    """Read a topic from earliest, latest or the group's committed position.

    The read is a checkpointed stream: ``earliest`` takes every message
    present, ``latest`` only later offsets, and ``group`` those from the
    committed offset on (latest where nothing was committed). The first run
    stores its start offsets in ``out_dir``, so a restart neither skips what
    landed during the stop nor reads anything again.
    """
    if position not in ("earliest", "latest", "group"):
        raise ValueError(f"unknown start position {position!r}")
    out = out_dir or run_dir(spark, "read_topic_from_position")
    msgs = distinct_stream_messages(
        stream_table(spark, base_dir, "topic_log").where(F.col("topic") == topic))
    if position != "earliest":
        schema = "partition int, start bigint"
        if not is_folder(spark, f"{out}/starts"):
            write_table(_start_offsets(spark, base_dir, topic, group if position == "group" else None),
                        f"{out}/starts")
        starts = spark.read.schema(schema).parquet(f"{out}/starts")
        # A partition without a start is new since the first run.
        msgs = msgs.join(starts, "partition", "left").where("start is null or offset >= start")
    run_available(msgs.select("partition", "offset", "value").writeStream.format("parquet")
                  .option("path", f"{out}/read"), f"{out}/_checkpoint")
    return spark.read.schema("partition int, offset bigint, value string").parquet(f"{out}/read")


# --- metrics ---------------------------------------------------------------------

def _decoded(spark: SparkSession, base_dir: str, topics: list[str]) -> DataFrame:
    return _parsed(spark, base_dir, topics, records.decode_metrics,
                   ["topic", "partition", "offset"]).drop("broker_ts")


def decode_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded metrics; undecodable messages land in a quarantine folder (same pass)."""
    decoded = _decoded(spark, base_dir, METRIC_TOPICS)
    out = run_dir(spark, "decode_metrics")
    stored = write_table(decoded.withColumn("value", F.when(~F.col("valid"), F.col("value"))),
                         f"{out}/metrics", partition_by=["valid"])
    return stored.select("topic", "partition", "offset", "valid", "name", "event_ts",
                         "fields", "tags")


def metrics_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly and daily figures of all metrics per host, so that old raw messages can go.

    Both levels are in one table with a folder each. Undecodable messages are
    put in quarantine by the pass that decodes.
    """
    decoded = decode_metrics(spark, base_dir)
    return write_table(metrics.rollup(decoded.where("valid")), f"{run_dir(spark, 'metrics_rollup')}/rollup",
                       partition_by=["level"])


def metric_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """An alert when a host runs short, and a recovery when it is well again."""
    from eventide.streaming import metric_alerts as stream_job
    feed = stream_table(spark, base_dir, "topic_log").where(F.col("topic") == "metrics")
    return stream_job.start(feed, out_dir or run_dir(spark, "metric_alerts"))


def _metric_body() -> F.Column:
    return metric_json(F.col("name"), F.col("event_ts"),
                       F.map_filter("fields", lambda k, v: v.isNotNull()),
                       F.map_filter("tags", lambda k, v: v.isNotNull()))


def metrics_topic_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid metrics of ``metrics`` re-encoded as JSON into ``metrics_out``.

    One pass writes the outbound messages (keyed by source position, so a
    rerun overwrites rather than duplicates) and the quarantine.
    """
    decoded = _decoded(spark, base_dir, ["metrics"])
    shaped = decoded.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit("metrics_out").alias("topic"),
        F.when(F.col("valid"), _metric_body()).alias("value"),
        F.when(~F.col("valid"), F.col("value")).alias("rejected"), "valid")
    out = run_dir(spark, "metrics_topic_relay")
    stored = write_table(shaped, f"{out}/outbound", partition_by=["valid"])
    return stored.where("valid").select("source_partition", "source_offset", "topic", "value")


def metric_documents(spark: SparkSession, base_dir: str, *carried: str, prefix: str = "metric") -> DataFrame:
    """Every valid metric as a document; its id is the source position, so a replay overwrites it."""
    return _decoded(spark, base_dir, METRIC_TOPICS).where("valid").select(
        *carried, F.concat(F.lit(prefix + "_"), F.col("name")).alias("index_name"),
        F.concat_ws("-", "topic", "partition", "offset").alias("doc_id"), _metric_body().alias("body"))


def metrics_search_index(spark: SparkSession, base_dir: str, post: Post | None = None) -> DataFrame:
    """Metric documents sent to per-name search indexes in bulk requests of 40.

    ``post`` sends one request (see ``eventide.sinks.search.send_bulk``, which
    retries rejected documents and fails the job where that doesn't help).
    Without it, finished requests are left in the outbox.
    """
    out = run_dir(spark, "metrics_search_index")
    docs = write_table(metric_documents(spark, base_dir), f"{out}/documents")
    deliver(docs, f"{out}/outbox", post)
    return docs


def metrics_queue_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid metrics appended to queue ``metrics_q`` with a position correlation id."""
    decoded = _decoded(spark, base_dir, ["metrics"]).where("valid")
    queued = decoded.select(F.lit("metrics_q").alias("queue"),
                            F.concat_ws("-", "topic", "partition", "offset").alias("correlation_id"),
                            _metric_body().alias("body"))
    return write_table(queued, f"{run_dir(spark, 'metrics_queue_relay')}/queue")


def _valid_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decoded(spark, base_dir, ["metrics"]).where("valid")


def watermark_bounded_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.bounded_lag_watermark(_valid_metrics(spark, base_dir))


def tumbling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.tumbling_sum(_valid_metrics(spark, base_dir))


def sliding_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.sliding_sum(_valid_metrics(spark, base_dir))


def count_window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.count_window_tumbling(_valid_metrics(spark, base_dir))


def count_window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.count_window_sliding(_valid_metrics(spark, base_dir))

