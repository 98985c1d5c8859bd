"""Streaming jobs across several micro-batches, stops and restarts."""

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators import action_log
from eventide.plans import behavior_sql as BS
from eventide.sinks.ledger import LedgerTable
from eventide.streaming import hot_products as stream_job
from tests.compare import assert_same


def _split_feed(sf_dir: str, folder: str, parts: int) -> list[str]:
    """Write the action feed as ``parts`` files in arrival (broker time) order."""
    table = pq.read_table(os.path.join(sf_dir, "action_feed.parquet"))
    table = table.sort_by([("broker_ts", "ascending"), ("topic", "ascending"),
                           ("partition", "ascending"), ("offset", "ascending")])
    ts = pc.cast(table["broker_ts"], "int64").to_pylist()
    cuts = [ts[len(ts) * i // parts] for i in range(1, parts)]
    bounds = [None] + cuts + [None]
    names = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        mask = [(lo is None or t >= lo) and (hi is None or t < hi) for t in ts]
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), name)
        names.append(name)
    return names


def test_hot_products_stream_survives_restart(spark, sf_dir, duck):
    src = tempfile.mkdtemp(prefix="feed-")
    staging = tempfile.mkdtemp(prefix="feed-staging-")
    out = tempfile.mkdtemp(prefix="hot-stream-")
    files = _split_feed(sf_dir, staging, 4)
    # First run sees two files, then the job stops.
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    stream_job.start(spark, stream_job.valid_action_stream(spark, src, 1), out)
    first = stream_job.HotProductsState(out).read_results(spark).count()
    assert first > 0
    # More files land; the restarted job resumes from its checkpoint.
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    state = stream_job.start(spark, stream_job.valid_action_stream(spark, src, 1), out)
    result = state.read_results(spark)
    assert assert_same(result, duck, BS.HOT_PRODUCTS_STREAM) > first
    # Running again with nothing new changes nothing.
    stream_job.start(spark, stream_job.valid_action_stream(spark, src, 1), out)
    assert state.read_results(spark).count() == result.count()


def test_hot_products_stream_parses_each_line_once(spark, tmp_path, monkeypatch):
    # Made-up clicks: one landed twice, lines that are no clicks, and one that closes the windows.
    lines = ["1,7,1772409963,2", "1,7,1772409963,2", "2,7,1772409964,1", None, "", "x,7,1772409964,1", "3,8,1772409999,1"]
    rows = [("user_actions", 0, max(i, 1), None, line, dt.datetime(2026, 3, 2, 0, 0, i)) for i, line in enumerate(lines)]
    rows[0] = (*rows[0][:5], rows[1][5])
    (spark.createDataFrame(rows, "topic string, partition int, offset long, msg_key string, line string, broker_ts timestamp")
     .coalesce(1).write.parquet(str(tmp_path / "landed")))
    parsed, parse = spark.sparkContext.accumulator(0), action_log.parse_actions

    @F.udf("string")
    def counted(line):
        parsed.add(1)
        return line

    monkeypatch.setattr(action_log, "parse_actions", lambda feed: parse(feed.withColumn("line", counted("line"))))
    actions = stream_job.valid_action_stream(spark, str(tmp_path / "landed"))
    state = stream_job.start(spark, actions, str(tmp_path / "out"))
    found = {(r["window_end"].second, r["product_id"], r["action_times"], r["rank_no"]) for r in state.read_results(spark).collect()}
    assert found == {(5, 7, 2, 0), (10, 7, 2, 0)}
    assert parsed.value == len(lines)


def test_ledger_hides_failed_batch_and_publishes_once(spark):
    table = LedgerTable(tempfile.mkdtemp(prefix="ledger-"))
    rows = spark.createDataFrame([(i, str(i)) for i in range(1, 21)], "id int, value string")

    def crash(_batch_id):
        raise RuntimeError("injected failure before commit")

    with pytest.raises(RuntimeError):
        table.write_batch(rows, 0, before_commit=crash)
    assert table.read(spark, "id int, value string, insert_time timestamp").count() == 0
    assert table.write_batch(rows, 0) is True
    assert table.write_batch(rows, 0) is False  # replay of a committed batch
    got = table.read(spark, "id int, value string, insert_time timestamp")
    assert sorted(r["id"] for r in got.collect()) == list(range(1, 21))
    assert got.where(F.col("insert_time").isNull()).count() == 0


def _split_table(sf_dir, name, folder, parts):
    table = pq.read_table(os.path.join(sf_dir, f"{name}.parquet"))
    table = table.sort_by([("broker_ts", "ascending"), ("partition", "ascending"),
                           ("offset", "ascending")])
    n = table.num_rows
    names = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(n * i // parts, n * (i + 1) // parts - n * i // parts), path)
        names.append(path)
    return names


def test_passages_stream_survives_restart(spark, sf_dir, duck):
    from eventide.plans import topics_sql as TS
    from eventide.streaming import passages as stream_job
    src = tempfile.mkdtemp(prefix="log-")
    staging = tempfile.mkdtemp(prefix="log-staging-")
    out = tempfile.mkdtemp(prefix="passages-")
    files = _split_table(sf_dir, "topic_log", staging, 3)
    os.link(files[0], os.path.join(src, os.path.basename(files[0])))
    stream_job.start(spark, stream_job.passage_stream(spark, src, max_files_per_trigger=1), out)
    for f in files[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    state = stream_job.start(spark, stream_job.passage_stream(spark, src, max_files_per_trigger=1),
                             out)
    assert assert_same(stream_job.read_results(spark, state), duck,
                       TS.PASSAGES_DAILY_PARQUET) > 0


def test_running_word_count_stream_matches_batch(spark, sf_dir, duck):
    from eventide.plans import topics_sql as TS
    from eventide.streaming import word_counts as stream_job
    src = tempfile.mkdtemp(prefix="lines-")
    staging = tempfile.mkdtemp(prefix="lines-staging-")
    out = tempfile.mkdtemp(prefix="word-counts-")
    files = _split_table(sf_dir, "topic_log", staging, 3)
    os.link(files[0], os.path.join(src, os.path.basename(files[0])))
    stream_job.start(spark, stream_job.line_stream(spark, src, max_files_per_trigger=1), out)
    for f in files[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    state = stream_job.start(spark, stream_job.line_stream(spark, src, max_files_per_trigger=1),
                             out)
    assert assert_same(stream_job.read_results(spark, state), duck, TS.RUNNING_WORD_COUNT) > 0


def test_product_profile_stream_matches_batch(spark, sf_dir, duck):
    from eventide.plans import behavior_sql as BSQL
    from eventide.sources.tables import read_table
    from eventide.streaming import portraits
    src = tempfile.mkdtemp(prefix="feed-")
    staging = tempfile.mkdtemp(prefix="feed-staging-")
    out = tempfile.mkdtemp(prefix="profiles-")
    files = _split_feed(sf_dir, staging, 3)
    shoppers = read_table(spark, sf_dir, "shoppers")
    os.link(files[0], os.path.join(src, os.path.basename(files[0])))
    portraits.start(spark, portraits.valid_actions_stream(spark, src, max_files_per_trigger=1),
                    shoppers, out)
    for f in files[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    table = portraits.start(spark, portraits.valid_actions_stream(spark, src,
                                                                  max_files_per_trigger=1),
                            shoppers, out)
    assert assert_same(portraits.read_profile(spark, table), duck, BSQL.PRODUCT_PORTRAIT) > 0


def test_queue_redelivery_stream_matches_batch(spark, sf_dir, duck):
    from eventide.plans import topics_sql as TS
    from eventide.streaming import queues as stream_job
    table = pq.read_table(os.path.join(sf_dir, "mq_messages.parquet"))
    table = table.sort_by([("store_ts", "ascending"), ("queue_id", "ascending"),
                           ("queue_offset", "ascending")])
    src = tempfile.mkdtemp(prefix="mq-")
    out = tempfile.mkdtemp(prefix="mq-dedup-")
    n = table.num_rows
    for i in range(3):
        pq.write_table(table.slice(n * i // 3, n * (i + 1) // 3 - n * i // 3),
                       os.path.join(src, f"part-{i:03d}.parquet"))
    state = stream_job.start(spark, stream_job.queue_stream(spark, src, max_files_per_trigger=1),
                             out)
    assert assert_same(stream_job.read_results(spark, state), duck, TS.QUEUE_DEDUP_READ) > 0


def test_queue_redelivery_is_dropped_days_later(spark):
    from datetime import datetime, timedelta

    from eventide.streaming import queues as stream_job
    out = tempfile.mkdtemp(prefix="mq-dedup-")
    # Made-up messages: "a" comes again nine days later, "b" from a file that lands out of order.
    for i, (day, ids) in enumerate([(0, ["a"]), (9, ["b", "a"]), (2, ["c", "b"]), (20, ["c", None])]):
        rows = [("metric_queue", 0, 10 * i + k, key, "x", datetime(2024, 1, 1) + timedelta(days=day, hours=k), i > 0)
                for k, key in enumerate(ids)]
        batch = spark.createDataFrame(rows, "topic string, queue_id int, queue_offset long, correlation_id string, "
                                            "body string, store_ts timestamp, redelivered boolean")
        state = stream_job.CarriedState(out)
        stream_job.process_batch(batch, i, state)
    found = [r["correlation_id"] for r in stream_job.read_results(spark, state).collect()]
    assert sorted(found, key=str) == [None, "a", "b", "c"]


def test_retract_stream_matches_batch(spark, sf_dir, duck):
    from eventide.streaming import changelog
    src = tempfile.mkdtemp(prefix="feed-")
    staging = tempfile.mkdtemp(prefix="feed-staging-")
    out = tempfile.mkdtemp(prefix="changelog-")
    files = _split_feed(sf_dir, staging, 3)
    os.link(files[0], os.path.join(src, os.path.basename(files[0])))
    changelog.start(spark, changelog.action_stream(spark, src, max_files_per_trigger=1), out)
    for f in files[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    state = changelog.start(spark, changelog.action_stream(spark, src, max_files_per_trigger=1),
                            out)
    assert assert_same(changelog.read_results(spark, state), duck, BS.TO_RETRACT_STREAM) > 0


def test_interest_stream_matches_batch(spark, sf_dir, duck):
    from eventide.streaming import interest
    src = tempfile.mkdtemp(prefix="feed-")
    staging = tempfile.mkdtemp(prefix="feed-staging-")
    out = tempfile.mkdtemp(prefix="interest-")
    files = _split_feed(sf_dir, staging, 3)
    os.link(files[0], os.path.join(src, os.path.basename(files[0])))
    interest.start(spark, interest.action_stream(spark, src, max_files_per_trigger=1), out)
    for f in files[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    state = interest.start(spark, interest.action_stream(spark, src, max_files_per_trigger=1),
                           out)
    interest.flush(spark, state)
    assert assert_same(interest.read_results(spark, state), duck, BS.INTEREST_WEIGHTS) > 0


def test_values_load_is_exactly_once_across_a_crash(spark, sf_dir, duck):
    from eventide.plans import topics
    from eventide.plans import topics_sql as TS
    from eventide.streaming.runner import stream_folder
    src = tempfile.mkdtemp(prefix="log-")
    out = tempfile.mkdtemp(prefix="values-")
    _split_table(sf_dir, "topic_log", src, 3)
    crashed = []

    def crash_once(batch_id):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("injected failure between staging and commit")

    schema = "source_partition int, source_offset bigint, value string, insert_time timestamp"
    stream = stream_folder(spark, src, "topic_log", max_files_per_trigger=1)
    with pytest.raises(Exception):
        topics.start_values_load(spark, stream, out, trigger=None, before_commit=crash_once)
    table = topics.LedgerTable(f"{out}/values")
    first = table.read(spark, schema)
    assert first.count() > 0  # batch 0 committed
    staged = spark.read.parquet(f"{out}/values/data").count()
    assert staged > first.count()  # batch 1 staged but invisible
    stream = stream_folder(spark, src, "topic_log", max_files_per_trigger=1)
    topics.start_values_load(spark, stream, out, trigger=None)
    result = table.read(spark, schema).drop("insert_time")
    assert assert_same(result, duck, TS.EXACTLY_ONCE_VALUES_LOAD) > 0


def test_late_messages_stay_and_folder_tables_are_read(spark, tmp_path):
    import datetime as dt

    from eventide.streaming.runner import distinct_stream_messages, run_available, stream_table

    folder, day = tmp_path / "topic_log.parquet", dt.datetime(2026, 3, 8)
    rows = [("t", 0, k, None, f"v{k}", day - dt.timedelta(days=k)) for k in range(4)]
    # Newest first, one file per batch, then a copy of the first message.
    for row in [*rows, rows[0]]:
        spark.createDataFrame([row], "topic string, partition int, offset long, msg_key string, "
                              "value string, broker_ts timestamp").coalesce(1).write.mode("append").parquet(str(folder))
    got = []
    messages = distinct_stream_messages(stream_table(spark, str(tmp_path), "topic_log", max_files_per_trigger=1))
    run_available(messages.writeStream.foreachBatch(
        lambda batch, _: got.extend(r["value"] for r in batch.collect())), str(tmp_path / "checkpoint"))
    assert sorted(got) == ["v0", "v1", "v2", "v3"]


def test_reading_positions_hold_across_a_restart(spark, tmp_path):
    import datetime as dt

    from eventide.plans.topics import read_topic_from_position

    def put(table, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / f"{table}.parquet"))

    def land(*offsets):
        put("topic_log", [("metrics", p, o, None, f"v{o}", dt.datetime(2026, 3, 8)) for p in (0, 1) for o in offsets],
            "topic string, partition int, offset long, msg_key string, value string, broker_ts timestamp")

    def read(position):
        rows = read_topic_from_position(spark, str(tmp_path), position=position, group="loader",
                                        out_dir=str(tmp_path / position))
        return sorted((r["partition"], r["offset"]) for r in rows.collect())

    land(0, 1, 2)
    put("topic_positions", [("loader", "metrics", 0, 1), ("loader", "metrics", 1, None)],
        "consumer_group string, topic string, partition int, committed_offset long")
    assert read("earliest") == [(p, o) for p in (0, 1) for o in (0, 1, 2)]
    assert read("latest") == []
    assert read("group") == [(0, 1), (0, 2)]
    land(2, 3)
    assert read("earliest") == [(p, o) for p in (0, 1) for o in (0, 1, 2, 3)]
    assert read("latest") == [(0, 3), (1, 3)]
    assert read("group") == [(0, 1), (0, 2), (0, 3), (1, 3)]
