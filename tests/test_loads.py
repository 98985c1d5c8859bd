"""Resumable loads, search-index requests, visits, incidents and odd spellings."""

import datetime as dt
import json
import os
import random

import pytest

from eventide.operators import sessions
from eventide.plans import loads, queues, topics

DAY = dt.datetime(2026, 3, 8)
LOG = "topic string, partition int, offset long, msg_key string, value string, broker_ts timestamp"
POSITIONS = "consumer_group string, topic string, partition int, committed_offset long"


def add(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def metric(k, name="mem"):
    return json.dumps({"name": name, "timestamp": 1772323200000 + k, "fields": {"used": k}, "tags": {}})


def test_metric_load_resumes_after_a_crash(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")

    def land(partition, *offsets):
        add(spark, folder, "topic_log", [("metrics", partition, o, None, metric(o), DAY) for o in offsets], LOG)

    def read():
        return sorted((r["partition"], r["offset"]) for r in
                      loads.metrics_resume_load(spark, folder, "loader", out_dir=out).collect())

    def crash(_):
        raise RuntimeError("stopped before the commit")

    land(0, 0, 1, 2)
    land(1, 0, 1)
    add(spark, folder, "topic_positions", [("loader", "metrics", 0, 1), ("loader", "metrics", 1, None)], POSITIONS)
    with pytest.raises(RuntimeError):
        loads.metrics_resume_load(spark, folder, "loader", out_dir=out, before_commit=crash)
    land(1, 2)  # after the first run fixed where partition 1 starts
    assert read() == [(0, 1), (0, 2), (1, 2)]
    assert read() == [(0, 1), (0, 2), (1, 2)]  # nothing is read twice
    land(0, 2, 3)
    land(2, 0)  # a new partition is read from its beginning
    assert read() == [(0, 1), (0, 2), (0, 3), (1, 2), (2, 0)]


def test_queue_reading_resumes(spark, tmp_path):
    schema = ("topic string, queue_id int, queue_offset long, tags string, msg_keys string, body string, "
              "correlation_id string, delay_level int, born_ts timestamp, store_ts timestamp, redelivered boolean")

    def land(*offsets):
        add(spark, tmp_path, "mq_messages", [("address", 0, o, None, None, f"b{o}", None, None, DAY, DAY, False)
                                             for o in offsets], schema)

    def read():
        rows = queues.incremental_read(spark, str(tmp_path), "relay", out_dir=str(tmp_path / "out"))
        return sorted(r["queue_offset"] for r in rows.collect())

    land(0, 1, 2)
    add(spark, tmp_path, "consumer_offsets", [("relay", "address", 0, 1, None)],
        "consumer_group string, topic string, queue_id int, committed_offset long, restored_offset long")
    assert read() == [1, 2]
    assert read() == [1, 2]
    land(3)
    assert read() == [1, 2, 3]


def test_missing_documents_are_sent_in_small_requests(spark, tmp_path):
    folder, calls = str(tmp_path), tmp_path / "calls"
    calls.mkdir()
    add(spark, folder, "topic_log", [("metrics", 0, o, None, metric(o), DAY) for o in range(100)], LOG)
    busy, other = ["remote_transport_exception", "rejected_execution_exception"], ["mapper_parsing_exception"]
    answers = [(0, 1, 429, busy), (0, 2, 201, None), (1, 1, 429, busy), (2, 1, 400, other), (3, 1, 429, busy),
               (3, 2, None, None), (4, 1, 200, None), (4, 2, 400, other), (1, 1, 429, busy)]
    add(spark, folder, "index_responses", [("metrics", 0, o, a, s, DAY, e) for o, a, s, e in answers],
        "topic string, partition int, offset long, attempt int, status int, responded_ts timestamp, "
        "error_types array<string>")

    def post(index, rows):  # refuses every request once
        name = f"{calls}/{rows[0]['doc_id']}"
        known = os.path.exists(name)
        with open(name, "a") as file:
            file.write(f"{len(rows)}\n")
        return [201 if known else 429] * len(rows)

    got = {r["doc_id"]: (r["attempts"], r["route"]) for r in
           loads.search_index_repair(spark, folder, post, str(tmp_path / "out")).collect()}
    assert len(got) == 98
    assert (got["metrics-0-1"], got["metrics-0-2"], got["metrics-0-3"], got["metrics-0-5"]) == (
        (1, "retry"), (1, "failed"), (2, "failed"), (0, "unsent"))
    requests = [[int(n) for n in file.read_text().split()] for file in calls.iterdir()]
    assert all(len(r) == 2 and r[0] == r[1] <= 40 for r in requests)
    assert sum(r[0] for r in requests) == 96
    letters = spark.read.parquet(str(tmp_path / "out" / "missing")).where("route = 'failed'")
    assert {tuple(r["error_types"] or ()) for r in letters.collect()} == {tuple(other), ()}
    loads.search_index_repair(spark, folder, None, str(tmp_path / "unsent"))
    outbox = spark.read.parquet(str(tmp_path / "unsent" / "outbox")).collect()
    assert sum(r["documents"] for r in outbox) == 96 and max(r["documents"] for r in outbox) <= 40
    assert all(len(r["body"].splitlines()) == 2 * r["documents"] for r in outbox)


def test_one_student_insert_per_window_with_messages(spark, tmp_path):
    def land(*ids):
        add(spark, tmp_path, "topic_log", [("student", 0, i, None, json.dumps({"id": i}), DAY) for i in ids], LOG)

    land(1, 2)
    table, query = topics.start_student_batches(spark, str(tmp_path), str(tmp_path / "out"), window_seconds=2)

    def wait_for(rows):
        for _ in range(300):
            if query.exception() or table.read(spark, topics.STUDENT_ROW).count() == rows:
                return
            query.awaitTermination(0.2)

    wait_for(2)
    query.awaitTermination(5)  # two windows without messages
    land(3)
    wait_for(3)
    query.stop()
    assert table.read(spark, topics.STUDENT_ROW).count() == 3
    assert spark.read.parquet(table.ledger).count() == 2


def test_incidents_match_a_loop(spark):
    rng = random.Random(6)
    rows = [(rng.choice("ab"), rng.choice(["h", "H "]), rng.random() < 0.4,
             DAY + dt.timedelta(seconds=rng.randrange(200)), rng.randrange(3), i) for i in range(800)]
    expected, state = {}, {}
    for kind, host, recover, at, _, _ in sorted(rows, key=lambda r: r[3:]):
        key = (kind, host)
        number, is_open = state.get(key, (0, False))
        if not recover and not is_open:
            number += 1
            expected[*key, number] = [at, 0, None]
        if not recover:
            expected[*key, number][1] += 1
        elif is_open:
            expected[*key, number][2] = at
        state[key] = number, not recover
    alerts = spark.createDataFrame(rows, "type string, host string, recover boolean, broker_ts timestamp, "
                                         "partition int, offset long")
    got = {tuple(r)[:3]: list(r)[3:] for r in sessions.alert_incidents(alerts, segment_seconds=1).collect()}
    assert got == expected


def test_a_pause_of_half_an_hour_starts_a_visit(spark):
    at = [0, 1799, 1799 + 1800, 1799 + 1800 + 1799, 90_000, 90_000]
    rows = [(7, i % 2, DAY + dt.timedelta(seconds=s), "3" if i == 1 else "9") for i, s in enumerate(at)]
    actions = spark.createDataFrame(rows, "user_id long, product_id long, event_ts timestamp, action string")
    got = sorted((r["started_at"], r["ended_at"], r["events"], r["products"], r["buys"])
                 for r in sessions.shopper_sessions(actions).collect())
    times = [DAY + dt.timedelta(seconds=s) for s in at]
    assert got == [(times[0], times[1], 2, 2, 1), (times[2], times[3], 2, 2, 0), (times[4], times[4], 2, 2, 0)]


def test_numbers_keep_their_meaning_and_spelling(spark, tmp_path):
    stamps = ["1772323200000", "1772323200000.0", "1.7723232E12", '"1772323200000"', '"x"', "true"]
    values = [f'{{"name": "mem", "timestamp": {s}}}' for s in stamps]
    add(spark, tmp_path, "topic_log", [("metrics", 0, i, None, v, DAY) for i, v in enumerate(values)], LOG)
    relayed = ['{"type": 1.50, "recover": 1e3, "host": 10.0}', '{"type": "a ", "recover": true}', '{"type": null}', "[1]"]
    add(spark, tmp_path, "topic_log", [("alerts", 0, i, None, v, DAY) for i, v in enumerate(relayed)], LOG)
    decoded = topics.decode_metrics(spark, str(tmp_path)).orderBy("offset").collect()
    assert [r["valid"] for r in decoded] == [True] * 4 + [False] * 2
    assert len({r["event_ts"] for r in decoded[:4]}) == 1
    sent = topics.alert_relay_by_field(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r["topic"], r["tag"], r["key"]) for r in sent] == [
        ("1.50", "1e3", "10.0"), ("a ", "true", ""), ("alerts_other", "", "")]
