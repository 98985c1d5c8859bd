"""Operators on small hand-built rows, and models checked with hypothesis."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.hashing import java_string_hash
from eventide.functions.profile import age_band
from eventide.operators import action_log, behavior, messages, ordered, windows
from eventide.plans import stores, topics

UTC = dt.timezone.utc


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def test_java_hash_known_values(spark):
    df = spark.createDataFrame([("_",), ("a",), ("b",), ("ab",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]
    assert got == [95, 97, 98, 3105, 0, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_java_hash_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]
    assert got == [java_hash(t) for t in texts]


def test_hash_jobs_match_python_model(spark, sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "topic_log.parquet")).to_pylist()
    lines = {(r["partition"], r["offset"]): r["value"] for r in table
             if r["topic"] == "word_lines" and r["value"] is not None}
    expected = {k for k, v in lines.items() if java_hash(v) > 95}
    got = {(r["partition"], r["offset"]) for r in topics.filter_by_hash(spark, sf_dir).collect()}
    assert got == expected
    students = {(r["partition"], r["offset"]): r["value"] for r in table
                if r["topic"] == "student" and r["value"] is not None}
    sampled = topics.sample_by_hash(spark, sf_dir).collect()
    assert sampled and all(java_hash(students[(r["source_partition"], r["source_offset"])]) % 2 == 0
                           and r["hash"] == java_hash(students[(r["source_partition"],
                                                                r["source_offset"])])
                           for r in sampled)


def _actions(spark, rows):
    """(product, second) pairs as typed actions in arrival order."""
    return spark.createDataFrame(
        [("t", 0, i, 1, p, ts(s), "1", ts(s)) for i, (p, s) in enumerate(rows)],
        "topic string, partition int, offset bigint, user_id bigint, product_id bigint, "
        "event_ts timestamp, action string, broker_ts timestamp")


def test_hot_products_small_case(spark):
    acts = _actions(spark, [(11, 1), (12, 2), (12, 6), (13, 7), (11, 10)])
    got = windows.hot_products(acts, n=2).orderBy("window_end", "rank_no").collect()
    by_end = {}
    for r in got:
        by_end.setdefault(int(r["window_end"].replace(tzinfo=UTC).timestamp()), []).append(
            (r["product_id"], r["action_times"]))
    assert by_end == {5: [(11, 1), (12, 1)], 10: [(12, 2), (11, 1)], 15: [(11, 1), (12, 1)],
                      20: [(11, 1)]}


def test_parse_action_lines(spark):
    # Made-up action lines: valid, extra field, junk, too short, bad number, trailing CR.
    lines = ["1,2,30,1", "1,2,30,1,x", "junk", "1,2", "a,2,30,1", "1,2,30,3\r", "1,2,30,,", None,
             "", "1,2,30,,5", "+1,2,30,9", "1, 2,30,1", "1,2,3.5,1", "99999999999999999999,2,3,1"]
    feed = spark.createDataFrame([("t", 0, i, None, s, ts(0)) for i, s in enumerate(lines)],
                                 "topic string, partition int, offset bigint, msg_key string, "
                                 "line string, broker_ts timestamp")
    got = {r["offset"]: r for r in action_log.parse_action_log(feed).collect()}
    assert [got[i]["valid"] for i in range(len(lines))] == [
        True, True, False, False, False, True, False, False, False, True, True, False, False, False]
    assert got[0]["user_id"] == 1 and got[0]["event_ts"] == ts(30) and got[0]["action"] == "1"
    assert got[5]["action"] == "3\r" and got[9]["action"] == "" and got[10]["user_id"] == 1
    assert [got[i]["reason"] for i in (2, 3, 4, 6, 7, 8)] == [
        "too_few_fields", "too_few_fields", "bad_number", "too_few_fields", "null",
        "too_few_fields"]


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in ["9", "10", "19", "20", "59", "60", " 1", "x",
                                               None, "150", "99999999999999999999", "015"]],
                               "a string")
    assert [r[0] for r in df.select(age_band(F.col("a"))).collect()] == [
        "0s", "10s", "10s", "20s", "50s", "0s", None, None, None, "0s", "0s", "10s"]


def test_portrait_norm_small_case(spark):
    portrait = spark.createDataFrame(
        [(1, "sex", "man", 2), (1, "sex", "woman", 1), (1, "age", "20s", 3), (1, "age", "0s", 7)],
        "product_id bigint, dimension string, value string, times bigint")
    row = behavior.portrait_norm(portrait).first()
    assert (row["man"], row["woman"], row["age_20"], row["age_60"], row["norm"]) == (2, 1, 3, 0, 14)


def _series(spark, values, key="h"):
    return spark.createDataFrame(
        [(key, ts(i), 0, i, v) for i, v in enumerate(values)],
        "host_ip string, event_ts timestamp, partition int, offset bigint, used bigint")


def test_count_windows_small_cases(spark):
    order = ["event_ts", "partition", "offset"]
    seg = ordered.time_segment("event_ts", 2)
    tumbling = ordered.count_window_tumbling(_series(spark, range(1, 8)), ["host_ip"], order,
                                             seg, "used", 3).orderBy("block_no").collect()
    assert [r["used_sum"] for r in tumbling] == [6, 15]
    sliding = ordered.count_window_sliding(_series(spark, range(1, 8)), ["host_ip"], order,
                                           seg, "used", 4, 2).orderBy("row_no").collect()
    assert [r["used_sum"] for r in sliding] == [3, 10, 18]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_count_window_sliding_matches_model(spark, values, seg_seconds):
    got = ordered.count_window_sliding(
        _series(spark, values), ["host_ip"], ["event_ts", "partition", "offset"],
        ordered.time_segment("event_ts", seg_seconds), "used", 20, 5).orderBy("row_no").collect()
    want = [(r, sum(values[max(0, r - 20):r]), min(r, 20))
            for r in range(5, len(values) + 1, 5)]
    assert [(r["row_no"], r["used_sum"], r["rows_in_window"]) for r in got] == want


def _keyed(spark, codes, start=0, step=10):
    return spark.createDataFrame(
        [("t", 0, i, 1, 2, ts(start + step * i), str(c), ts(start + step * i))
         for i, c in enumerate(codes)],
        "topic string, partition int, offset bigint, user_id bigint, product_id bigint, "
        "event_ts timestamp, action string, broker_ts timestamp")


def test_running_reduce_and_fold_small_cases(spark):
    got = behavior.running_reduce(_keyed(spark, [3, 1, 2, 2]), segment_seconds=15) \
        .orderBy("offset").collect()
    assert [r["acc"] for r in got] == [3, 2, 2, 2]
    folded = behavior.running_fold(_keyed(spark, [7, 8]), segment_seconds=5) \
        .orderBy("offset").collect()
    assert [r["acc"] for r in folded] == ["1=7", "1=7=8"]
    messages = _keyed(spark, [7, 8, 9])
    without_user = messages.withColumn("user_id", F.lit(None).cast("bigint")).withColumn("topic", F.lit("u"))
    landed_twice = messages.union(without_user).union(messages)
    folded = behavior.running_fold(landed_twice, segment_seconds=15).orderBy("topic", "offset").collect()
    assert [r["acc"] for r in folded] == 2 * ["1=7", "1=7=8", "1=7=8=9"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3]), min_size=1, max_size=40),
       st.integers(min_value=5, max_value=200))
def test_running_reduce_matches_model(spark, codes, seg_seconds):
    got = behavior.running_reduce(_keyed(spark, codes), segment_seconds=seg_seconds) \
        .orderBy("offset").collect()
    acc, want = None, []
    for c in codes:
        acc = c if acc is None else int((acc + c) / 2)
        want.append(acc)
    assert [r["acc"] for r in got] == want


def test_running_reduce_of_many_keys_across_batches(spark):
    rng = random.Random(5)
    rows = [("t", 0, i, rng.choice([None, 1, 2, 3]), 7, ts(i), str(rng.randint(1, 3)), ts(i))
            for i in range(400)]
    table = spark.createDataFrame(rows, _keyed(spark, [1]).schema)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        got = {r["offset"]: r["acc"] for r in behavior.running_reduce(table, segment_seconds=90).collect()}
    finally:
        spark.conf.set(size, before)
    means, want = {}, {}
    for _, _, offset, user, _, _, code, _ in rows:
        means[user] = (means[user] + int(code)) // 2 if user in means else int(code)
        want[offset] = means[user]
    assert got == want


def test_late_events_of_a_backfill_received_at_once(spark):
    rng = random.Random(3)
    seconds = [rng.choice([None, rng.randint(0, 500)]) for _ in range(600)]
    rows = [("t", i % 3, i, 1, 2, None if s is None else ts(s), "1", ts(1000)) for i, s in enumerate(seconds)]
    table = spark.createDataFrame(rows, _keyed(spark, [1]).schema)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # else so few rows are one range
    try:
        audit = behavior.late_events(table)
    finally:
        spark.conf.set(merging, before)
    got = {r["offset"]: r["prior_max_ts"] for r in audit.collect()}
    highest, want = None, {}
    for _, _, offset, _, _, event, _, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        want[offset] = highest
        highest = max(filter(None, [highest, event]), default=None)
    assert got == want


def test_interest_weights_small_case(spark):
    acts = spark.createDataFrame(
        [("t", 0, i, 1, 2, ts(s), str(a), ts(s))
         for i, (a, s) in enumerate([(1, 0), (3, 10), (3, 20), (1, 30), (3, 130)])],
        "topic string, partition int, offset bigint, user_id bigint, product_id bigint, "
        "event_ts timestamp, action string, broker_ts timestamp")
    got = behavior.interest_weights(acts, segment_seconds=25).orderBy("offset").collect()
    assert [r["weight"] for r in got] == [1, 2, 1, 1, 1]


def test_retract_stream_small_case(spark):
    got = behavior.to_retract_stream(_keyed(spark, [2, 3]), segment_seconds=5) \
        .orderBy("change_no", F.col("is_insert")).collect()
    assert [(r["is_insert"], r["total"]) for r in got] == [(True, 2), (False, 2), (True, 5)]


def test_replay_from_timestamp_small_case(spark):
    msgs = spark.createDataFrame([(0, 0, ts(5)), (0, 1, ts(20)), (0, 2, ts(8)), (1, 0, ts(1))],
                                 "partition int, offset bigint, broker_ts timestamp")
    got = messages.replay_from_timestamp(msgs, F.lit(ts(10))).collect()
    assert sorted((r["partition"], r["offset"]) for r in got) == [(0, 1), (0, 2)]


def test_delay_levels(spark):
    msgs = spark.createDataFrame([(0, i, lvl, ts(100)) for i, lvl in enumerate([-1, 0, 5, 18, 99,
                                                                                  None])],
                                 "queue_id int, queue_offset bigint, delay_level int, "
                                 "store_ts timestamp")
    got = messages.delivery(msgs).orderBy("queue_offset").collect()
    assert [r["delay_seconds"] for r in got] == [0, 0, 60, 7200, 7200, 0]
    assert got[2]["deliver_at"] == ts(160)


def test_resume_points_policies(spark):
    msgs = spark.createDataFrame([("a", q, o) for q in (0, 1, 2) for o in range(10, 15)],
                                 "topic string, queue_id int, queue_offset bigint")
    offsets = spark.createDataFrame([("g", "a", 0, 12, None), ("g", "a", 1, 11, 13)],
                                    "consumer_group string, topic string, queue_id int, "
                                    "committed_offset bigint, restored_offset bigint")
    latest = {r["queue_id"]: r["start"] for r in
              messages.resume_points(msgs, offsets, "g", "a", "latest").collect()}
    earliest = {r["queue_id"]: r["start"] for r in
                messages.resume_points(msgs, offsets, "g", "a", "earliest").collect()}
    assert latest == {0: 12, 1: 13, 2: 15} and earliest == {0: 12, 1: 13, 2: 10}
    try:
        messages.resume_points(msgs, offsets, "g", "a", "newest")
        raise AssertionError("unknown policy accepted")
    except ValueError:
        pass


def test_limit_rows_takes_a_bounded_subset(spark, sf_dir):
    got = stores.limit_rows(spark, sf_dir, n=5).collect()
    full = stores.previous_day(spark.read.parquet(f"{sf_dir}/daily_names.parquet"),
                               "2026-03-06").select("user", "name").collect()
    assert len(got) == min(5, len(full)) and all(r in full for r in got)


def test_send_bulk_retries_rejections_and_fails_on_errors(spark, tmp_path):
    from eventide.sinks.search import QUEUE_FULL, send_bulk
    log = str(tmp_path)

    def post(index, rows):
        # Made-up index endpoint: rejects every document once as queue-full,
        # fails document "bad" for good, and records accepted ids in files.
        import os
        import uuid
        statuses = []
        for r in rows:
            seen = os.path.join(log, "seen-" + r["doc_id"])
            if r["doc_id"] == "bad":
                statuses.append(500)
            elif not os.path.exists(seen):
                open(seen, "w").close()
                statuses.append(QUEUE_FULL)
            else:
                open(os.path.join(log, f"ok-{r['doc_id']}-{uuid.uuid4().hex}"), "w").close()
                statuses.append(200)
        return statuses

    docs = spark.createDataFrame([("metric_mem", f"d{i}", "{}") for i in range(95)],
                                 "index_name string, doc_id string, body string").repartition(3)
    send_bulk(docs, post, bulk_size=40, backoff_seconds=0.0)
    accepted = [n for n in os.listdir(log) if n.startswith("ok-")]
    assert sorted({n.split("-")[1] for n in accepted}) == sorted(f"d{i}" for i in range(95))
    bad = spark.createDataFrame([("metric_mem", "bad", "{}")], "index_name string, doc_id string, body string")
    try:
        send_bulk(bad, post, bulk_size=40, backoff_seconds=0.0)
        raise AssertionError("a failed write did not fail the batch")
    except Exception as exc:
        assert "failed" in str(exc)


def test_message_bytes_round_trip_and_routing_defaults(spark):
    df = spark.createDataFrame([("k1", "v1", "t1"), (None, "v2", None)],
                               "id string, body string, dest string")
    raw = messages.to_message_bytes(df, "id", "body")
    back = messages.from_message_bytes(raw, "id", "body").collect()
    assert [(r["id"], r["body"]) for r in back] == [("k1", "v1"), (None, "v2")]
    only_value = messages.from_message_bytes(raw, None, "body")
    assert only_value.columns == ["body"]
    routed = df.select(messages.field_or_default(df, "dest", "fallback").alias("t"),
                       messages.field_or_default(df, "missing", "x").alias("u")).collect()
    assert [(r["t"], r["u"]) for r in routed] == [("t1", "x"), ("fallback", "x")]


def test_failed_write_routing(spark):
    from eventide.sinks.search import route_failed_writes
    res = spark.createDataFrame([(200,), (429,), (400,), (500,)], "status int")
    assert [r["action"] for r in route_failed_writes(res).collect()] == ["ok", "retry", "fail",
                                                                         "fail"]
    assert [r["action"] for r in route_failed_writes(res, True).collect()][2] == "drop"


def test_running_max_shuffles_rows_once(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), None if i % 17 == 0 else i, i, rng.choice([None, *range(50)])) for i in range(300)]
    df = spark.createDataFrame(rows, "host string, place int, id int, value int")
    found = ordered.running_max_before(df, ["host"], ["place", "id"], F.floor(F.col("place") / 20), "value", "newest")
    newest = {}
    expected = set()
    for host, place, i, value in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        expected.add((host, place, i, value, newest.get(host)))
        if value is not None:
            newest[host] = max(value, newest.get(host, value))
    assert set(map(tuple, found.collect())) == expected
    settings_before = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in settings_before.items():
            spark.conf.set(key, value)
    # The rows move once; the other three move one row per segment.
    assert plan.count("Exchange") == 4 and plan.count("REPARTITION_BY_COL") == 1
