"""Metric roll-ups and alerts: percentile error, and alerts across batches and restarts."""

import datetime as dt
import json
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators import records
from eventide.plans import topics, topics_sql
from eventide.streaming import metric_alerts
from eventide.streaming.runner import stream_folder
from tests.compare import assert_same

MESSAGE = "topic string, partition int, offset long, msg_key string, value string, broker_ts timestamp"


@pytest.mark.parametrize("folder,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_rollup_matches_reference_sql(spark, request, folder, con):
    found, con = topics.metrics_rollup(spark, request.getfixturevalue(folder)), request.getfixturevalue(con)
    assert assert_same(found.drop("mean", "p50", "p95", "p99"), con, topics_sql.METRICS_ROLLUP) > 0
    # Means are compared as numbers: their last digit depends on the order of adding up.
    means = {r[:5]: r[5] for r in con.sql(f"SELECT name, host_ip, field, level, window_start, mean "
                                          f"FROM ({topics_sql.METRICS_ROLLUP})").fetchall()}
    for r in found.collect():
        assert r["mean"] == pytest.approx(means[r["name"], r["host_ip"], r["field"], r["level"], r["window_start"]])


def test_percentiles_stay_within_their_error(spark, sf_dir):
    values = defaultdict(list)
    for r in topics.decode_metrics(spark, sf_dir).where("valid").collect():
        for field, value in r["fields"].items():
            if value is not None:
                values[r["name"], r["tags"].get("host_ip"), field, r["event_ts"].date()].append(value)
    days = topics.metrics_rollup(spark, sf_dir).where("level = 'day'").collect()
    assert len(days) == len(values)
    for r in days:
        group = sorted(values[r["name"], r["host_ip"], r["field"], r["window_start"].date()])
        for share, p in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert p in group and bisect_left(group, p) <= (share + 0.01) * len(group)
            assert bisect_right(group, p) >= (share - 0.01) * len(group)


def test_alerts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    rng, start = random.Random(5), dt.datetime(2026, 3, 1)
    rows, want, newest, short = [], [], {}, {}
    for i in range(400):  # made-up readings of three hosts, some late, one host without a name
        host, used = rng.choice(["a", "b", None]), rng.choice([50, 79.9, 80, 85, 89.9, 90, 99])
        at = start + dt.timedelta(seconds=i + rng.choice([0, 0, 0, -5]))
        body = {"name": "mem", "timestamp": int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
                "fields": {"used_percent": used}, "tags": {"host_ip": host} if host else {}}
        rows.append(("metrics", i % 2, i, None, json.dumps(body), start + dt.timedelta(seconds=i // 3)))
    for r in sorted(rows, key=lambda r: (r[5], r[1], r[2])):
        body = json.loads(r[4])
        host, used, at = body["tags"].get("host_ip"), body["fields"]["used_percent"], body["timestamp"]
        if at > newest.get(host, 0):
            newest[host] = at
            if (used >= 90 and not short.get(host)) or (used < 80 and short.get(host)):
                short[host] = used >= 90
                want.append((r[1], r[2], not short[host]))
    landed, out = tmp_path / "landed", str(tmp_path / "out")
    for part in range(4):  # each file is a batch, and ends with copies of its first messages
        batch = rows[part * 99:part * 99 + 99] if part < 3 else rows[297:]
        (spark.createDataFrame(batch + batch[:5], MESSAGE).coalesce(1).write.mode("append").parquet(str(landed)))
        if part != 1:  # the second one waits for the next run
            feed = stream_folder(spark, str(landed), "topic_log", max_files_per_trigger=1)
            found = metric_alerts.start(feed, out)
    assert sorted((r["partition"], r["offset"], r["recover"]) for r in found.collect()) == sorted(want)
    assert len(want) > 50


def test_each_metric_is_decoded_once_for_alerts(spark, tmp_path, monkeypatch):
    at = dt.datetime(2026, 3, 1)
    metric = '{{"name": "mem", "timestamp": {}, "fields": {}, "tags": {{"host_ip": "a"}}}}'
    # Made-up messages: three that tell how much is used, a copy, and some that don't tell it.
    values = [metric.format(1000, '{"used_percent": 95}'), metric.format(1000, '{"used_percent": 95}'), None, "", "{",
              metric.format(2000, '{"used_percent": null}'), metric.format(3000, "{}"), metric.format('"x"', '{"used_percent": 5}'),
              metric.format(4000, '{"used_percent": 85}'), metric.format(5000, '{"used_percent": 70}')]
    rows = [("metrics", 0, i, None, v, at + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(str(tmp_path / "landed"))
    decoded, decode = spark.sparkContext.accumulator(0), records.decode_metrics

    @F.udf("string")
    def counted(value):
        decoded.add(1)
        return value

    monkeypatch.setattr(records, "decode_metrics", lambda m: decode(m.withColumn("value", counted("value"))))
    found = metric_alerts.start(stream_folder(spark, str(tmp_path / "landed"), "topic_log"), str(tmp_path / "out"))
    assert sorted((r["offset"], r["used_percent"], r["recover"]) for r in found.collect()) == [(0, 95, False), (9, 70, True)]
    assert decoded.value == len(values)
