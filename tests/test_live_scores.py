"""Live interest scores with events that land in any order, days late or twice."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from eventide.plans import behavior_sql
from eventide.streaming import live_scores
from eventide.streaming.runner import stream_table
from tests.compare import assert_same


def test_any_landing_order_gives_the_same_scores(spark, sf_dir, duck, tmp_path):
    feed = pq.read_table(os.path.join(sf_dir, "action_feed.parquet"))
    rows = list(range(feed.num_rows))
    random.Random(7).shuffle(rows)
    # Unordered parts, of which the last repeats some messages of the first.
    cuts = [rows[:9_000], rows[9_000:9_050], rows[9_050:25_000], rows[25_000:] + rows[:3_000]]
    folder = tmp_path / "action_feed.parquet"
    folder.mkdir()

    def land(part):
        pq.write_table(feed.take(pa.array(cuts[part])), folder / f"part-{part}.parquet")

    def run():
        return live_scores.start(stream_table(spark, str(tmp_path), "action_feed", max_files_per_trigger=1),
                                 str(tmp_path / "out"), merge_every=2)

    land(0)
    land(1)
    first = run()
    duck.register("landed", feed.take(pa.array(cuts[0] + cuts[1])))
    assert assert_same(first.read(spark), duck, behavior_sql.INTEREST_SCORES.replace("action_feed", "landed")) > 0
    land(2)
    land(3)
    scores = run()
    assert assert_same(scores.read(spark), duck, behavior_sql.INTEREST_SCORES) > 0
    invalid = f"SELECT topic, \"partition\", \"offset\" FROM ({behavior_sql.PARSED_ACTIONS}) WHERE NOT valid"
    assert assert_same(scores.quarantined(spark).select("topic", "partition", "offset"), duck, invalid) > 0


def test_a_batch_that_failed_counts_once(spark, tmp_path):
    import datetime as dt
    day = dt.datetime(2026, 3, 8)
    schema = "topic string, partition int, offset long, msg_key string, line string, broker_ts timestamp"
    scores = live_scores.LiveScores(str(tmp_path))

    def batch(*rows):
        return spark.createDataFrame([("t", 0, o, None, f"1,2,{s},{a}", day) for o, s, a in rows], schema)

    def score():
        return [tuple(r)[2:] for r in scores.read(spark).collect()]

    scores.update(batch((0, 3600, 1), (1, 3650, 3)), 0)
    assert score() == [(3, 2)]
    commit, scores.changes.write_batch = scores.changes.write_batch, lambda *_: None  # stops before the commit
    scores.update(batch((2, 3630, 2)), 1)
    assert score() == [(3, 2)]
    scores.changes.write_batch = commit
    scores.update(batch((2, 3630, 2)), 1)
    scores.update(batch((2, 3630, 2)), 1)
    scores.update(batch((2, 3630, 2), (0, 3600, 1)), 2)
    assert score() == [(3, 3)]
    scores.update(batch((3, 3599, 3)), 3)  # the hour before
    assert score() == [(4, 4)]
    scores.update(batch((4, 10**13, 1)), 4)  # a time out of range
    scores.update(batch((4, 10**13, 1)), 5)
    assert score() == [(5, 5)]
