"""Physical-plan properties that matter at scale."""

import os
import re

import pytest

from eventide import session
from eventide.operators import behavior
from eventide.plans import behavior as B
from eventide.plans import clickstream as C
from eventide.plans import topics as T
from eventide.streaming import live_scores

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_products_limits_per_window_before_the_ranking_shuffle(spark, sf_dir):
    text = plan(C.hot_products(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "partial_count" in text  # window counts combine map-side
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan(C.sliding_count(spark, sf_dir))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "msg_key" not in scan and "broker_ts" not in scan


@pytest.mark.parametrize("job", [C.sliding_count, C.rank_by_count, C.rank_by_id, C.label_window_rows,
                                 B.product_action_funnel], ids=lambda j: j.__name__)
def test_tasks_take_small_shares_unless_the_session_has_its_own(spark, sf_dir, job):
    share = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(share, "3m")
    job(fresh, sf_dir)
    job(own, sf_dir)
    assert (fresh.conf.get(share), own.conf.get(share)) == ("8m", "3m")


@pytest.mark.parametrize("job", [C.sliding_count, C.rank_by_id, B.product_action_funnel], ids=lambda j: j.__name__)
def test_a_larger_table_gets_more_shuffle_partitions(spark, sf_dir, monkeypatch, job):
    def partitions(share: int) -> set[int]:
        monkeypatch.setattr(session, "SHUFFLE_SHARE_BYTES", share)
        text = plan(job(spark.newSession(), sf_dir))
        return {int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", text)}

    size = os.path.getsize(f"{sf_dir}/action_feed.parquet")
    assert partitions(size) == {8}  # as many as the session has
    assert partitions(size // 50) == {-(-size // (size // 50))}


@pytest.mark.parametrize("off", session.JOINS_PARTITIONS)
@pytest.mark.parametrize("job", [C.rank_by_id, B.product_action_funnel], ids=lambda j: j.__name__)
def test_a_larger_table_gets_more_even_if_small_partitions_stay(spark, sf_dir, monkeypatch, job, off):
    own = spark.newSession()
    own.conf.set(off, "false")
    size = os.path.getsize(f"{sf_dir}/action_feed.parquet")
    monkeypatch.setattr(session, "SHUFFLE_SHARE_BYTES", size // 50)
    partitions = re.findall(r"hashpartitioning\(.*, (\d+)\)", plan(job(own, sf_dir)))
    assert {int(n) for n in partitions} == {-(-size // (size // 50))}


def test_running_fold_shuffles_its_messages_once(spark, sf_dir):
    fold = B.running_fold(spark, sf_dir)
    fold.collect()
    final = plan(fold).split("== Initial Plan ==")[0]
    assert "hashpartitioning(topic" not in final  # copies are dropped where the fold needs the rows anyway
    assert final.count("REPARTITION_BY_COL") - final.count("ReusedExchange") == 1


def test_a_live_interest_change_shuffles_its_events_once(spark):
    events = spark.createDataFrame([], f"{live_scores.EVENTS}, fresh boolean")
    text = plan(behavior.interest_change(events))
    assert text.count("Exchange hashpartitioning") == 2  # the events, then one sum per shopper and product
