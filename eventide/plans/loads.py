"""Loads that go on where they stopped, and repairs of loads that failed in part."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import records
from eventide.plans.topics import METRIC_TOPICS, metric_documents
from eventide.session import run_dir
from eventide.sinks.search import Post, deliver
from eventide.sinks.tables import write_table
from eventide.sources.positions import ResumableLoad
from eventide.sources.tables import MESSAGE_ID, distinct_messages, read_table, topic_rows

METRIC_ROWS = ("topic string, partition int, offset bigint, valid boolean, name string, event_ts timestamp, "
               "fields map<string,double>, tags map<string,string>")


def metrics_resume_load(spark: SparkSession, base_dir: str, group: str = "metrics-loader",
                        topics: list[str] | None = None, out_dir: str | None = None,
                        before_commit: Callable[[int], None] | None = None) -> DataFrame:
    """Metrics that a consumer group has not loaded yet, added to its metric table.

    The first run starts at the group's committed positions, and at the present
    end of partitions without one. Further runs with the same ``out_dir`` go on
    where the last one ended. Returns the whole table, undecodable messages
    included. ``before_commit`` runs when rows and positions are written but not
    published yet.
    """
    topics = topics or METRIC_TOPICS
    load = ResumableLoad(out_dir or run_dir(spark, "metrics_resume_load"),
                         {"topic": "string", "partition": "int"}, "offset")
    rows = topic_rows(spark, base_dir, topics)
    committed = (read_table(spark, base_dir, "topic_positions")
                 .where(F.col("topic").isin(topics) & (F.col("consumer_group") == group))
                 .groupBy("topic", "partition").agg(F.max("committed_offset").alias("committed")))
    ends = rows.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    first = (ends.join(committed, ["topic", "partition"], "full")
             .select("topic", "partition", F.coalesce("committed", "end").alias("start"))
             .where("start is not null"))
    columns = [c.split()[0] for c in METRIC_ROWS.split(", ")]
    load.run(rows, first, lambda unread: distinct_messages(
        records.decode_metrics(unread.select(*MESSAGE_ID, "value")).select(*columns)), before_commit)
    return load.table.read(spark, METRIC_ROWS + ", insert_time timestamp").select(*columns)


QUEUE_REJECTED = "rejected_execution_exception"


def missing_documents(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Documents that no attempt has indexed, with what should happen to each.

    ``unsent`` ones were never answered, ``retry`` ones last failed because the
    store was busy, ``failed`` ones for another reason (``error_types``).
    """
    answers = (responses.dropDuplicates([*MESSAGE_ID, "attempt"]).groupBy(*MESSAGE_ID)
               .agg(F.count("*").alias("attempts"),
                    F.coalesce(F.bool_or(F.col("status").between(200, 299)), F.lit(False)).alias("indexed"),
                    F.max_by("error_types", "attempt").alias("error_types")))
    is_busy = F.coalesce(F.array_contains("error_types", QUEUE_REJECTED), F.lit(False))
    route = F.when(F.col("attempts").isNull(), "unsent").when(is_busy, "retry").otherwise("failed")
    return (documents.join(answers, MESSAGE_ID, "left").where("indexed is null or not indexed")
            .withColumn("route", route).withColumn("attempts", F.coalesce("attempts", F.lit(0)))
            .drop("indexed", *MESSAGE_ID))


def search_index_repair(spark: SparkSession, base_dir: str, post: Post | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Metric documents missing from the search index: sent again or set aside.

    Unsent documents and those rejected by a busy store go out in bulk requests
    of 40, through ``post`` or into the outbox; other failures stay in the
    dead-letter part of the table (``route=failed``) with their errors.
    """
    out = out_dir or run_dir(spark, "search_index_repair")
    missing = missing_documents(metric_documents(spark, base_dir, *MESSAGE_ID),
                                read_table(spark, base_dir, "index_responses"))
    stored = write_table(missing, f"{out}/missing", partition_by=["route"])
    deliver(stored.where("route <> 'failed'"), f"{out}/outbox", post)
    return stored.select("doc_id", "index_name", "attempts", "route")
