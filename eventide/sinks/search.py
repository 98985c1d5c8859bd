"""Search-index documents: bulk request files and a bulk sender.

Documents carry a deterministic id (the source position), so writing the
same message twice overwrites one document instead of adding a copy.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Status of a bulk item rejected because the index's write queue was full;
# such items are retried, any other failure fails the batch.
QUEUE_FULL = 429
# Status of a document the index refuses as malformed.
MALFORMED = 400
BULK_SIZE = 40  # documents in a request

# Sends documents to an index and returns one status for each.
Post = Callable[[str, list[Row]], list[int]]


def bulk_lines() -> Column:
    """A document as its two bulk lines: the index action and the body."""
    action = F.to_json(F.struct(F.struct(F.col("index_name").alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    return F.concat_ws("\n", action, F.col("body"))


def bulk_requests(docs: DataFrame, bulk_size: int = BULK_SIZE) -> DataFrame:
    """Bulk request bodies of at most ``bulk_size`` documents, and their numbers of documents.

    Each task fills its own requests, so a busy index is spread over all tasks.
    """
    request = F.floor(F.monotonically_increasing_id() / bulk_size)
    return (docs.select(request.alias("request"), bulk_lines().alias("lines"))
            .groupBy("request").agg(F.count("*").alias("documents"),
                                    F.concat(F.array_join(F.collect_list("lines"), "\n"), F.lit("\n")).alias("body"))
            .drop("request"))


def deliver(docs: DataFrame, outbox: str, post: Post | None = None) -> None:
    """Send documents through ``post``, or leave finished requests in ``outbox``."""
    if post:
        send_bulk(docs, post)
    else:
        bulk_requests(docs).write.mode("overwrite").parquet(outbox)


def send_bulk(docs: DataFrame, post: Post, bulk_size: int = BULK_SIZE,
              retries: int = 5, backoff_seconds: float = 1.0) -> None:
    """Send documents from the executors in bulk requests of ``bulk_size``.

    ``post(index_name, rows)`` sends one request and returns one status per
    row. Rows rejected with ``QUEUE_FULL`` are retried with backoff up to
    ``retries`` times; any other failure, or retries running out, raises and
    fails the task, so the batch is redone rather than silently thinned.
    """
    def send_partition(rows: Iterable[Row]) -> None:
        batch: list[Row] = []

        def flush(items: list[Row]) -> None:
            pending, attempt = items, 0
            while pending:
                by_index: dict[str, list[Row]] = {}
                for r in pending:
                    by_index.setdefault(r["index_name"], []).append(r)
                failed: list[Row] = []
                for index, group in by_index.items():
                    for r, status in zip(group, post(index, group)):
                        if status == QUEUE_FULL:
                            failed.append(r)
                        elif status >= 300:
                            raise RuntimeError(f"bulk write of {r['doc_id']} failed: {status}")
                if failed and attempt >= retries:
                    raise RuntimeError(f"{len(failed)} documents still rejected after retries")
                if failed:
                    time.sleep(backoff_seconds * 2 ** attempt)
                pending, attempt = failed, attempt + 1

        for row in rows:
            batch.append(row)
            if len(batch) == bulk_size:
                flush(batch)
                batch = []
        if batch:
            flush(batch)

    docs.foreachPartition(send_partition)


def route_failed_writes(results: DataFrame, drop_malformed: bool = False) -> DataFrame:
    """Decide per write result: ``ok``, ``retry`` (queue full), ``drop`` or ``fail``.

    ``results`` has a ``status`` column. Queue-full rejections are retried;
    malformed documents are dropped into a dead-letter table when
    ``drop_malformed`` is set; everything else fails the batch. Writing the
    decided rows partitioned by ``action`` gives the retry and dead-letter
    tables in one pass.
    """
    status = F.col("status")
    action = (F.when(status < 300, F.lit("ok"))
              .when(status == QUEUE_FULL, F.lit("retry"))
              .when((status == MALFORMED) & F.lit(drop_malformed), F.lit("drop"))
              .otherwise(F.lit("fail")))
    return results.withColumn("action", action)
