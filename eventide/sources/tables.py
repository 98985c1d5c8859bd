"""Explicit schemas of the landed tables and readers for them.

Nothing is inferred from data: every read passes a schema, so a column that
changes type upstream fails loudly instead of silently re-typing a job, and
Parquet only decodes the columns a job actually selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import bound_tasks

SCHEMAS: dict[str, str] = {
    # Shopping actions as landed from the action topic.
    "action_feed": ("topic string, partition int, offset bigint, msg_key string, "
                    "line string, broker_ts timestamp"),
    "products": ("product_id bigint, product_name string, color string, diameter string, "
                 "style string, material string, country string"),
    "shoppers": "user_id bigint, sex string, age string",
    # Other landed topics, one row per message.
    "topic_log": ("topic string, partition int, offset bigint, msg_key string, "
                  "value string, broker_ts timestamp"),
    "topic_positions": ("consumer_group string, topic string, partition int, "
                        "committed_offset bigint"),
    # Answers of the search store to each attempt to index a metric.
    "index_responses": ("topic string, partition int, offset bigint, attempt int, status int, "
                        "responded_ts timestamp, error_types array<string>"),
    # Queue broker log.
    "mq_messages": ("topic string, queue_id int, queue_offset bigint, tags string, "
                    "msg_keys string, body string, correlation_id string, delay_level int, "
                    "born_ts timestamp, store_ts timestamp, redelivered boolean"),
    "consumer_offsets": ("consumer_group string, topic string, queue_id int, "
                         "committed_offset bigint, restored_offset bigint"),
    # Wide-column store dump, one row per cell version.
    "cell_versions": ("table_name string, row_key string, family string, qualifier string, "
                      "value string, version bigint"),
    "file_lines": "path string, line_no bigint, line string",
    "daily_names": "user string, name string, dt string",
    "orders": ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
               "o_orderdate timestamp_ntz, o_orderpriority string"),
    "customer": ("c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                 "c_mktsegment string"),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
}

MESSAGE_ID = ["topic", "partition", "offset"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    Jobs compute and format times in UTC (zone-specific text such as daily
    folder names is derived explicitly), so reading a landed table pins the
    session time zone to UTC. It also bounds what one task reads and holds.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    bound_tasks(spark, table_bytes(table))
    return table


def table_bytes(table: DataFrame) -> int:
    """Size of a table's files, as Spark has listed them."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def distinct_messages(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per message identity.

    Landed copies of a message are identical rows, so any survivor is right.
    ``dropDuplicates`` plans as a hash aggregate with a map-side partial step:
    copies collapse inside each input task before the shuffle, so even a
    message landed millions of times ships at most once per task. The shuffle
    is keyed on the message position, which is unique, so it is never skewed.
    """
    return df.dropDuplicates(key or MESSAGE_ID)


def topic_rows(spark: SparkSession, base_dir: str, topics: list[str] | str,
               table: str = "topic_log") -> DataFrame:
    """Landed rows of the given topics (copies included), topic filter pushed down."""
    if isinstance(topics, str):
        topics = [topics]
    return read_table(spark, base_dir, table).where(F.col("topic").isin(topics))


def topic_messages(spark: SparkSession, base_dir: str, topics: list[str] | str,
                   columns: list[str] | None = None, table: str = "topic_log") -> DataFrame:
    """Distinct messages of the given topics of a landed topic table.

    The topic filter is pushed into the Parquet scan, and only the requested
    columns (plus the message identity) are decoded.
    """
    if isinstance(topics, str):
        topics = [topics]
    df = read_table(spark, base_dir, table).where(F.col("topic").isin(topics))
    if columns is not None:
        keep = list(dict.fromkeys(MESSAGE_ID + columns))
        df = df.select(*keep)
    return distinct_messages(df)
