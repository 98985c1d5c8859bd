"""Structured Streaming plumbing: landed tables as streams, run-until-caught-up.

Landed message tables are read as file streams with their declared schema,
so the same operators run live (new files as they land) or as a catch-up
run (``availableNow``) that processes everything present and stops. Either
way the checkpoint records the source position and state, so a stopped or
failed job resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.sources.tables import MESSAGE_ID, SCHEMAS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any store that Spark reads, is a folder."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(target) and store.getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table (``<base_dir>/<name>.parquet``) as a stream.

    A large table is a folder of part files; more may be added to it later.
    """
    return stream_folder(spark, base_dir, name, max_files_per_trigger, glob=f"{name}.parquet")


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Parquet files of ``folder`` (optionally matching ``glob``) with ``name``'s schema.

    Where ``glob`` names a folder inside ``folder``, its files are read.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Message ids are remembered for good, which takes a store on disk.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(SCHEMAS[name])
    if glob and is_folder(spark, f"{folder}/{glob}"):
        folder, glob = f"{folder}/{glob}", None
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_stream_messages(messages: DataFrame) -> DataFrame:
    """Keep the first landed copy of each message, however late it or a copy arrives.

    There is no time limit: one would drop late messages together with copies.
    The state is one id per message, spread over all tasks.
    """
    return messages.dropDuplicates(MESSAGE_ID)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; re-raise a failure."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
