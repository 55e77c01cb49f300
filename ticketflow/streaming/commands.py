"""Structured Streaming over the command log.

Two streaming jobs read command files as they land in a folder:

* :func:`start_validation` labels every new command and routes it to a
  quarantine or a pass-through table.  It uses the exactly-once Parquet file
  sink (its metadata log ignores files of an unfinished batch), and a
  streaming ``dropDuplicates`` on seq, so a restart never duplicates rows.
* :func:`start_apply` keeps the ticket store current.  Each micro-batch adds its
  commands to one table of everything received and applies that table to the
  snapshot with the batch replay.  The replay orders commands by seq and counts
  a repeated seq once, so late commands, redeliveries and retried batches need
  no handling of their own, and the store always equals the batch apply.  A
  batch costs one replay of the log since the snapshot: give a long stream
  large batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketflow import schemas as S
from ticketflow.functions import claims as C
from ticketflow.operators.common import distinct_tickets
from ticketflow.operators.replay import apply_commands
from ticketflow.operators.validation import command_errors
from ticketflow.sources.tables import Tables, load_store, path_exists, read_table, write_store

#: The tables that commands change; catalogs stay those of the snapshot.
CHANGING = ("users", "tickets", "history", "comments", "attachments")
STORES = "batch_id bigint, folder string"


def read_command_stream(spark: SparkSession, source: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Command files under ``source`` (a folder, or one file) as a stream, under the fixed schema."""
    reader = spark.readStream.schema(S.COMMANDS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        source = source + "*"
    return reader.parquet(source)


def route_commands(commands: DataFrame) -> DataFrame:
    """Add ``reason`` (unauthenticated, invalid or null) and ``route`` (quarantine or passed)."""
    a = C.actor(F.col("claims"))
    reason = (F.when(~a["authenticated"], F.lit("unauthenticated"))
              .when(F.size(command_errors()) > 0, F.lit("invalid")))
    return (commands.withColumn("reason", reason)
            .withColumn("route", F.when(F.col("reason").isNotNull(), F.lit("quarantine"))
                        .otherwise(F.lit("passed"))))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_validation(spark: SparkSession, source: str, target: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Route streamed commands to ``target/routed`` (partitioned by route), exactly once.

    Every seq ever received is remembered, so the state is kept in RocksDB,
    on disk, rather than in executor memory.
    """
    stream = read_command_stream(spark, source, max_files_per_trigger).dropDuplicates(["seq"])
    writer = (route_commands(stream).writeStream.format("parquet")
              .option("path", f"{target}/routed")
              .option("checkpointLocation", f"{target}/_checkpoint")
              .partitionBy("route"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query copies the session's settings when it starts.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """The quarantine written by :func:`start_validation`: seq, op, reason."""
    schema = T.StructType([*S.COMMANDS.schema.fields, T.StructField("reason", T.StringType()),
                           T.StructField("route", T.StringType())])
    routed = spark.read.schema(schema).parquet(f"{target}/routed")
    return routed.where(F.col("route") == "quarantine").select("seq", "op", "reason")


def apply_batch(spark: SparkSession, snapshot: str, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add a micro-batch to the commands received and write the store that they lead to."""
    received = f"{root}/received"
    batch.select(*S.COMMANDS.columns).write.mode("append").parquet(received)
    commands = spark.read.schema(S.COMMANDS.schema).parquet(received)
    folder = f"{root}/stores/{batch_id:09d}-{uuid.uuid4().hex[:12]}"
    write_store(apply_commands(load_store(spark, snapshot), commands).tables, folder, CHANGING)
    spark.createDataFrame([(batch_id, folder)], STORES).write.mode("append").parquet(f"{root}/written")


def start_apply(spark: SparkSession, snapshot: str, source: str, root: str,
                max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Keep a store current from a command stream; commands and stores are written under ``root``."""
    stream = read_command_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(spark, snapshot, root, df, batch_id))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_store(spark: SparkSession, snapshot: str, root: str) -> Tables:
    """The store after the last batch; the snapshot if there was none."""
    store = load_store(spark, snapshot)
    if not path_exists(spark, f"{root}/written"):
        return store
    last = spark.read.schema(STORES).parquet(f"{root}/written").orderBy(F.col("batch_id").desc()).first()
    return store.with_(**{name: read_table(spark, last["folder"], name) for name in CHANGING})


def current_backlog(spark: SparkSession, snapshot: str, root: str) -> DataFrame:
    """Ticket counts per status code of the current store (null code: dangling id)."""
    store = current_store(spark, snapshot, root)
    codes = store.statuses.select(F.col("id").alias("status_id"), F.col("code").alias("status_code"))
    return (distinct_tickets(store.tickets.select("id", "status_id")).groupBy("status_id").agg(F.count("*").alias("n"))
            .join(codes, "status_id", "left").groupBy("status_code").agg(F.sum("n").alias("tickets")))
