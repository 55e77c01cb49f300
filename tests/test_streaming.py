"""Streaming jobs end in the same state as the batch jobs, also across restarts."""

from __future__ import annotations

import pathlib
import tempfile

from pyspark.sql import functions as F
from ticketflow.operators.reports import backlog_by_status_priority
from ticketflow.plans import streams
from ticketflow.sources.tables import load_commands
from ticketflow.streaming import commands as streaming

from compare import spark_rows


def _split_log(spark, folder, parts=3):
    """Write the command log as ``parts`` files in seq order into a new landing folder."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    commands = load_commands(spark, folder)
    bounds = commands.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        (commands.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1)
         .write.parquet(f"{landing}/part={i}"))
    return landing, commands


def test_stream_validation_is_exactly_once(spark, odd):
    landing, commands = _split_log(spark, odd)
    target = tempfile.mkdtemp(prefix="validate-", dir="/tmp")
    first = streaming.start_validation(spark, f"{landing}/part=0", target)
    first.awaitTermination()
    streaming.start_validation(spark, landing, target, max_files_per_trigger=1).awaitTermination()
    streaming.start_validation(spark, landing, target).awaitTermination()
    assert list(pathlib.Path(target, "_checkpoint/state").rglob("*.zip")), "state is not kept in RocksDB"
    got = streaming.quarantined(spark, target)
    assert got.count() == got.select("seq").distinct().count()
    batch = streaming.route_commands(commands.dropDuplicates(["seq"])) \
        .where(F.col("route") == "quarantine").select("seq", "op", "reason")
    assert spark_rows(got) == spark_rows(batch)
    fresh = tempfile.mkdtemp(prefix="validate-", dir="/tmp")
    assert spark_rows(streams.stream_command_validation(spark, odd, target=fresh)) == spark_rows(batch)
