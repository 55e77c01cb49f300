"""Alerts while reports come in: several people report problems at one place within an hour.

The state of each place and hour is who has reported and which commands were
counted, so a late or repeated command changes nothing but its own hour, and
the order of arrival doesn't matter.  Every row written holds the counts so far;
the row that reaches the threshold is the alert.  Sink and state share one
checkpoint, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticketflow.functions import claims as C
from ticketflow.streaming.commands import ROCKSDB, STATE_STORE, read_command_stream

COUNTS = "location_code string, hour timestamp, reporters bigint, reports bigint, is_alert boolean"


def incident_reports(commands: DataFrame, locations: DataFrame) -> DataFrame:
    """Who reported at which active place and in which hour, from create commands of known people."""
    places = locations.where("active").select(F.col("code").alias("location_code")).distinct()
    return (commands.where(F.col("op") == "create").join(places, "location_code", "left_semi")
            .select("location_code", F.date_trunc("hour", "ts").alias("hour"), "seq", C.actor(F.col("claims"))["actor_id"].alias("actor_id"))
            .where(F.col("actor_id").isNotNull()))


def start_alerts(spark: SparkSession, source: str, locations: DataFrame, target: str, min_reporters: int = 2,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write the counts of every place and hour with enough reporters to ``target/alerts`` as they change."""

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        people, seen = map(set, state.get) if state.exists else (set(), set())
        before = len(people), len(seen)
        for rows in batches:
            people.update(rows.actor_id)
            seen.update(map(int, rows.seq))
        if (len(people), len(seen)) != before:
            state.update((sorted(people), sorted(seen)))
            if len(people) >= min_reporters:
                yield pd.DataFrame([(*key, len(people), len(seen), before[0] < min_reporters)],
                                   columns=["location_code", "hour", "reporters", "reports", "is_alert"])

    reports = incident_reports(read_command_stream(spark, source, max_files_per_trigger), locations)
    counts = reports.groupBy("location_code", "hour").applyInPandasWithState(
        count, COUNTS, "people array<string>, seen array<bigint>", "append", GroupStateTimeout.NoTimeout)
    writer = (counts.writeStream.format("parquet").option("path", f"{target}/alerts")
              .option("checkpointLocation", f"{target}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query copies the session's settings when it starts; the state may outgrow memory.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def alerted(spark: SparkSession, target: str) -> DataFrame:
    """The latest counts of every place and hour that raised an alert."""
    written = spark.read.schema(COUNTS).parquet(f"{target}/alerts")
    return written.groupBy("location_code", "hour").agg(F.max("reporters").alias("reporters"), F.max("reports").alias("reports"))
