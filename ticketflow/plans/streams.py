"""Streaming jobs: run a stream over a store folder's command log to completion.

Each job reads the command log as a stream (``availableNow``: every command
present, in as many micro-batches as the source needs, then stop), writes
under a fresh folder and returns the result read from what it wrote.
Started again on the same folder with the same checkpoint, a job resumes
where it stopped and adds nothing for commands it has already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.sources.tables import new_output_folder, read_table, table_path
from ticketflow.streaming import alerts
from ticketflow.streaming import commands as streaming


def stream_command_validation(spark: SparkSession, folder: str, target: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantined commands (seq, op, reason) after validating the log as a stream."""
    out = target or new_output_folder(spark, "stream_command_validation")
    query = streaming.start_validation(spark, table_path(folder, "commands"), out,
                                       max_files_per_trigger)
    query.awaitTermination()
    return streaming.quarantined(spark, out)


def stream_commands(spark: SparkSession, folder: str, root: str | None = None,
                    source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ticket table after applying the command stream on top of the folder's snapshot."""
    out = root or new_output_folder(spark, "stream_commands")
    query = streaming.start_apply(spark, folder, source or table_path(folder, "commands"), out,
                                  max_files_per_trigger)
    query.awaitTermination()
    return streaming.current_store(spark, folder, out).tickets


def stream_backlog_counts(spark: SparkSession, folder: str, root: str | None = None,
                          source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticket counts per status code, maintained batch by batch as the stream is applied."""
    out = root or new_output_folder(spark, "stream_backlog_counts")
    query = streaming.start_apply(spark, folder, source or table_path(folder, "commands"), out,
                                  max_files_per_trigger)
    query.awaitTermination()
    return streaming.current_backlog(spark, folder, out)


def stream_incident_alerts(spark: SparkSession, folder: str, target: str | None = None, source: str | None = None,
                           min_reporters: int = 2, max_files_per_trigger: int | None = None) -> DataFrame:
    """Places and hours with reports from at least ``min_reporters`` people, raised as the log is read as a stream."""
    out = target or new_output_folder(spark, "stream_incident_alerts")
    query = alerts.start_alerts(spark, source or table_path(folder, "commands"), read_table(spark, folder, "locations"), out,
                                min_reporters, max_files_per_trigger)
    query.awaitTermination()
    return alerts.alerted(spark, out)
