"""Reporting and export jobs over a store folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.operators import documents, probing, reports, search, similarity, suggest, versions
from ticketflow.sources.tables import new_output_folder, read_table, table_path, write_table


# Timestamps in exported JSON keep their microseconds and UTC offset.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def backlog_by_status_priority(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backlog_by_status_priority(*_t(spark, folder, "tickets", "statuses", "priorities"))


def assignee_workload(spark: SparkSession, folder: str) -> DataFrame:
    return reports.assignee_workload(*_t(spark, folder, "tickets", "statuses", "users"))


def audit_midpoint(history: DataFrame) -> Column:
    """The moment halfway between the first and the last audit entry (a scalar subquery)."""
    lo_hi = history.agg(F.unix_micros(F.min("changed_at")).alias("lo"),
                        F.unix_micros(F.max("changed_at")).alias("hi"))
    mid = lo_hi.select(F.timestamp_micros(
        (F.col("lo") + F.floor((F.col("hi") - F.col("lo")) / 2)).cast("bigint")))
    return mid.scalar()


def ticket_state_as_of(spark: SparkSession, folder: str,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Each ticket's status at ``as_of``; by default halfway through the audit trail."""
    history, tickets = _t(spark, folder, "history", "tickets")
    moment = audit_midpoint(history) if as_of is None else F.lit(as_of).cast(T.TimestampType())
    return reports.ticket_state_as_of(history, tickets, moment)


def status_durations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_durations(read_table(spark, folder, "history"))


def audit_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.audit_consistency_check(*_t(spark, folder, "tickets", "statuses", "history"))


def top_commented_tickets(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    tickets, comments = _t(spark, folder, "tickets", "comments")
    return reports.top_commented_tickets(tickets, comments, k)


def first_response_times(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_response_times(*_t(spark, folder, "tickets", "comments"))


def resolution_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_time_percentiles(*_t(spark, folder, "tickets", "priorities"))


def distinct_commenters_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_commenters_per_category(*_t(spark, folder, "tickets", "comments"))


def audit_trail_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every existing ticket's numbered audit trail, laid out for lookups by ticket.

    Files are range-partitioned and sorted on (ticket_id, position), so each
    file covers a contiguous span of tickets and Parquet min/max statistics
    let a lookup of one ticket skip every other file and row group.
    """
    history, tickets, users = _t(spark, folder, "history", "tickets", "users")
    trail = documents.audit_trail(history, tickets, users)
    out = table_path(target or new_output_folder(spark, "audit_trail_export"), "audit_trail")
    (trail.repartitionByRange("ticket_id", "position")
     .sortWithinPartitions("ticket_id", "position")
     .write.mode("errorifexists").parquet(out))
    return spark.read.schema(trail.schema).parquet(out)


def export_ticket_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per ticket (as an administrator sees it) and read them back."""
    names = ("tickets", "statuses", "priorities", "categories", "locations", "users",
             "history", "comments")
    docs = documents.ticket_documents(*_t(spark, folder, *names))
    out = f"{(target or new_output_folder(spark, 'export_ticket_documents')).rstrip('/')}/documents.json"
    (docs.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("timestampFormat", JSON_TIMESTAMP).json(out))
    return spark.read.schema(docs.schema).option("timestampFormat", JSON_TIMESTAMP).json(out)


def suggest_category(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested category for every uncategorized ticket, from the categorized ones."""
    return suggest.suggest_category(*_t(spark, folder, "tickets", "categories"))


def reopened_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets reopened after being resolved, closed or cancelled, from their audit trail."""
    return reports.reopened_tickets(*_t(spark, folder, "history", "statuses", "tickets"))


def group_repeat_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that report one incident in similar words, grouped, so that each incident is handled once."""
    return similarity.repeat_reports(read_table(spark, folder, "tickets"))


def similar_solved_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """For every open ticket the solved ones most like it, with how they were solved."""
    return similarity.similar_solved(*_t(spark, folder, "tickets", "statuses", "history"))


def assignee_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long tickets wait from being assigned to their next status change, per assignee."""
    return reports.assignee_response_times(read_table(spark, folder, "history"))


def monthly_building_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets opened, resolved and still open, per month and building."""
    return reports.monthly_building_report(*_t(spark, folder, "tickets", "locations", "history"))


def ticket_versions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every state each ticket has been in as a table, so that any past moment can be reported on."""
    names = ("tickets", "history", "priorities", "categories", "locations", "users")
    out = target or new_output_folder(spark, "ticket_versions")
    return write_table(versions.ticket_versions(*_t(spark, folder, *names)), out, "versions", sort_within=["ticket_id", "version"])


def detect_ticket_probing(spark: SparkSession, folder: str, hours: float = 24, min_tickets: int = 3) -> DataFrame:
    """Callers who tried several tickets of other people within a short time."""
    return probing.ticket_probing(*_t(spark, folder, "commands", "tickets"), hours, min_tickets)


def build_search_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the word index of tickets and comments, in order of words, so that a search reads only its own words."""
    index = search.word_index(*_t(spark, folder, "tickets", "comments")).repartitionByRange("word", "ticket_id")
    out = target or new_output_folder(spark, "build_search_index")
    return write_table(index, out, "words", sort_within=["word", "ticket_id"])
