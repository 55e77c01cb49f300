"""Reports over the ticket store: backlogs, workloads, timings and audit checks.

Aggregations reduce map-side before their shuffle (counts, min/max of
structs, ``max_by``), so a hot ticket, reporter or category is reduced in
every task before it meets the others.  Orderings inside one ticket's trail
use :func:`last_before` instead of a per-ticket window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.operators.common import (code_lookup, distinct_by, distinct_tickets, existing_ids,
                                         last_before, number_within)
from ticketflow.sources.tables import new_output_folder, write_table

STATUS_CHANGED = "estado_cambiado"
CREATED = "creada"
# Display name of the status every ticket starts in, as written in the audit trail.
INITIAL_STATUS_NAME = "Pendiente"


def backlog_by_status_priority(tickets: DataFrame, statuses: DataFrame,
                               priorities: DataFrame) -> DataFrame:
    """Distinct tickets per (status code, priority code); a dangling id gives a null code."""
    per_ids = (distinct_tickets(tickets.select("id", "status_id", "priority_id"))
               .groupBy("status_id", "priority_id").agg(F.count(F.lit(1)).alias("n")))
    coded = (per_ids.join(code_lookup(statuses, "status"), "status_id", "left")
             .join(code_lookup(priorities, "priority"), "priority_id", "left"))
    return coded.groupBy("status_code", "priority_code").agg(
        F.sum("n").cast("bigint").alias("tickets"))


def assignee_workload(tickets: DataFrame, statuses: DataFrame, users: DataFrame) -> DataFrame:
    """Assigned tickets per (assignee, status code), with the assignee's name."""
    per_ids = (distinct_tickets(tickets.select("id", "assignee_id", "status_id"))
               .where(F.col("assignee_id").isNotNull())
               .groupBy("assignee_id", "status_id").agg(F.count(F.lit(1)).alias("n")))
    coded = per_ids.join(code_lookup(statuses, "status"), "status_id", "left")
    counts = coded.groupBy("assignee_id", "status_code").agg(F.sum("n").cast("bigint").alias("tickets"))
    names = users.select(F.col("id").alias("assignee_id"), F.col("full_name").alias("assignee_name"))
    return (counts.join(names, "assignee_id", "left")
            .select("assignee_id", "assignee_name", "status_code", "tickets"))


def ticket_state_as_of(history: DataFrame, tickets: DataFrame, as_of: Column) -> DataFrame:
    """Each existing ticket's status display name at ``as_of``, from its audit trail.

    Tickets created after ``as_of`` are left out; a ticket with no status
    change by then is still in its initial status.
    """
    h = history.where((F.col("changed_at") <= as_of) & F.col("action").isin(CREATED, STATUS_CHANGED))
    is_change = F.col("action") == STATUS_CHANGED
    per = h.groupBy("ticket_id").agg(
        F.min(F.when(F.col("action") == CREATED, F.col("changed_at"))).alias("created"),
        F.max_by(F.struct(F.col("new_value").alias("v"), F.col("changed_at").alias("t")),
                 F.when(is_change, F.struct("changed_at", "id"))).alias("last"))
    return (per.where(F.col("created").isNotNull())
            .join(existing_ids(tickets), "ticket_id", "left_semi")
            .select("ticket_id",
                    F.when(F.col("last").isNotNull(), F.col("last.v"))
                    .otherwise(F.lit(INITIAL_STATUS_NAME)).alias("status_name"),
                    F.coalesce(F.col("last.t"), F.col("created")).alias("last_change_at")))


def status_durations(history: DataFrame) -> DataFrame:
    """Time each ticket spent in each status name, from consecutive status-change rows.

    Each status row opens a span that the next one closes; the last span is
    open and not counted.
    """
    changes = history.where(F.col("action") == STATUS_CHANGED).select(
        "ticket_id", "id", "changed_at", F.struct("changed_at", "new_value").alias("span"))
    spans = (last_before(changes, "ticket_id", ["changed_at", "id"], ["span"])
             .where(F.col("span_before").isNotNull())
             .select("ticket_id", F.col("span_before.new_value").alias("status_name"),
                     F.col("span_before.changed_at").alias("opened_at"), F.col("changed_at").alias("ended_at")))
    micros = F.unix_micros("ended_at") - F.unix_micros("opened_at")
    return (spans.groupBy("ticket_id", "status_name")
            .agg(F.sum(micros).alias("_us"), F.count(F.lit(1)).alias("spans"))
            .select("ticket_id", "status_name",
                    F.floor(F.col("_us") / F.lit(1_000_000)).cast("bigint").alias("seconds"),
                    "spans"))


def audit_consistency_check(tickets: DataFrame, statuses: DataFrame, history: DataFrame) -> DataFrame:
    """Tickets whose current status name differs from the last status change logged."""
    last = (history.where(F.col("action") == STATUS_CHANGED)
            .groupBy("ticket_id")
            .agg(F.max_by("new_value", F.struct("changed_at", "id")).alias("last_logged")))
    current = (distinct_tickets(tickets.select("id", "status_id"))
               .join(code_lookup(statuses, "status"), "status_id", "left")
               .select(F.col("id").alias("ticket_id"), F.col("status_name").alias("current")))
    return (current.join(last, "ticket_id")
            .where(~F.col("current").eqNullSafe(F.col("last_logged")))
            .select("ticket_id", "current", "last_logged"))


def top_commented_tickets(tickets: DataFrame, comments: DataFrame, k: int = 20) -> DataFrame:
    """The k existing tickets with the most distinct comments (ties: smaller id first)."""
    counts = (distinct_by(comments.select("id", "ticket_id"), "id")
              .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("comments"))
              .join(existing_ids(tickets), "ticket_id", "left_semi"))
    order = [F.col("comments").desc(), F.col("ticket_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ticket_id", "comments")


def first_response_times(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Time from ticket creation to the first comment by someone other than the reporter.

    Each person's first comment on a ticket is found before the join, so a
    busy ticket meets its reporter with one row per person.
    """
    t = distinct_tickets(tickets.select("id", "reporter_id", "created_at")).select(
        F.col("id").alias("ticket_id"), "reporter_id", F.col("created_at").alias("opened_at"))
    per_person = comments.groupBy("ticket_id", "user_id").agg(
        F.min(F.struct("created_at", "id")).alias("c"))
    replies = per_person.join(t, "ticket_id").where(F.col("user_id") != F.col("reporter_id"))
    first = replies.groupBy("ticket_id").agg(
        F.min(F.struct("c.created_at", "c.id", "user_id", "opened_at")).alias("f"))
    micros = F.unix_micros("f.created_at") - F.unix_micros("f.opened_at")
    return first.select("ticket_id", F.col("f.user_id").alias("responder_id"),
                        F.col("f.created_at").alias("first_response_at"),
                        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("seconds"))


def resolution_time_percentiles(tickets: DataFrame, priorities: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Per priority code: resolved tickets, and approximate median and p90 of hours to resolve.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    shuffle carries summaries rather than rows; ``accuracy`` 10,000 bounds the
    rank error at 1/10,000 of the group size.
    """
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    resolved = (distinct_tickets(tickets.select("id", "priority_id", "created_at", "resolved_at"))
                .where(F.col("resolved_at").isNotNull())
                .join(code_lookup(priorities, "priority"), "priority_id", "left")
                .select("priority_code", hours.alias("h")))
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    return (resolved.groupBy("priority_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("priority_code", "n", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours")))


def distinct_commenters_per_category(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct people commenting per ticket category (null category is a group).

    Counted exactly in two aggregation steps: distinct (ticket, author) pairs
    reduce before the join, distinct (category, author) pairs after it.
    """
    pairs = comments.select("ticket_id", "user_id").distinct()
    cats = distinct_tickets(tickets.select("id", "category_id")).select(
        F.col("id").alias("ticket_id"), "category_id")
    people = pairs.join(cats, "ticket_id").select("category_id", "user_id").distinct()
    return people.groupBy("category_id").agg(F.count(F.lit(1)).alias("people"))


# Status codes after which a ticket counts as closed.
CLOSED_CODES = ("resuelta", "cerrada", "cancelada")


def reopened_tickets(history: DataFrame, statuses: DataFrame, tickets: DataFrame) -> DataFrame:
    """Existing tickets moved from a closed status back to an open one, per its audit trail.

    Status rows carry display names, so closed names come from the status
    catalog.  One row per reopened ticket: how often, and the last time.
    """
    names = statuses.where(F.col("code").isin(*CLOSED_CODES)).select(F.col("name").alias("old_value"))
    open_names = statuses.where(~F.col("code").isin(*CLOSED_CODES)).select(F.col("name").alias("new_value"))
    moves = (history.where(F.col("action") == STATUS_CHANGED)
             .join(names.distinct(), "old_value", "left_semi")
             .join(open_names.distinct(), "new_value", "left_semi"))
    return (moves.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("reopenings"),
                                           F.max("changed_at").alias("last_reopened_at"))
            .join(existing_ids(tickets), "ticket_id", "left_semi"))


ASSIGNED = "responsable_asignado"
RESOLVED_NAME = "Resuelta"
# Display names of the statuses in which a ticket is no longer open.
CLOSED_NAMES = (RESOLVED_NAME, "Cerrada", "Cancelada")


def assignee_response_times(history: DataFrame) -> DataFrame:
    """Per assignee name: assignments, how many were followed by a status change, and the mean and median wait in seconds.

    The trail is scanned backwards, so the last status change seen is the next one
    to come.  Medians are read off ranks: no task holds a whole group's waits.
    """
    at = F.unix_micros("changed_at")
    trail = history.where(F.col("action").isin(ASSIGNED, STATUS_CHANGED)).select(
        "ticket_id", "action", F.col("new_value").alias("assignee"), (-at).alias("back"), (-F.col("id")).alias("back_id"),
        F.when(F.col("action") == STATUS_CHANGED, at).alias("change"))
    waits = (last_before(trail, "ticket_id", ["back", "back_id"], ["change"]).where(F.col("action") == ASSIGNED)
             .select("assignee", F.col("back_id").alias("id"), (F.col("change_before") + F.col("back")).alias("wait")))
    ranked = number_within(waits, "assignee", [("wait", True), ("id", False)], "rank")  # unanswered ones come last
    totals = write_table(ranked.groupBy("assignee").agg(
        F.count("*").alias("assignments"), F.count("wait").alias("answered"), (F.avg("wait") / 1e6).alias("mean_seconds")),
        new_output_folder(history.sparkSession, "response_times"), "totals")
    n = F.col("answered")
    sizes = totals.select(F.col("assignee").alias("_of"), "answered")
    middle = (ranked.join(sizes, F.col("assignee").eqNullSafe(F.col("_of")))
              .where(F.col("rank").isin(F.floor((n + 1) / 2), F.floor(n / 2) + 1) & F.col("wait").isNotNull())
              .groupBy("_of").agg((F.avg("wait") / 1e6).alias("median_seconds")))
    return totals.join(middle, F.col("assignee").eqNullSafe(F.col("_of")), "left").drop("_of")


def monthly_building_report(tickets: DataFrame, locations: DataFrame, history: DataFrame) -> DataFrame:
    """Per month and building: tickets opened, resolved and still open at the month's end.

    Each ticket is reduced to the months in which it opened or closed; summed up over
    the calendar, these pluses and minuses give the open tickets.
    """
    places = locations.select(F.col("id").alias("location_id"), "building")
    known = (distinct_tickets(tickets.select("id", "location_id", "created_at")).join(places, "location_id", "left")
             .select(F.col("id").alias("ticket_id"), "building", "created_at", F.trunc("created_at", "month").alias("opened")))
    is_change = F.col("action") == STATUS_CHANGED
    open_after = ~F.coalesce(F.col("new_value").isin(*CLOSED_NAMES), F.lit(False))
    months = (history.groupBy("ticket_id", F.trunc("changed_at", "month").alias("month"))
              .agg(F.max(F.when(is_change, F.struct("changed_at", "id", open_after.alias("open")))).alias("last"),
                   F.max(F.coalesce(is_change & (F.col("new_value") == RESOLVED_NAME), F.lit(False))).alias("resolved")))
    moves = write_table(months.join(known, "ticket_id"), new_output_folder(tickets.sparkSession, "months"), "moves")

    # A change dated before the ticket itself counts from the ticket's first month on.
    states = (moves.where("last is not null").select("ticket_id", "building", F.greatest("month", "opened").alias("month"), "last")
              .unionByName(known.select("ticket_id", "building", F.col("opened").alias("month"), F.lit(None).cast(
                  moves.schema["last"].dataType).alias("last")))
              .groupBy("ticket_id", "building", "month").agg(F.coalesce(F.max("last")["open"], F.lit(True)).cast("int").alias("open")))
    before = F.coalesce(F.lag("open").over(Window.partitionBy("ticket_id").orderBy("month")), F.lit(0))
    deltas = states.select("building", "month", (F.col("open") - before).alias("open"), F.lit(0).alias("opened"), F.lit(0).alias("resolved"))
    opened = known.select("building", F.col("opened").alias("month"), F.lit(0).alias("open"), F.lit(1).alias("opened"), F.lit(0).alias("resolved"))
    resolved = moves.where("resolved").select("building", "month", F.lit(0).alias("open"), F.lit(0).alias("opened"), F.lit(1).alias("resolved"))

    ends = known.select(F.col("opened").alias("month")).unionByName(moves.select("month")).agg(F.min("month").alias("low"), F.max("month").alias("high"))
    calendar = ends.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    frame = known.select("building").distinct().join(F.broadcast(calendar))
    rows = frame.select("building", "month", *[F.lit(0).alias(c) for c in ("open", "opened", "resolved")]).unionByName(
        deltas).unionByName(opened).unionByName(resolved)
    sums = rows.groupBy("month", "building").agg(*[F.sum(c).alias(c) for c in ("opened", "resolved", "open")])
    running = F.sum("open").over(Window.partitionBy("building").orderBy("month"))
    return sums.select("month", "building", "opened", "resolved", running.alias("open_at_end"))
