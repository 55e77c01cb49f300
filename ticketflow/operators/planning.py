"""Who takes each unassigned ticket, so that workloads end even.

Giving every ticket in turn to the least loaded person fills free places in one
fixed order: by load, then by person.  So the plan needs no loop: the places up
to the level where all tickets fit are listed and numbered, and the nth ticket
takes the nth place.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.operators.common import dense_number, distinct_tickets
from ticketflow.operators.similarity import OPEN_CODES

#: Stored roles, written exactly so, whose holders take tickets.
ASSIGNABLE_ROLES = ("tecnico", "administrador")
#: Places that one row lists before it is spread over the cluster.
BLOCK = 100_000
#: Login claims the planned commands carry.
PLANNER = {"user_id": "planner", "role": "administrador"}


def final_level(loads: DataFrame, wanted: int) -> int:
    """The lowest load that nobody needs to exceed when ``wanted`` more tickets are given out.

    ``loads`` has one row per person; only one row per different load is ordered.
    """
    upto = Window.orderBy("load")
    steps = (loads.groupBy("load").agg(F.count("*").alias("n"))
             .withColumns({"people": F.sum("n").over(upto), "held": F.sum(F.col("n") * F.col("load")).over(upto),
                           "next": F.lead("load").over(upto)}))
    level = F.ceil((F.col("held") + wanted) / F.col("people"))
    fits = F.col("next").isNull() | (level <= F.col("next"))
    return steps.where(fits).agg(F.min(level)).first()[0]


def plan_assignments(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame, users: DataFrame) -> DataFrame:
    """ticket_id, assignee_id and load_after of every open ticket without an assignee.

    Urgent tickets go first, then older ones.  Each goes to the active technician
    with the fewest open tickets at that point (ties: the smallest id).  Without
    technicians or such tickets there are no rows.
    """
    open_ids = statuses.where(F.col("code").isin(*OPEN_CODES)).select(F.col("id").alias("status_id"))
    waiting = distinct_tickets(tickets.select("id", "status_id", "priority_id", "created_at", "assignee_id")).join(
        open_ids, "status_id", "left_semi")
    people = users.where(F.col("active") & F.col("role").isin(*ASSIGNABLE_ROLES)).select(F.col("id").alias("assignee_id")).distinct()
    held = waiting.groupBy("assignee_id").agg(F.count("*").alias("held"))
    loads = people.join(held, "assignee_id", "left").select("assignee_id", F.coalesce("held", F.lit(0)).alias("load"))
    levels = priorities.select(F.col("id").alias("priority_id"), (-F.col("level")).alias("urgency"))
    free = (waiting.where(F.col("assignee_id").isNull()).join(levels, "priority_id", "left")
            .select("id", "created_at", F.coalesce("urgency", F.lit(2 ** 31 - 1)).alias("urgency")))
    wanted = free.count()
    if not wanted or loads.isEmpty():
        return tickets.sparkSession.createDataFrame([], "ticket_id bigint, assignee_id string, load_after bigint")
    top = F.lit(final_level(loads, wanted))
    blocks = loads.where(F.col("load") < top).select("assignee_id", F.explode(F.sequence("load", top - 1, F.lit(BLOCK))).alias("low"))
    places = blocks.repartition("assignee_id", "low").select("assignee_id", F.explode(
        F.sequence("low", F.least(top, F.col("low") + BLOCK) - 1)).alias("load"))
    places = dense_number(places, ["load", "assignee_id"], F.lit(0), "turn")
    turns = dense_number(free, ["urgency", "created_at", "id"], F.lit(0), "turn")
    return turns.join(places, "turn").select(F.col("id").alias("ticket_id"), "assignee_id", (F.col("load") + 1).cast("long").alias("load_after"))


def assign_commands(plan: DataFrame, at: datetime, after_seq: int = 0, claims: dict[str, str] = PLANNER) -> DataFrame:
    """The plan as assign commands of the command log, numbered from ``after_seq`` on in ticket order."""
    values = {"seq": F.col("seq"), "ts": F.lit(at), "op": F.lit("assign"), "ticket_id": F.col("ticket_id"),
              "claims": F.lit(json.dumps(claims)), "assignee_id": F.col("assignee_id")}
    numbered = dense_number(plan, ["ticket_id"], F.lit(after_seq), "seq")
    return numbered.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.COMMANDS.schema.fields])
