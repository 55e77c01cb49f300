"""Callers who try many tickets of other people within a short time.

How many different tickets a period holds changes only where an attempt enters
or leaves it.  Each attempt therefore counts for the starting points of one
interval: periods that hold it, but no earlier attempt on the same ticket.  The
intervals become plus and minus events, and a running sum over them gives the
count for every starting point at once, however busy a caller is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions import claims as C
from ticketflow.operators.common import carry_over, distinct_by, even_ranges, last_before, owners


def foreign_attempts(commands: DataFrame, tickets: DataFrame) -> DataFrame:
    """actor_id, ticket_id and time (microseconds) of every request about a ticket that isn't the caller's.

    Administrators may work on any ticket; a missing ticket is nobody's.
    """
    asked = (C.with_actor(distinct_by(commands.select("seq", "op", "ts", "ticket_id", "claims"), "seq"))
             .where((F.col("op") != "create") & F.col("ticket_id").isNotNull() & F.col("actor_id").isNotNull() & ~F.col("is_admin"))
             .select("actor_id", "ticket_id", F.unix_micros("ts").alias("at")))
    return (asked.join(owners(tickets), "ticket_id", "left").where(~F.col("reporter_id").eqNullSafe(F.col("actor_id")))
            .select("actor_id", "ticket_id", "at"))


def ticket_probing(commands: DataFrame, tickets: DataFrame, hours: float = 24, min_tickets: int = 3) -> DataFrame:
    """Callers with attempts on at least ``min_tickets`` different foreign tickets within ``hours``, both ends included."""
    span = round(hours * 3_600_000_000)
    # One row per caller, ticket and moment; repeats only count in the totals.
    tries = (foreign_attempts(commands, tickets).groupBy("actor_id", "ticket_id", "at").agg(F.count("*").alias("n"))
             .withColumn("pair", F.struct("actor_id", "ticket_id")))
    tries = last_before(tries, "pair", ["at"], ["at"])
    enters = F.greatest(F.col("at") - span, F.col("at_before") + 1)
    events = (tries.select("actor_id", F.inline(F.array(
        F.struct(enters.alias("at"), F.lit(1).alias("change"), F.lit(0).alias("starts")),
        F.struct((F.col("at") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        F.struct(F.col("at").alias("at"), F.lit(0).alias("change"), F.lit(1).alias("starts")))))
        .groupBy("actor_id", "at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts")))
    laid = even_ranges(events, F.col("actor_id"), F.col("at"))
    so_far = Window.partitionBy("actor_id", "_slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = carry_over(laid.withColumn("near", F.sum("change").over(so_far)), laid, ["actor_id"],
                         {"far": F.sum("change")}, F.sum)
    tickets_then = F.col("near") + F.coalesce("far", F.lit(0))
    most = (counted.where("starts = 1").groupBy("actor_id")
            .agg(F.max(F.struct(tickets_then.alias("tickets"), (-F.col("at")).alias("before"))).alias("most"))
            .where(F.col("most.tickets") >= min_tickets))
    totals = (tries.groupBy("actor_id", "ticket_id").agg(F.sum("n").alias("n"))
              .groupBy("actor_id").agg(F.sum("n").alias("attempts"), F.count("*").alias("tickets")))
    return most.join(totals, "actor_id").select(
        "actor_id", F.col("most.tickets").alias("most_tickets"), F.timestamp_micros(-F.col("most.before")).alias("first_at"),
        "attempts", "tickets")
