"""Tickets finished long ago, with everything attached to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Status codes after which a ticket may be archived.
FINISHED_CODES = ("cerrada", "cancelada")
#: The columns that tell when something happened, by table.
STAMPS = {"history": ("changed_at",), "comments": ("created_at", "updated_at"), "attachments": ("created_at",)}


def latest(*columns: str) -> Column:
    return F.max(F.greatest(*columns)) if len(columns) > 1 else F.max(*columns)


def finished_tickets(tickets: DataFrame, statuses: DataFrame, children: dict[str, DataFrame], as_of: Column, days: int) -> DataFrame:
    """ticket_id, last_activity_at and row counts of the finished tickets without activity for ``days`` before ``as_of``."""
    finished = statuses.where(F.col("code").isin(*FINISHED_CODES)).select(F.col("id").alias("status_id"))
    found = (tickets.join(finished, "status_id", "left_semi").groupBy(F.col("id").alias("ticket_id"))
             .agg(latest("created_at", "updated_at", "resolved_at").alias("at")))
    counts = {"history": "history_rows", "comments": "comment_rows", "attachments": "attachment_rows"}
    for name, count in counts.items():
        found = found.join(children[name].groupBy("ticket_id").agg(latest(*STAMPS[name]).alias(f"at_{name}"), F.count("*").alias(count)),
                           "ticket_id", "left")
    last = F.greatest("at", *[f"at_{name}" for name in counts])
    return (found.select("ticket_id", last.alias("last_activity_at"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.values()])
            .where(F.col("last_activity_at") < as_of - F.make_dt_interval(hours=F.lit(24 * days))))
