"""Everything the ticket store holds under a person's id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.common import distinct_by

#: How the columns with person ids relate a record to the person, by table.
RELATIONS = {"users": {"id": "self"}, "tickets": {"reporter_id": "reporter", "assignee_id": "assignee"},
             "history": {"user_id": "author"}, "comments": {"user_id": "author"}, "attachments": {"user_id": "author"}}
#: Columns that say where a file lies, which are nobody's data.
LEFT_OUT = ("storage_path",)


def records_of_people(name: str, table: DataFrame) -> DataFrame:
    """The records of one table under every person they name: person_id, relation and the record.

    A record that names two people appears under both, each time without the other's id.
    """
    people = RELATIONS[name]
    rows = distinct_by(table, "id").drop(*LEFT_OUT)
    under = rows.select("*", F.explode(F.array(*[
        F.struct(F.col(c).alias("person_id"), F.lit(relation).alias("relation")) for c, relation in people.items()])).alias("_of"))
    own = {c: F.when(F.col(c) == F.col("_of.person_id"), F.col(c)) for c in people}
    return (under.where(F.col("_of.person_id").isNotNull())
            .select("_of.person_id", "_of.relation", *[own.get(c, F.col(c)).alias(c) for c in rows.columns]))


def overview(exported: dict[str, DataFrame]) -> DataFrame:
    """One row per person and record of the export: where it lies, what it is and when it was recorded."""
    ticket = {"users": F.lit(None).cast("bigint"), "tickets": F.col("id")}
    return reduce(DataFrame.unionByName, [df.select(
        "person_id", F.lit(name).alias("source"), "relation", F.col("id").cast("string").alias("record_id"),
        ticket.get(name, F.col("ticket_id")).alias("ticket_id"),
        F.col("changed_at" if name == "history" else "created_at").alias("recorded_at")) for name, df in exported.items()])
