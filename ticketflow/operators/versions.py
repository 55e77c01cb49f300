"""Every state a ticket has been in, rebuilt from its audit trail.

The first version is the ticket as created: a field that was changed later
began with the value its first change replaced, any other field still has
the stored one.  Each change row then makes the next version.  A hot ticket's
versions are numbered and filled in range by range, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.common import code_lookup, distinct_tickets, existing_ids, last_before, number_within, person

STATUS, ASSIGNEE = "estado_cambiado", "responsable_asignado"
#: The column that each kind of change row sets.
SETS = {STATUS: "status_name", ASSIGNEE: "assignee_name", "titulo_actualizado": "title",
        "prioridad_actualizado": "priority_code", "categoria_actualizado": "category_code",
        "ubicacion_actualizado": "location_code"}
FIELDS = ("title", "status_name", "priority_code", "category_code", "location_code", "assignee_name")
#: A new ticket's status, and the one that an assignment turns it into.
PENDING, ASSIGNED = "Pendiente", "Asignada"


def ticket_versions(tickets: DataFrame, history: DataFrame, priorities: DataFrame, categories: DataFrame,
                    locations: DataFrame, users: DataFrame) -> DataFrame:
    """One row per ticket and version, with its period of validity and who made it.

    Periods follow the order of the audit trail, also where its times run backwards.
    """
    changes = (history.where(F.col("action").isin(*SETS)).join(existing_ids(tickets), "ticket_id", "left_semi"))
    stored = distinct_tickets(tickets)
    for catalog, prefix in ((priorities, "priority"), (categories, "category"), (locations, "location")):
        stored = stored.join(code_lookup(catalog, prefix), f"{prefix}_id", "left")
    stored = stored.join(person(users, "assignee_id", "assignee"), "assignee_id", "left")

    began = changes.groupBy(F.col("ticket_id").alias("id")).agg(*[
        F.min_by(F.struct("old_value"), F.when(F.col("action") == action, F.struct("changed_at", "id"))).alias(f"first_{field}")
        for action, field in SETS.items() if action != STATUS])

    def at_first(field: str):
        if field == "status_name":
            return F.lit(PENDING)
        first = F.col(f"first_{field}")
        return F.when(first.isNotNull(), first["old_value"]).otherwise(F.col(field))

    # A value is kept in a struct, so that a change to null counts as a change.
    created = stored.join(began, "id", "left").select(
        F.col("id").alias("ticket_id"), F.lit(0).alias("step"), F.lit(0).cast("bigint").alias("row_id"),
        F.col("created_at").alias("valid_from"), F.col("reporter_id").alias("changed_by"), F.lit(False).alias("assigns"),
        *[F.struct(at_first(f).alias("value")).alias(f) for f in FIELDS])
    field_of = {field: action for action, field in SETS.items()}
    changed = changes.select(
        "ticket_id", F.lit(1).alias("step"), F.col("id").alias("row_id"), F.col("changed_at").alias("valid_from"),
        F.col("user_id").alias("changed_by"), (F.col("action") == ASSIGNEE).alias("assigns"),
        *[F.when(F.col("action") == field_of[f], F.struct(F.col("new_value").alias("value"))).alias(f) for f in FIELDS])
    numbered = number_within(created.unionByName(changed), "ticket_id",
                             [("step", False), ("valid_from", False), ("row_id", False)], "version")
    numbered = numbered.withColumns({
        "version": (F.col("version") - 1).cast("bigint"),
        "status_at": F.when(F.col("status_name").isNotNull(), F.col("version")),
        "assigned_at": F.when(F.col("assigns"), F.col("version"))})
    filled = last_before(numbered, "ticket_id", ["version"], [*FIELDS, "status_at", "assigned_at"])

    def now(name: str):
        return F.coalesce(name, f"{name}_before")

    status = now("status_name")["value"]
    taken = (status == PENDING) & (now("assigned_at") > now("status_at"))
    until = numbered.select("ticket_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    values = {f: now(f)["value"] for f in FIELDS} | {"status_name": F.when(taken, ASSIGNED).otherwise(status)}
    return (filled.join(until, ["ticket_id", "version"], "left")
            .select("ticket_id", "version", "valid_from", "valid_to", "changed_by",
                    *[values[f].alias(f) for f in FIELDS]))
