"""Validation of commands and stored records, and data-quality checks.

A request service rejects one bad request with an error; over a table of
requests every row is labelled with the rules it breaks and bad rows are
quarantined instead.  The store checks find what a relational store's keys
and constraints would have refused: repeated keys, missing required values
and dangling references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.operators.common import distinct_by, existing_ids, owners

TITLE_MAX = 200


def _rules(*pairs: tuple[Column, str]) -> Column:
    """Sorted array of the names whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in pairs])))


def command_errors(op: Column | None = None) -> Column:
    """The request rules a command breaks, as a sorted array of rule names.

    Lengths count characters and nothing is trimmed, so ' ' is a valid
    title.  Payload columns an op does not use are never checked.
    """
    op = F.col("op") if op is None else op
    title, desc, content = F.col("title"), F.col("description"), F.col("content")
    bad_title_len = (F.length(title) == 0) | (F.length(title) > TITLE_MAX)
    create = _rules((title.isNull(), "title_missing"),
                    (title.isNotNull() & bad_title_len, "title_length"),
                    (desc.isNull(), "description_missing"),
                    (desc == "", "description_empty"))
    update = _rules((title.isNotNull() & bad_title_len, "title_length"),
                    (desc == "", "description_empty"))
    assign = _rules((F.col("assignee_id").isNull(), "assignee_missing"))
    set_status = _rules((F.col("status_code").isNull(), "status_missing"))
    comment = _rules((content.isNull(), "content_missing"), (content == "", "content_empty"))
    none = F.array().cast("array<string>")
    return (F.when(op == "create", create).when(op == "update", update)
            .when(op == "assign", assign).when(op == "set_status", set_status)
            .when(op == "comment", comment).when(op == "delete", none)
            .otherwise(F.array(F.lit("unknown_op"))))


def validate_commands(commands: DataFrame) -> DataFrame:
    """Per seq: op, the sorted rule names it breaks, and whether it is valid."""
    errors = command_errors()
    return (distinct_by(commands, "seq")
            .select("seq", "op", errors.alias("errors"))
            .withColumn("valid", F.size("errors") == 0))


# Record rules of stored users and catalogs: required columns and text limits.
RECORD_RULES: dict[str, tuple[tuple[str, ...], dict[str, int]]] = {
    "users": (("id", "email", "role"), {"id": 100, "email": 255, "role": 50, "full_name": 200}),
    "statuses": (("code", "name"), {"code": 20, "name": 50}),
    "priorities": (("code", "name"), {"code": 20, "name": 50, "color": 7}),
    "categories": (("code", "name"), {"code": 50, "name": 100}),
    "locations": (("code", "name"), {"code": 50, "name": 200, "building": 100, "floor": 20}),
}


def validate_records(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, first-column value, rule) broken by some row.

    Empty strings are present values and pass; nothing is trimmed.
    """
    parts = []
    for name, (required, limits) in RECORD_RULES.items():
        df = tables[name]
        key = S.ALL[name].key
        checks = [(F.col(c).isNull(), f"{c}_missing") for c in required]
        checks += [(F.length(c) > n, f"{c}_length") for c, n in limits.items()]
        broken = df.select(F.col(key).cast("string").alias("row_id"),
                           F.explode(_rules(*checks)).alias("rule"))
        parts.append(broken.select(F.lit(name).alias("table"), "row_id", "rule"))
    return reduce(DataFrame.unionByName, parts).distinct()


# Columns each stored table requires, besides its first column.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "tickets": ("title", "description", "status_id", "priority_id", "reporter_id", "created_at"),
    "history": ("ticket_id", "action", "user_id", "changed_at"),
    "comments": ("ticket_id", "user_id", "content", "is_internal", "created_at"),
    "attachments": ("ticket_id", "file_name", "storage_path", "user_id", "created_at"),
    "users": ("email", "role", "active"),
    "statuses": ("code", "name", "active"),
    "priorities": ("code", "name", "active"),
    "categories": ("code", "name", "active"),
    "locations": ("code", "name", "active"),
}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, unique-code and not-null violations in every stored table.

    Each check is one aggregate per table (partial counts per key before the
    shuffle), and not-null counts for all columns come from a single pass.
    """
    out = []
    schema = "table string, kind string, value string, rows bigint"
    for name, required in REQUIRED_COLUMNS.items():
        df = tables[name]
        key = S.ALL[name].key
        pk = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") > 1)
              .select(F.lit(name).alias("table"), F.lit("primary_key").alias("kind"),
                      F.col(key).cast("string").alias("value"), "rows"))
        out.append(pk)
        if name in S.CATALOGS:
            uc = (df.where(F.col("code").isNotNull()).groupBy("code")
                  .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                  .select(F.lit(name).alias("table"), F.lit("unique_code").alias("kind"),
                          F.col("code").alias("value"), "rows"))
            out.append(uc)
        cols = (key, *required)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("value"), F.col(c).alias("rows")) for c in cols])).alias("n"))
        out.append(stacked.where(F.col("n.rows") > 0).select(
            F.lit(name).alias("table"), F.lit("not_null").alias("kind"),
            F.col("n.value").alias("value"), F.col("n.rows").cast("bigint").alias("rows")))
    result = reduce(DataFrame.unionByName, out)
    return result.select(*[F.col(c.split()[0]) for c in schema.split(", ")])


def check_foreign_keys(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame,
                       categories: DataFrame, history: DataFrame, comments: DataFrame,
                       attachments: DataFrame) -> DataFrame:
    """Dangling references: ticket catalog ids with no catalog row (inactive rows
    count as existing) and child rows with no ticket.  Null keys pass."""
    parts = []
    for column, catalog in (("status_id", statuses), ("priority_id", priorities),
                            ("category_id", categories)):
        ids = catalog.select(F.col("id").alias(column))
        parts.append(tickets.where(F.col(column).isNotNull()).join(ids, column, "left_anti")
                     .select(F.lit("tickets").alias("table"), F.lit(column).alias("column"),
                             F.col("id").alias("row_id"),
                             F.col(column).cast("bigint").alias("ref_value")))
    ids = existing_ids(tickets)
    for name, child in (("history", history), ("comments", comments), ("attachments", attachments)):
        parts.append(child.where(F.col("ticket_id").isNotNull()).join(ids, "ticket_id", "left_anti")
                     .select(F.lit(name).alias("table"), F.lit("ticket_id").alias("column"),
                             F.col("id").alias("row_id"), F.col("ticket_id").alias("ref_value")))
    return reduce(DataFrame.unionByName, parts).distinct()


def check_targets(commands: DataFrame, tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Per non-create seq: does its ticket exist in the snapshot, and (assign only) its assignee."""
    c = distinct_by(commands.select("seq", "op", "ticket_id", "assignee_id"), "seq") \
        .where(F.col("op") != "create")
    found = owners(tickets).select("ticket_id", F.lit(True).alias("_t"))
    people = users.select(F.col("id").alias("assignee_id"), F.lit(True).alias("_u"))
    out = c.join(found, "ticket_id", "left").join(people, "assignee_id", "left")
    known = F.coalesce(F.col("_u"), F.lit(False)) & F.coalesce(F.col("assignee_id") != "", F.lit(False))
    assignee = F.when(F.col("op") == "assign", known)
    return out.select("seq", "op", F.coalesce(F.col("_t"), F.lit(False)).alias("ticket_exists"),
                      assignee.alias("assignee_exists"))


def purge_orphans(tickets: DataFrame, children: dict[str, DataFrame]):
    """Split each child table into rows whose ticket exists and orphans."""
    ids = existing_ids(tickets)
    kept = {n: df.join(ids, "ticket_id", "left_semi") for n, df in children.items()}
    orphans = {n: df.join(ids, "ticket_id", "left_anti") for n, df in children.items()}
    return kept, orphans
