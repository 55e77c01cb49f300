"""Ticket documents: audit trails, comments, attachments and nested documents.

Reads that a caller makes about one ticket go through the access rule: an
administrator or the ticket's reporter may read it; being the assignee
grants nothing.  Internal comments reach only an administrator who asks for
them.  Bulk exports run the same rules over whole tables.

History and comments are skewed towards a few hot tickets and a few busy
authors.  Per-ticket numbering uses :func:`number_within`, and author joins
are plain equi-joins that adaptive execution splits when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions import claims as C
from ticketflow.operators.common import (code_lookup, distinct_by, distinct_tickets, existing_ids,
                                         number_within, owners, person, sort_structs)


# Audit trail order: newest first, larger id first on ties.
HISTORY_ORDER = (("changed_at", True), ("id", True))
# Comment and attachment order: oldest first, smaller id first on ties.
COMMENT_ORDER = (("created_at", False), ("id", False))


def requests_from(claims: str | None, ticket_id: int | None, spark, include_internal: bool = False):
    """A one-row request table for single-ticket reads."""
    return spark.createDataFrame(
        [(claims, ticket_id, include_internal)],
        "claims string, ticket_id bigint, include_internal boolean")


def access_outcomes(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per request row: outcome not_found, forbidden or ok, plus the actor's admin flag.

    ``requests`` holds ``req_id``, ``claims`` and ``ticket_id``.
    """
    a = C.actor(F.col("claims"))
    found = owners(tickets).withColumn("_found", F.lit(True))
    r = (requests.withColumn("actor_id", a["actor_id"])
         .withColumn("is_admin", C.is_admin(a["role"]))
         .join(found, "ticket_id", "left"))
    owner = F.coalesce(F.col("reporter_id") == F.col("actor_id"), F.lit(False))
    outcome = (F.when(F.col("_found").isNull(), F.lit("not_found"))
               .when(F.col("is_admin") | owner, F.lit("ok"))
               .otherwise(F.lit("forbidden")))
    return r.withColumn("outcome", outcome).drop("_found", "reporter_id")


def _refusals(decided: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    nulls = [F.lit(None).cast(t).alias(c) for c, t in columns]
    return decided.where(F.col("outcome") != "ok").select("outcome", *nulls)


def in_order(rows: DataFrame, order: list[tuple[str, bool]]) -> DataFrame:
    """Number the rows of one ticket; they are the whole answer, so one task may hold them."""
    sorted_by = [F.col(c).desc() if down else F.col(c).asc() for c, down in order]
    return rows.withColumn("position", F.row_number().over(Window.partitionBy("ticket_id").orderBy(*sorted_by)).cast("int"))


def ticket_history(tickets: DataFrame, history: DataFrame, users: DataFrame,
                   requests: DataFrame) -> DataFrame:
    """A ticket's audit trail with authors, newest first, behind the access rule.

    For a refused request the result is one row holding only the outcome.
    ``requests`` has one row (claims, ticket_id).
    """
    decided = access_outcomes(requests, tickets)
    ok = decided.where(F.col("outcome") == "ok").select("ticket_id", "outcome")
    rows = (in_order(history.join(ok, "ticket_id"), HISTORY_ORDER)
            .join(person(users, "user_id", "user"), "user_id", "left"))
    cols = [("position", "int"), ("id", "bigint"), ("action", "string"),
            ("description", "string"), ("user_id", "string"), ("user_name", "string"),
            ("user_email", "string"), ("old_value", "string"), ("new_value", "string"),
            ("changed_at", "timestamp")]
    return rows.select("outcome", *[c for c, _ in cols]).unionByName(_refusals(decided, cols))


def ticket_comments(tickets: DataFrame, comments: DataFrame, users: DataFrame,
                    requests: DataFrame) -> DataFrame:
    """A ticket's comments with authors, oldest first, as the caller may see them.

    Internal comments appear only if the request asks for them and the
    caller is an administrator; otherwise they are dropped silently.
    ``requests`` has one row (claims, ticket_id, include_internal).
    """
    decided = access_outcomes(requests, tickets)
    ok = decided.where(F.col("outcome") == "ok").select(
        "ticket_id", "outcome",
        (F.coalesce(F.col("include_internal"), F.lit(False)) & F.col("is_admin")).alias("_internal"))
    rows = (distinct_by(comments, "id").join(ok, "ticket_id")
            .where(~F.col("is_internal") | F.col("_internal")))
    rows = (in_order(rows, COMMENT_ORDER)
            .join(person(users, "user_id", "user"), "user_id", "left"))
    cols = [("position", "int"), ("id", "bigint"), ("user_id", "string"), ("user_name", "string"),
            ("user_email", "string"), ("content", "string"), ("is_internal", "boolean"),
            ("created_at", "timestamp")]
    return rows.select("outcome", *[c for c, _ in cols]).unionByName(_refusals(decided, cols))


def visible_comments_for_owners(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Every public comment of every existing ticket, addressed to the ticket's reporter.

    Readers are treated as non-administrators, so internal comments are never
    included, even ones the reporter wrote.
    """
    public = distinct_by(comments.where(~F.col("is_internal")), "id")
    return (public.join(owners(tickets).withColumnRenamed("reporter_id", "reader_id"), "ticket_id")
            .select("reader_id", "ticket_id", F.col("id").alias("comment_id"), "user_id",
                    "content", "created_at"))


def ticket_detail_requests(requests: DataFrame, users: DataFrame, tickets: DataFrame) -> DataFrame:
    """Served (ok), forbidden or not_found for each (user_id, ticket_id) detail request.

    The requester's role is their stored role, lower-cased and untrimmed; an
    unknown user has no role.
    """
    roles = users.select(F.col("id").alias("user_id"), C.is_admin(F.lower("role")).alias("_admin"))
    found = owners(tickets).withColumn("_found", F.lit(True))
    r = (requests.select("user_id", "ticket_id").distinct()
         .join(roles, "user_id", "left").join(found, "ticket_id", "left"))
    outcome = (F.when(F.col("_found").isNull(), F.lit("not_found"))
               .when(F.coalesce(F.col("_admin"), F.lit(False))
                     | F.coalesce(F.col("reporter_id") == F.col("user_id"), F.lit(False)),
                     F.lit("ok"))
               .otherwise(F.lit("forbidden")))
    return r.select("user_id", "ticket_id", outcome.alias("outcome"))


def comment_detail_requests(comments: DataFrame) -> DataFrame:
    """Detail requests as the distinct (user_id, ticket_id) pairs of comment authors."""
    return comments.select("user_id", "ticket_id").distinct()


def nest_children(tickets: DataFrame, history: DataFrame, comments: DataFrame) -> DataFrame:
    """Per distinct ticket: its history ids newest first and comment ids oldest first.

    Each child table is aggregated on its own before the join (a map-side
    partial ``collect_list`` per ticket), so the two lists never multiply and
    no join meets a hot ticket's rows.  Rows of missing tickets find no partner.
    """
    ids = existing_ids(tickets).distinct()
    h = history.groupBy("ticket_id").agg(F.collect_list(F.struct("changed_at", "id")).alias("h"))
    c = (distinct_by(comments.select("id", "ticket_id", "created_at"), "id")
         .groupBy("ticket_id")
         .agg(F.collect_list(F.struct("created_at", "id")).alias("c")))
    out = ids.join(h, "ticket_id", "left").join(c, "ticket_id", "left")
    empty = F.array().cast("array<bigint>")
    hist_ids = F.transform(sort_structs(F.col("h"), [("changed_at", True), ("id", True)]),
                           lambda x: x["id"])
    comment_ids = F.transform(sort_structs(F.col("c"), [("created_at", False), ("id", False)]),
                              lambda x: x["id"])
    return out.select("ticket_id",
                      F.coalesce(hist_ids, empty).alias("history_ids"),
                      F.coalesce(comment_ids, empty).alias("comment_ids"))


def ticket_documents(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame,
                     categories: DataFrame, locations: DataFrame, users: DataFrame,
                     history: DataFrame, comments: DataFrame) -> DataFrame:
    """One nested document per distinct ticket, as an administrator sees it.

    Catalog codes (inactive rows included), reporter and assignee people, the
    whole audit trail newest first and every comment (internal ones too)
    oldest first, each entry with its author's name.  Attachments are not
    part of the document.
    """
    t = distinct_tickets(tickets)
    names = users.select(F.col("id").alias("user_id"), F.col("full_name").alias("user_name"))

    h_entry = F.struct("id", "action", "description", "user_id", "user_name", "old_value",
                       "new_value", "changed_at")
    h = (history.join(names, "user_id", "left")
         .groupBy("ticket_id").agg(F.collect_list(h_entry).alias("history")))
    c_entry = F.struct("id", "user_id", "user_name", "content", "is_internal", "created_at",
                       "updated_at")
    c = (distinct_by(comments, "id").join(names, "user_id", "left")
         .groupBy("ticket_id").agg(F.collect_list(c_entry).alias("comments")))

    def who(fk: str, name: str) -> DataFrame:
        return users.select(F.col("id").alias(fk), F.col("full_name").alias(f"{name}_n"),
                            F.col("email").alias(f"{name}_e"))

    doc = (t.join(code_lookup(statuses, "status"), "status_id", "left")
           .join(code_lookup(priorities, "priority"), "priority_id", "left")
           .join(code_lookup(categories, "category"), "category_id", "left")
           .join(code_lookup(locations, "location"), "location_id", "left")
           .join(who("reporter_id", "reporter"), "reporter_id", "left")
           .join(who("assignee_id", "assignee"), "assignee_id", "left")
           .join(h.withColumnRenamed("ticket_id", "id"), "id", "left")
           .join(c.withColumnRenamed("ticket_id", "id"), "id", "left"))

    h_type = "array<struct<id:bigint,action:string,description:string,user_id:string," \
             "user_name:string,old_value:string,new_value:string,changed_at:timestamp>>"
    c_type = "array<struct<id:bigint,user_id:string,user_name:string,content:string," \
             "is_internal:boolean,created_at:timestamp,updated_at:timestamp>>"
    history_sorted = sort_structs(F.col("history"), [("changed_at", True), ("id", True)])
    comments_sorted = sort_structs(F.col("comments"), [("created_at", False), ("id", False)])
    reporter = F.when(F.col("reporter_id").isNotNull(), F.struct(
        F.col("reporter_id").alias("id"), F.col("reporter_n").alias("full_name"),
        F.col("reporter_e").alias("email")))
    assignee = F.when(F.col("assignee_id").isNotNull(), F.struct(
        F.col("assignee_id").alias("id"), F.col("assignee_n").alias("full_name"),
        F.col("assignee_e").alias("email")))
    return doc.select(
        "id", "title", "description",
        F.col("status_code").alias("status"), F.col("priority_code").alias("priority"),
        F.col("category_code").alias("category"), F.col("location_code").alias("location"),
        reporter.alias("reporter"), assignee.alias("assignee"),
        "created_at", "updated_at", "resolved_at",
        F.coalesce(history_sorted, F.array().cast(h_type)).alias("history"),
        F.coalesce(comments_sorted, F.array().cast(c_type)).alias("comments"),
    )


def audit_trail(history: DataFrame, tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Every existing ticket's audit trail with authors, numbered newest first per ticket."""
    rows = history.join(existing_ids(tickets), "ticket_id", "left_semi")
    rows = (number_within(rows, "ticket_id", HISTORY_ORDER)
            .join(person(users, "user_id", "user"), "user_id", "left"))
    return rows.select("ticket_id", "position", "id", "action", "description", "user_id",
                       "user_name", "user_email", "old_value", "new_value", "changed_at")


def ticket_attachments(tickets: DataFrame, attachments: DataFrame, users: DataFrame) -> DataFrame:
    """Each existing ticket's file metadata with uploader; the storage path is never returned."""
    rows = attachments.drop("storage_path").join(existing_ids(tickets), "ticket_id", "left_semi")
    rows = (number_within(rows, "ticket_id", COMMENT_ORDER)
            .join(person(users, "user_id", "user"), "user_id", "left"))
    return rows.select("ticket_id", "position", "id", "file_name", "mime_type", "size_bytes",
                       "user_id", "user_name", "user_email", "created_at")


def ticket_document(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame,
                    categories: DataFrame, locations: DataFrame, users: DataFrame,
                    history: DataFrame, comments: DataFrame, requests: DataFrame) -> DataFrame:
    """The nested document of each requested ticket, behind the access rule.

    One row per request: ``outcome`` (ok, forbidden or not_found) and, when
    ok, the document.  Internal comments stay in the document only for an
    administrator, unlike the export, which is an administrator's view.
    """
    decided = access_outcomes(requests, tickets)
    ok = decided.where(F.col("outcome") == "ok").select(
        F.col("ticket_id").alias("id"), "outcome", "is_admin")
    wanted = ok.select(F.col("id").alias("ticket_id"))
    docs = ticket_documents(tickets.join(ok.select("id"), "id", "left_semi"), statuses, priorities,
                            categories, locations, users,
                            history.join(wanted, "ticket_id", "left_semi"),
                            comments.join(wanted, "ticket_id", "left_semi"))
    doc_cols = docs.columns
    served = (docs.join(ok, "id")
              .withColumn("comments", F.filter("comments",
                                               lambda c: ~c["is_internal"] | F.col("is_admin"))))
    refused = decided.where(F.col("outcome") != "ok").select(
        "outcome", *[F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in doc_cols])
    return served.select("outcome", *doc_cols).unionByName(refused)
