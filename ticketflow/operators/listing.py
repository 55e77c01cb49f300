"""Ticket listings: role scope, filters, counts, pages and list items.

A listing request carries the caller's claims, up to five optional filters
and a page window.  Administrators see every ticket; anyone else only the
tickets they reported, whatever reporter filter they ask for.  A code filter
applies only when it names an active catalog row exactly; otherwise it is
dropped, so more rows come back rather than none.

Everything is one lazy plan: claims on a literal fold to constants at
optimisation time, code filters become scalar subqueries over the catalogs,
and the page is a distributed top-k (``TakeOrderedAndProject``) whose cost
grows with ``offset + limit``, not with the table.  Display joins touch only
the page rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions import claims as C
from ticketflow.operators.common import (code_lookup, distinct_tickets, newest_first,
                                         resolve_code_scalar, top_k_within)

MAX_PAGE = 100


@dataclass(frozen=True)
class ListingRequest:
    """One ticket listing request."""

    claims: str | None
    status_code: str | None = None
    priority_code: str | None = None
    category_code: str | None = None
    reporter_id: str | None = None
    assignee_id: str | None = None
    limit: int = 10
    offset: int = 0

    def __post_init__(self):
        if not isinstance(self.limit, int) or not 1 <= self.limit <= MAX_PAGE:
            raise ValueError(f"limit must be between 1 and {MAX_PAGE}, got {self.limit!r}")
        if not isinstance(self.offset, int) or self.offset < 0:
            raise ValueError(f"offset must be at least 0, got {self.offset!r}")


def _blank(value: str | None) -> bool:
    return value is None or value == ""


def matching_tickets(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame,
                     categories: DataFrame, req: ListingRequest) -> DataFrame:
    """Distinct tickets the request matches, after role scope and filters."""
    actor = C.actor(F.lit(req.claims).cast("string"))
    admin = C.is_admin(actor["role"])
    wanted_reporter = F.lit(None if _blank(req.reporter_id) else req.reporter_id).cast("string")
    reporter = F.when(admin, wanted_reporter).otherwise(actor["actor_id"])

    cond: Column = ~(~admin & actor["actor_id"].isNull())
    cond = cond & (reporter.isNull() | (F.col("reporter_id") == reporter))
    if not _blank(req.assignee_id):
        cond = cond & (F.col("assignee_id") == F.lit(req.assignee_id))
    for column, catalog, code in (("status_id", statuses, req.status_code),
                                  ("priority_id", priorities, req.priority_code),
                                  ("category_id", categories, req.category_code)):
        if not _blank(code):
            x = resolve_code_scalar(catalog, code)
            cond = cond & (x.isNull() | (F.col(column) == x))
    return distinct_tickets(tickets.where(cond))


def count_tickets(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame,
                  categories: DataFrame, req: ListingRequest) -> DataFrame:
    """One row, ``total``: the tickets a listing matches, without fetching a page."""
    matched = matching_tickets(tickets.select("id", "status_id", "priority_id", "category_id",
                                              "reporter_id", "assignee_id"),
                               statuses, priorities, categories, req)
    return matched.agg(F.count(F.lit(1)).alias("total"))


def _decorate(page: DataFrame, statuses: DataFrame, priorities: DataFrame,
              categories: DataFrame, users: DataFrame) -> DataFrame:
    """Catalog codes and people's names for a bounded set of rows."""
    return (page
            .join(code_lookup(statuses, "status"), "status_id", "left")
            .join(code_lookup(priorities, "priority"), "priority_id", "left")
            .join(code_lookup(categories, "category"), "category_id", "left")
            .join(users.select(F.col("id").alias("reporter_id"),
                               F.col("full_name").alias("reporter_name")), "reporter_id", "left")
            .join(users.select(F.col("id").alias("assignee_id"),
                               F.col("full_name").alias("assignee_name")), "assignee_id", "left"))


def list_tickets_page(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame,
                      categories: DataFrame, users: DataFrame, req: ListingRequest) -> DataFrame:
    """One page of a listing, newest first, with the total match count.

    position runs from offset+1; has_more is ``offset + limit < total``.
    An empty page gives no rows.
    """
    cols = ["id", "title", "status_id", "priority_id", "category_id", "reporter_id",
            "assignee_id", "created_at"]
    matched = matching_tickets(tickets.select(*cols), statuses, priorities, categories, req)
    total = matched.agg(F.count(F.lit(1))).scalar()
    page = matched.orderBy(*newest_first()).offset(req.offset).limit(req.limit)
    page = page.withColumn(
        "position",
        (F.row_number().over(Window.orderBy(*newest_first())) + F.lit(req.offset)).cast("int"))
    out = _decorate(page, statuses, priorities, categories, users)
    return out.select(
        "position", "id", "title", "status_code", "priority_code", "category_code",
        "reporter_name", "assignee_name", "created_at",
        total.cast("bigint").alias("total"),
        (F.lit(req.offset + req.limit) < total).alias("has_more"),
    )


def newest_tickets(tickets: DataFrame, k: int = 10) -> DataFrame:
    """Top k tickets by creation time, newest first, id descending on ties."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    top = distinct_tickets(tickets.select("id", "title", "created_at")) \
        .orderBy(*newest_first()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*newest_first())).cast("int")
                      .alias("position"), "id", "title", "created_at")


def paginate_tickets(tickets: DataFrame, limit: int = 10, offset: int = 0) -> DataFrame:
    """One offset page of all tickets, newest first (an administrator's unfiltered listing)."""
    ListingRequest(claims=None, limit=limit, offset=offset)
    page = (distinct_tickets(tickets.select("id", "created_at"))
            .orderBy(*newest_first()).offset(offset).limit(limit))
    return page.select(
        (F.row_number().over(Window.orderBy(*newest_first())) + F.lit(offset)).cast("bigint")
        .alias("position"), "id", "created_at")


def first_page_for_all_users(users: DataFrame, tickets: DataFrame, page_size: int = 10) -> DataFrame:
    """The first listing page every active user would see, as one batch of requests.

    Administrators all see the same page: the global top ``page_size``, built
    once and attached to each administrator without a join.  Everyone else
    sees their own reports; the per-reporter top-k is salted so a prolific
    reporter does not land in one task.
    """
    t = distinct_tickets(tickets.select("id", "reporter_id", "created_at"))
    people = users.where(F.col("active")).select(
        F.col("id").alias("requester_id"), C.is_admin(F.lower("role")).alias("admin"))

    n_all = t.agg(F.count(F.lit(1))).scalar()
    top = (t.orderBy(*newest_first()).limit(page_size)
           .agg(F.sort_array(F.collect_list(F.struct(
               F.col("created_at").alias("c"), F.col("id").alias("i"))), asc=False).alias("p")))
    admins = (people.where("admin")
              .select("requester_id", F.posexplode(top.scalar()).alias("pos", "e"))
              .select("requester_id", (F.col("pos") + 1).cast("int").alias("position"),
                      F.col("e.i").alias("ticket_id"), n_all.cast("bigint").alias("total")))

    own = t.join(people.where(~F.col("admin")).select(F.col("requester_id").alias("reporter_id")),
                 "reporter_id")
    counts = own.groupBy("reporter_id").agg(F.count(F.lit(1)).alias("total"))
    firsts = top_k_within(own, "reporter_id", newest_first(), page_size, salt_by="id")
    others = (firsts.join(counts, "reporter_id")
              .select(F.col("reporter_id").alias("requester_id"),
                      F.col("position").cast("int").alias("position"),
                      F.col("id").alias("ticket_id"), "total"))
    return admins.unionByName(others)


def ticket_list_items(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame,
                      categories: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct ticket with nested status, priority, category, reporter and assignee."""
    t = distinct_tickets(tickets.select("id", "title", "status_id", "priority_id", "category_id",
                                        "reporter_id", "assignee_id", "created_at"))

    def cat(df: DataFrame, fk: str, name: str) -> DataFrame:
        return df.select(F.col("id").alias(fk),
                         F.struct("id", "code", "name").alias(name))

    def who(fk: str, name: str) -> DataFrame:
        return users.select(F.col("id").alias(fk), F.col("full_name").alias(f"{name}_n"),
                            F.col("email").alias(f"{name}_e"))

    out = (t.join(cat(statuses, "status_id", "status"), "status_id", "left")
           .join(cat(priorities, "priority_id", "priority"), "priority_id", "left")
           .join(cat(categories, "category_id", "category"), "category_id", "left")
           .join(who("reporter_id", "reporter"), "reporter_id", "left")
           .join(who("assignee_id", "assignee"), "assignee_id", "left"))
    reporter = F.when(F.col("reporter_id").isNotNull(), F.struct(
        F.col("reporter_id").alias("id"), F.col("reporter_n").alias("full_name"),
        F.col("reporter_e").alias("email")))
    assignee = F.when(F.col("assignee_id").isNotNull(), F.struct(
        F.col("assignee_id").alias("id"), F.col("assignee_n").alias("full_name"),
        F.col("assignee_e").alias("email")))
    return out.select("id", "title", "status", "priority", "category",
                      reporter.alias("reporter"), assignee.alias("assignee"), "created_at")


def ticket_details(tickets: DataFrame, statuses: DataFrame, priorities: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Flat detail view: inner to status and priority, left to category; repeats kept."""
    s = statuses.select(F.col("id").alias("status_id"), F.col("code").alias("status_code"),
                        F.col("name").alias("status_name"))
    p = priorities.select(F.col("id").alias("priority_id"), F.col("code").alias("priority_code"),
                          F.col("name").alias("priority_name"),
                          F.col("level").alias("priority_level"))
    c = categories.select(F.col("id").alias("category_id"), F.col("code").alias("category_code"),
                          F.col("name").alias("category_name"))
    return (tickets.join(s, "status_id").join(p, "priority_id").join(c, "category_id", "left")
            .select("id", "title", "description", "status_code", "status_name", "priority_code",
                    "priority_name", "priority_level", "category_code", "category_name",
                    "reporter_id", "assignee_id", "room_id", "created_at", "updated_at",
                    "resolved_at"))
