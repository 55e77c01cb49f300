"""Read jobs over a ticket store folder.

Each job takes a Spark session and the folder holding the store (one
Parquet dataset per table) and returns the result as a lazy DataFrame.
Request parameters have defaults so that each job runs as a standing report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import access, catalogs, documents, listing, users as U
from ticketflow.operators.common import distinct_by, existing_ids
from ticketflow.sources.tables import read_table

# Claims of a service-desk administrator, used by the standing reports that
# answer "what an administrator would see".
ADMIN_CLAIMS = '{"user_id": "service-desk", "role": "administrador"}'


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def normalize_claims(spark: SparkSession, folder: str) -> DataFrame:
    return access.normalize_claims(read_table(spark, folder, "commands"))


def role_flags(spark: SparkSession, folder: str) -> DataFrame:
    return access.role_flags(read_table(spark, folder, "commands"))


def authorize_actions(spark: SparkSession, folder: str) -> DataFrame:
    return access.authorize_actions(read_table(spark, folder, "commands"))


def resolve_codes(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.resolve_codes(*_t(spark, folder, "commands", "statuses", "priorities",
                                      "categories", "locations"))


def list_statuses(spark: SparkSession, folder: str, only_active: bool = True) -> DataFrame:
    return catalogs.list_statuses(read_table(spark, folder, "statuses"), only_active)


def list_priorities(spark: SparkSession, folder: str, only_active: bool = True) -> DataFrame:
    return catalogs.list_priorities(read_table(spark, folder, "priorities"), only_active)


def list_categories(spark: SparkSession, folder: str, only_active: bool = True) -> DataFrame:
    return catalogs.list_categories(read_table(spark, folder, "categories"), only_active)


def list_locations(spark: SparkSession, folder: str, only_active: bool = True) -> DataFrame:
    return catalogs.list_locations(read_table(spark, folder, "locations"), only_active)


def user_by_id(spark: SparkSession, folder: str) -> DataFrame:
    tickets, users = _t(spark, folder, "tickets", "users")
    return U.reporters_lookup(tickets, users)


def user_by_email(spark: SparkSession, folder: str) -> DataFrame:
    return U.user_by_email(read_table(spark, folder, "users"))


def list_technicians(spark: SparkSession, folder: str) -> DataFrame:
    return U.list_technicians(read_table(spark, folder, "users"))


def _listing_tables(spark: SparkSession, folder: str):
    return _t(spark, folder, "tickets", "statuses", "priorities", "categories")


# The standing listing request: an administrator's pending, urgent tickets.
BACKLOG_REQUEST = listing.ListingRequest(claims=ADMIN_CLAIMS, status_code="pendiente",
                                         priority_code="urgente")


def count_tickets(spark: SparkSession, folder: str,
                  request: listing.ListingRequest = BACKLOG_REQUEST) -> DataFrame:
    return listing.count_tickets(*_listing_tables(spark, folder), request)


def list_tickets_page(spark: SparkSession, folder: str,
                      request: listing.ListingRequest = BACKLOG_REQUEST) -> DataFrame:
    return listing.list_tickets_page(*_listing_tables(spark, folder),
                                     read_table(spark, folder, "users"), request)


def newest_tickets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return listing.newest_tickets(read_table(spark, folder, "tickets"), k)


def paginate_tickets(spark: SparkSession, folder: str, limit: int = 10, offset: int = 0) -> DataFrame:
    return listing.paginate_tickets(read_table(spark, folder, "tickets"), limit, offset)


def first_page_for_all_users(spark: SparkSession, folder: str) -> DataFrame:
    users, tickets = _t(spark, folder, "users", "tickets")
    return listing.first_page_for_all_users(users, tickets)


def ticket_list_items(spark: SparkSession, folder: str) -> DataFrame:
    return listing.ticket_list_items(*_listing_tables(spark, folder),
                                     read_table(spark, folder, "users"))


def ticket_details(spark: SparkSession, folder: str) -> DataFrame:
    return listing.ticket_details(*_listing_tables(spark, folder))


def busiest_ticket_request(tickets: DataFrame, children: DataFrame,
                           include_internal: bool = False) -> DataFrame:
    """A one-row request: the reporter of the existing ticket with the most child rows
    (smallest id on ties) asking about that ticket."""
    counts = (children.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n"))
              .join(existing_ids(tickets), "ticket_id", "left_semi"))
    top = counts.orderBy(F.col("n").desc(), F.col("ticket_id")).limit(1)
    owner = distinct_by(tickets.select(F.col("id").alias("ticket_id"), "reporter_id"), "ticket_id")
    return (top.join(owner, "ticket_id")
            .select(F.to_json(F.struct(F.col("reporter_id").alias("user_id"),
                                       F.lit("estudiante").alias("role"))).alias("claims"),
                    "ticket_id", F.lit(include_internal).alias("include_internal")))


def ticket_history(spark: SparkSession, folder: str, claims: str | None = None,
                   ticket_id: int | None = None) -> DataFrame:
    """One ticket's audit trail; by default the busiest ticket, as its reporter sees it."""
    tickets, history, users = _t(spark, folder, "tickets", "history", "users")
    if ticket_id is None:
        req = busiest_ticket_request(tickets, history.select("ticket_id"))
    else:
        # A literal id reaches the Parquet scans, so only row groups that
        # can hold the ticket are read.
        req = documents.requests_from(claims, ticket_id, spark)
        tickets = tickets.where(F.col("id") == F.lit(ticket_id))
        history = history.where(F.col("ticket_id") == F.lit(ticket_id))
    return documents.ticket_history(tickets, history, users, req)


def ticket_comments(spark: SparkSession, folder: str, claims: str | None = None,
                    ticket_id: int | None = None, include_internal: bool = False) -> DataFrame:
    """One ticket's visible comments; by default the most-commented ticket, as its reporter sees it."""
    tickets, comments, users = _t(spark, folder, "tickets", "comments", "users")
    if ticket_id is None:
        req = busiest_ticket_request(tickets, distinct_by(comments, "id").select("ticket_id"),
                                     include_internal)
    else:
        req = documents.requests_from(claims, ticket_id, spark, include_internal)
        tickets = tickets.where(F.col("id") == F.lit(ticket_id))
        comments = comments.where(F.col("ticket_id") == F.lit(ticket_id))
    return documents.ticket_comments(tickets, comments, users, req)


def visible_comments_for_owners(spark: SparkSession, folder: str) -> DataFrame:
    tickets, comments = _t(spark, folder, "tickets", "comments")
    return documents.visible_comments_for_owners(tickets, comments)


def ticket_detail_requests(spark: SparkSession, folder: str) -> DataFrame:
    comments, users, tickets = _t(spark, folder, "comments", "users", "tickets")
    return documents.ticket_detail_requests(documents.comment_detail_requests(comments),
                                            users, tickets)


def nest_children(spark: SparkSession, folder: str) -> DataFrame:
    tickets, history, comments = _t(spark, folder, "tickets", "history", "comments")
    return documents.nest_children(tickets, history, comments)


def ticket_attachments(spark: SparkSession, folder: str) -> DataFrame:
    tickets, attachments, users = _t(spark, folder, "tickets", "attachments", "users")
    return documents.ticket_attachments(tickets, attachments, users)


def ticket_document(spark: SparkSession, folder: str, claims: str | None = None,
                    ticket_id: int | None = None) -> DataFrame:
    """One ticket's nested document as the caller may see it; by default the busiest ticket,
    as its reporter sees it."""
    names = ("tickets", "statuses", "priorities", "categories", "locations", "users", "history",
             "comments")
    t = dict(zip(names, _t(spark, folder, *names)))
    if ticket_id is None:
        req = busiest_ticket_request(t["tickets"], t["history"].select("ticket_id"))
    else:
        req = documents.requests_from(claims, ticket_id, spark)
        t["tickets"] = t["tickets"].where(F.col("id") == F.lit(ticket_id))
        t["history"] = t["history"].where(F.col("ticket_id") == F.lit(ticket_id))
        t["comments"] = t["comments"].where(F.col("ticket_id") == F.lit(ticket_id))
    return documents.ticket_document(*[t[n] for n in names], req)
