"""ticketflow: incident-ticket data work on Spark.

Role-scoped listings, nested ticket documents, record validation, bulk and
streaming application of ticket commands with their audit trail, and reports
over the ticket store -- all as DataFrame / Spark SQL / Structured Streaming
jobs.
"""

__all__ = ["schemas"]
