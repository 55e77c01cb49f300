"""Catalog listings and code resolution.

Catalogs (statuses, priorities, categories, locations) are small, fixed
dimension tables.  Joins against them are left to Spark's size-checked
broadcast: their file size is far below the broadcast threshold, and a
catalog that grew past it would fall back to a shuffle join on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.operators.common import active_code_ids, distinct_by

# Text collation used for catalog names: Spanish, where accents and case do
# not move a letter (so 'Ébano' sorts among the E's).
SPANISH = "es"


def _listing(catalog: DataFrame, only_active: bool, order, columns) -> DataFrame:
    rows = catalog.where(F.col("active")) if only_active else catalog
    # A catalog listing is bounded by the catalog size, so a single ordered
    # window is the cheapest plan.
    w = Window.orderBy(*order)
    return rows.select(F.row_number().over(w).cast("int").alias("position"), *columns)


def list_statuses(statuses: DataFrame, only_active: bool = True) -> DataFrame:
    """Statuses in workflow order (sort_order, then id)."""
    return _listing(statuses, only_active, [F.col("sort_order"), F.col("id")],
                    ["id", "code", "name", "sort_order", "active"])


def list_priorities(priorities: DataFrame, only_active: bool = True) -> DataFrame:
    """Priorities by rising level, then id."""
    return _listing(priorities, only_active, [F.col("level"), F.col("id")],
                    ["id", "code", "name", "level", "color"])


def _spanish(col: str):
    return F.collate(F.col(col), SPANISH)


def list_categories(categories: DataFrame, only_active: bool = True) -> DataFrame:
    """Categories by name in Spanish alphabetical order, then id."""
    return _listing(categories, only_active, [_spanish("name").asc(), F.col("id")],
                    ["id", "code", "name"])


def list_locations(locations: DataFrame, only_active: bool = True) -> DataFrame:
    """Locations by building, floor, name (Spanish order, nulls last), then id.

    Floor is text, so '10' sorts before '2' and 'PB'.
    """
    order = [_spanish("building").asc_nulls_last(), _spanish("floor").asc_nulls_last(),
             _spanish("name").asc_nulls_last(), F.col("id")]
    return _listing(locations, only_active, order,
                    ["id", "code", "name", "building", "floor"])


def resolve_codes(commands: DataFrame, statuses: DataFrame, priorities: DataFrame,
                  categories: DataFrame, locations: DataFrame) -> DataFrame:
    """Per seq, the id of the active catalog row whose code equals each named code exactly.

    Null, '' and unknown or inactive codes give null.  Codes are resolved for
    every op, whether or not the op uses them.
    """
    base = distinct_by(commands.select("seq", "status_code", "priority_code", "category_code",
                                       "location_code"), "seq")
    out = base
    for prefix, cat in (("status", statuses), ("priority", priorities),
                        ("category", categories), ("location", locations)):
        out = out.join(active_code_ids(cat, prefix), f"{prefix}_code", "left")
    return out.select("seq", "status_id", "priority_id", "category_id", "location_id")
