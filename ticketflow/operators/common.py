"""Building blocks shared by the operators.

The ticket data is skewed: a few reporters file many tickets, a few old
tickets collect history rows from everywhere and one service-desk account
writes a large share of the audit trail.  Per-group numbering and scans
therefore never rely on a plain ``Window.partitionBy(group)``, which would put a
hot group into a single task.  They sort the rows into ranges of about equal
size, work within each range, and carry one summary per range to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.sources.tables import new_output_folder, write_table


def distinct_by(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse rows that repeat a key.

    The store promises that rows equal in their key are identical copies, so
    keeping one row per key equals a whole-row distinct, but shuffles only on
    the key (with a map-side partial aggregate).
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    return distinct_by(tickets, "id")


def existing_ids(tickets: DataFrame) -> DataFrame:
    """The ids of the snapshot's tickets, as often as the rows repeat, for semi and anti joins.

    These joins don't mind repeats.  Grouping the ids would leave them laid
    out by ticket, and adaptive execution splits a hot ticket only if both
    sides come straight from a shuffle.
    """
    return tickets.select(F.col("id").alias("ticket_id"))


def owners(tickets: DataFrame) -> DataFrame:
    """One row per ticket: ``ticket_id`` and ``reporter_id``.

    Grouped by both columns, so that a join on the ticket alone shuffles the
    rows once more and can split a hot ticket.
    """
    return distinct_by(tickets.select(F.col("id").alias("ticket_id"), "reporter_id"), ["ticket_id", "reporter_id"])


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back as a plain table.

    For results that several steps reuse, and for the side of a join that has
    one row per key: it loses the layout by that key which grouping gave it, so
    the other side's hot keys can be split.
    """
    return write_table(df, new_output_folder(df.sparkSession, "written"), "rows")


def active(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("active"))


def code_lookup(catalog: DataFrame, prefix: str) -> DataFrame:
    """``<prefix>_id`` -> ``<prefix>_code``/``<prefix>_name`` of every catalog row, inactive included."""
    return catalog.select(F.col("id").alias(f"{prefix}_id"),
                          F.col("code").alias(f"{prefix}_code"),
                          F.col("name").alias(f"{prefix}_name"))


def active_code_ids(catalog: DataFrame, prefix: str) -> DataFrame:
    """Exact code -> id among active rows; one id per code (the smallest)."""
    return (active(catalog)
            .groupBy(F.col("code").alias(f"{prefix}_code"))
            .agg(F.min("id").alias(f"{prefix}_id")))


def resolve_code_scalar(catalog: DataFrame, code: str | None) -> Column:
    """A scalar subquery holding the id of the active row with exactly ``code``, or null."""
    if code is None:
        return F.lit(None).cast("int")
    return (active(catalog).where(F.col("code") == F.lit(code))
            .agg(F.min("id")).scalar())


def person(users: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Users projected for a left join: ``id_col`` plus ``<prefix>_name`` and ``<prefix>_email``."""
    return users.select(F.col("id").alias(id_col),
                        F.col("full_name").alias(f"{prefix}_name"),
                        F.col("email").alias(f"{prefix}_email"))


def even_ranges(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` written to the shared folder in ranges of ``order``, numbered by ``_slice``.

    Ranges hold about equally many rows however the values bunch up.  As they
    are written once, every branch of a plan and every retried task sees the
    same ones.
    """
    laid = df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    return write_table(laid, new_output_folder(df.sparkSession, "ranges"), "rows")


def carry_over(local: DataFrame, laid: DataFrame, group: Sequence[str], summary: dict[str, Column],
               combine: Callable[[str], Column]) -> DataFrame:
    """Add to ``local`` what the earlier ranges of each group hold; null if there are none.

    ``summary`` aggregates one range of a group, ``combine`` the summaries of
    all earlier ones.  Only a range's first group can have begun before it, so
    at most one row per range is broadcast.
    """
    earlier = (Window.partitionBy(*(group or [F.lit(0)])).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    parts = laid.groupBy(*group, "_slice").agg(*[c.alias(name) for name, c in summary.items()])
    carried = parts.select(F.col("_slice").alias("_at"), *[F.col(g).alias(f"_of_{g}") for g in group],
                           *[combine(name).over(earlier).alias(name) for name in summary],
                           F.count(F.lit(1)).over(earlier).alias("_begun")).where("_begun > 0")
    same = F.col("_slice") == F.col("_at")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return (local.join(F.broadcast(carried), same, "left")
            .drop("_slice", "_at", "_begun", *[f"_of_{g}" for g in group]))


def number_within(df: DataFrame, group: str, order: Sequence[tuple[str, bool]],
                  name: str = "position") -> DataFrame:
    """Add ``row_number() over (partition by group order by order)`` without a hot task.

    ``order`` lists ``(column, descending)`` pairs that order a group's rows totally.
    """
    sorted_by = [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    laid = even_ranges(df, F.col(group), *sorted_by)
    local = laid.withColumn("_local", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*sorted_by)))
    return (carry_over(local, laid, [group], {"_ahead": F.count(F.lit(1))}, F.sum)
            .withColumn(name, (F.coalesce("_ahead", F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_local", "_ahead"))


def top_k_within(df: DataFrame, group: str, order: Sequence[Column], k: int, salt_by: str,
                 name: str = "position", salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Two stages: rows are salted by a hash of the unique column ``salt_by`` and
    the top k of each (group, salt) kept; then the top k of at most ``k * salts``
    candidates per group are numbered.  A hot group is spread over ``salts``
    tasks in the first stage and reduced before the second shuffle.  Exact.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(salts))
    first = (df.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k)
             .drop("_salt", "_r"))
    return (first
            .withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col(name) <= k))


def sort_structs(items: Column, sort_fields: Sequence[tuple[str, bool]]) -> Column:
    """Sort an array of structs by fields (``(name, descending)``); nulls compare equal."""
    def cmp(left: Column, right: Column) -> Column:
        expr = None
        for fname, desc in reversed(sort_fields):
            a, b = (right[fname], left[fname]) if desc else (left[fname], right[fname])
            this = F.when(a < b, -1).when(a > b, 1)
            expr = this.otherwise(F.lit(0)) if expr is None else this.otherwise(expr)
        return expr

    return F.array_sort(items, cmp)


def newest_first() -> list[Column]:
    """Listing order: creation time descending, id descending as the tie-break."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def last_before(df: DataFrame, group: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_before``: the last non-null ``col`` among earlier rows of the group.

    ``order`` orders a group's rows totally.  This is the running state of a
    sequential replay: a value set by an earlier command stays until a later
    one sets it again.  Wrap a value in a struct when "set to null" must count
    as a value.
    """
    laid = even_ranges(df, F.col(group), *map(F.col, order))
    before = (Window.partitionBy(group, "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = laid.select("*", *[F.last(c, ignorenulls=True).over(before).alias(f"_near_{c}") for c in cols])
    last = {f"_far_{c}": F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))) for c in cols}
    out = carry_over(local, laid, [group], last, lambda name: F.last(name, ignorenulls=True))
    return out.withColumns({f"{c}_before": F.coalesce(f"_near_{c}", f"_far_{c}") for c in cols}).drop(
        *[f"_near_{c}" for c in cols], *last)


def dense_number(df: DataFrame, order: Sequence[str], start: Column, name: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a single-task window."""
    laid = even_ranges(df, *map(F.col, order))
    local = laid.withColumn("_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    return (carry_over(local, laid, [], {"_ahead": F.count(F.lit(1))}, F.sum)
            .withColumn(name, (start + F.coalesce("_ahead", F.lit(0)) + F.col("_local")).cast("bigint"))
            .drop("_local", "_ahead"))
