"""Lookups over the local copy of user identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow import schemas as S


def user_by_id(users: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Stored records of the users whose id (exact) appears in ``ids``; inactive ones too."""
    wanted = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
    return (users.join(wanted, "id", "left_semi")
            .select("id", "email", "full_name", "role", "active"))


def reporters_lookup(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """The stored user record of every person who reported a ticket."""
    return user_by_id(users, tickets.select(F.col("reporter_id").alias("id")).distinct())


def user_by_email(users: DataFrame) -> DataFrame:
    """One user per distinct email (exact text): the smallest id holding it, with its name.

    Emails repeat (shared mailboxes, ''), so the map-side partial aggregate
    of ``min(struct)`` keeps a hot address from reaching one task unreduced.
    """
    first = F.min(F.struct("id", "full_name")).alias("u")
    return users.groupBy("email").agg(first).select("email", "u.id", "u.full_name")


def list_technicians(users: DataFrame) -> DataFrame:
    """Active users whose stored role is exactly one of the assignable roles.

    Case- and space-sensitive: 'Tecnico', 'tecnico ' and 'admin' are left out.
    """
    return (users.where(F.col("active") & F.col("role").isin(*S.ASSIGNABLE_ROLES))
            .select("id", "full_name", "email", "role"))
