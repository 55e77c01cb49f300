"""Who is acting and what they may do.

Commands carry the caller's login claims.  These operators turn the claims
into an actor record, flag administrators and technicians, and decide per
command whether the role permits the requested kind of change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.functions import claims as C
from ticketflow.operators.common import distinct_by


def normalize_claims(commands: DataFrame) -> DataFrame:
    """One actor record per command seq: actor_id, role, email, full_name, authenticated."""
    a = C.actor(F.col("claims"))
    return (distinct_by(commands.select("seq", "claims"), "seq")
            .select("seq", a.alias("a"))
            .select("seq", "a.actor_id", "a.role", "a.email", "a.full_name", "a.authenticated"))


def role_flags(commands: DataFrame) -> DataFrame:
    """Per seq: is the actor an administrator, and a technician (case-insensitive, untrimmed)."""
    role = C.actor(F.col("claims"))["role"]
    return (distinct_by(commands.select("seq", "claims"), "seq")
            .select("seq", C.is_admin(role).alias("is_admin"),
                    C.is_technician(role).alias("is_technician")))


def allowed_expr(op, actor_id, admin):
    """Role gate: anyone may create or comment, only admins may change or delete."""
    return (F.when(actor_id.isNull(), F.lit(False))
            .when(op.isin("create", "comment"), F.lit(True))
            .when(op.isin(*S.ADMIN_OPS), admin)
            .otherwise(F.lit(False)))


def authorize_actions(commands: DataFrame) -> DataFrame:
    """Per seq and op: whether the actor's role permits that kind of change.

    A comment's ownership check happens against the ticket, elsewhere;
    technicians have no rights beyond an ordinary user's.
    """
    a = C.actor(F.col("claims"))
    return (distinct_by(commands.select("seq", "op", "claims"), "seq")
            .select("seq", "op",
                    allowed_expr(F.col("op"), a["actor_id"], C.is_admin(a["role"])).alias("allowed")))
