"""Column expressions over login claims.

Claims arrive as free-form JSON from the login service.  The actor id is the
value of the *first key present* among ``user_id``, ``id`` and ``sub`` --
present with a null value counts as present, so ``{"user_id": null,
"sub": "x"}`` has a null actor.  ``json_object_keys`` tells which keys are
present; ``from_json`` with a struct schema gives their values, with non-string
values kept as their JSON text.  Both read on past small faults, so two
stricter functions decide whether the text is JSON at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow import schemas as S

# The claim keys read, in order of precedence within each group.
ID_KEYS = ("user_id", "id", "sub")
ROLE_KEYS = ("role", "tipo_usuario")
NAME_KEYS = ("full_name", "name")

_CLAIMS_SCHEMA = ", ".join(f"`{k}` string" for k in (*ID_KEYS, *ROLE_KEYS, "email", *NAME_KEYS))


def _first_present(keys: Column, values: Column, names: tuple[str, ...],
                   default: Column | None = None) -> Column:
    expr = None
    for name in names:
        present = F.array_contains(keys, F.lit(name))
        expr = F.when(present, values[name]) if expr is None else expr.when(present, values[name])
    return expr.otherwise(default) if default is not None else expr


def _parsed(claims: Column) -> tuple[Column, Column]:
    """The keys present in claims (null unless the text is one JSON object), and the values read."""
    # try_parse_json rejects single quotes and cut-off text; as the only item of
    # an array, the claims can have nothing after their closing brace.
    valid = F.try_parse_json(claims).isNotNull() & (
        F.json_array_length(F.concat(F.lit("["), claims, F.lit("]"))) == 1)
    return F.when(valid, F.json_object_keys(claims)), F.from_json(claims, _CLAIMS_SCHEMA)


def actor(claims: Column) -> Column:
    """Struct ``<actor_id, role, email, full_name, authenticated>`` from a claims column.

    Unparsable, null or non-object claims give ``authenticated = false`` and
    null fields.  ``role`` is lower-cased but not trimmed ('' when no role key
    is present); ``email`` defaults to ''.
    """
    return _actor(*_parsed(claims))


def _actor(keys: Column, vals: Column) -> Column:
    parsed = keys.isNotNull()
    actor_id = F.when(parsed, _first_present(keys, vals, ID_KEYS))
    role = F.when(parsed, F.lower(_first_present(keys, vals, ROLE_KEYS, F.lit(""))))
    email = F.when(parsed, _first_present(keys, vals, ("email",), F.lit("")))
    full_name = F.when(parsed, _first_present(keys, vals, NAME_KEYS))
    return F.struct(
        actor_id.alias("actor_id"),
        role.alias("role"),
        email.alias("email"),
        full_name.alias("full_name"),
        actor_id.isNotNull().alias("authenticated"),
    )


def is_admin(role: Column) -> Column:
    """Administrator test on an already lower-cased role; null role means no."""
    return F.coalesce(role.isin(*S.ADMIN_ROLES), F.lit(False))


def is_technician(role: Column) -> Column:
    return F.coalesce(role.isin(*S.TECHNICIAN_ROLES), F.lit(False))


def with_actor(commands, claims_col: str = "claims", prefix: str = ""):
    """Add ``actor_id``, ``role``, ``email``, ``full_name``, ``authenticated`` and
    ``is_admin`` columns parsed from the claims column."""
    # In columns of their own, the parsed claims are shared by all fields; within one
    # expression every field would parse the text again.
    keys, vals = _parsed(F.col(claims_col))
    return (commands
            .withColumns({"_keys": keys, "_vals": vals})
            .withColumn("_actor", _actor(F.col("_keys"), F.col("_vals")))
            .withColumn(f"{prefix}actor_id", F.col("_actor.actor_id"))
            .withColumn(f"{prefix}role", F.col("_actor.role"))
            .withColumn(f"{prefix}email", F.col("_actor.email"))
            .withColumn(f"{prefix}full_name", F.col("_actor.full_name"))
            .withColumn(f"{prefix}authenticated", F.col("_actor.authenticated"))
            .withColumn(f"{prefix}is_admin", is_admin(F.col("_actor.role")))
            .drop("_keys", "_vals", "_actor"))
