"""Declared schemas of the ticket store and the command log.

Each stored table has one fixed ``StructType``.  Parquet makes every column
nullable on read, so the record rules that a relational store would enforce
(required columns, text lengths, keys) are kept here as data and checked by
explicit operators in :mod:`ticketflow.operators.validation`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Schema plus the record rules of one table."""

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The first column, which is the primary key."""
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """A struct from ``"name type, name type, ..."`` (flat, simple types only)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


STATUSES = TableSpec(
    "statuses",
    _struct("id int, code string, name string, description string, sort_order int, "
            "active boolean, created_at timestamp"),
    required=("id", "code", "name", "sort_order", "active", "created_at"),
    lengths={"code": 20, "name": 50},
    unique=("code",),
)

PRIORITIES = TableSpec(
    "priorities",
    _struct("id int, code string, name string, description string, level int, color string, "
            "active boolean, created_at timestamp"),
    required=("id", "code", "name", "level", "active", "created_at"),
    lengths={"code": 20, "name": 50, "color": 7},
    unique=("code",),
)

CATEGORIES = TableSpec(
    "categories",
    _struct("id int, code string, name string, description string, active boolean, "
            "created_at timestamp"),
    required=("id", "code", "name", "active", "created_at"),
    lengths={"code": 50, "name": 100},
    unique=("code",),
)

LOCATIONS = TableSpec(
    "locations",
    _struct("id int, code string, name string, building string, floor string, "
            "description string, active boolean, created_at timestamp"),
    required=("id", "code", "name", "active", "created_at"),
    lengths={"code": 50, "name": 200, "building": 100, "floor": 20},
    unique=("code",),
)

USERS = TableSpec(
    "users",
    _struct("id string, email string, full_name string, role string, active boolean, "
            "created_at timestamp, updated_at timestamp"),
    required=("id", "email", "role", "active", "created_at"),
    lengths={"id": 100, "email": 255, "full_name": 200, "role": 50},
)

TICKETS = TableSpec(
    "tickets",
    _struct("id bigint, title string, description string, status_id int, priority_id int, "
            "category_id int, location_id int, reporter_id string, assignee_id string, "
            "room_id string, created_at timestamp, updated_at timestamp, resolved_at timestamp"),
    required=("id", "title", "description", "status_id", "priority_id", "reporter_id",
              "created_at"),
    lengths={"title": 200, "reporter_id": 100, "assignee_id": 100, "room_id": 100},
)

HISTORY = TableSpec(
    "history",
    _struct("id bigint, ticket_id bigint, action string, description string, user_id string, "
            "old_value string, new_value string, changed_at timestamp"),
    required=("id", "ticket_id", "action", "user_id", "changed_at"),
    lengths={"action": 100, "user_id": 100},
)

COMMENTS = TableSpec(
    "comments",
    _struct("id bigint, ticket_id bigint, user_id string, content string, is_internal boolean, "
            "created_at timestamp, updated_at timestamp"),
    required=("id", "ticket_id", "user_id", "content", "is_internal", "created_at"),
    lengths={"user_id": 100},
)

ATTACHMENTS = TableSpec(
    "attachments",
    _struct("id bigint, ticket_id bigint, file_name string, mime_type string, size_bytes bigint, "
            "storage_path string, user_id string, created_at timestamp"),
    required=("id", "ticket_id", "file_name", "storage_path", "user_id", "created_at"),
    lengths={"file_name": 255, "mime_type": 100, "user_id": 100},
)

COMMANDS = TableSpec(
    "commands",
    _struct("seq bigint, ts timestamp, op string, ticket_id bigint, claims string, "
            "title string, description string, status_code string, priority_code string, "
            "category_code string, location_code string, assignee_id string, note string, "
            "content string, is_internal boolean"),
    required=("seq", "ts", "op"),
)

CATALOGS: dict[str, TableSpec] = {
    s.name: s for s in (STATUSES, PRIORITIES, CATEGORIES, LOCATIONS)
}

STORE: dict[str, TableSpec] = {
    s.name: s
    for s in (STATUSES, PRIORITIES, CATEGORIES, LOCATIONS, USERS, TICKETS, HISTORY,
              COMMENTS, ATTACHMENTS)
}

ALL: dict[str, TableSpec] = {**STORE, COMMANDS.name: COMMANDS}

# The six kinds of change request a command can carry.
COMMAND_OPS = ("create", "update", "assign", "set_status", "comment", "delete")

# Commands that only an administrator may send.
ADMIN_OPS = ("update", "assign", "set_status", "delete")

# Role names (lower-cased) that grant administrator rights, and technician rights.
ADMIN_ROLES = ("administrador", "admin")
TECHNICIAN_ROLES = ("tecnico", "administrador", "admin")

# Stored roles that make a user assignable in the technician list (exact match).
ASSIGNABLE_ROLES = ("tecnico", "administrador")

# Role given to users first seen through their login claims.
DEFAULT_ROLE = "usuario"

# Catalog codes with a fixed meaning in the ticket workflow.
STATUS_PENDING = "pendiente"
STATUS_ASSIGNED = "asignada"
STATUS_RESOLVED = "resuelta"
PRIORITY_DEFAULT = "media"
