"""Jobs that split or rewrite a whole store: archiving old tickets, a copy without identities, and people's own data."""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import archive, personal, pseudonyms
from ticketflow.sources.tables import new_output_folder, read_table, write_table


def archive_finished_tickets(spark: SparkSession, folder: str, target: str | None = None, as_of: datetime | None = None,
                             days: int = 365) -> DataFrame:
    """Split the store into ``live`` and ``archive`` below ``target``; returns the archived tickets.

    A ticket moves with its history, comments and attachments if it was closed or
    cancelled and nothing happened to it in the ``days`` before ``as_of`` (by
    default the latest entry of the audit trail).  Every row goes to just one side.
    """
    out = target or new_output_folder(spark, "archive_finished_tickets")
    tables = {n: read_table(spark, folder, n) for n in ("tickets", "history", "comments", "attachments")}
    moment = F.lit(as_of) if as_of else tables["history"].agg(F.max("changed_at")).scalar()
    found = archive.finished_tickets(tables["tickets"], read_table(spark, folder, "statuses"), tables, moment, days)
    moved = write_table(found, out, "archived")
    for name, df in tables.items():
        key = "id" if name == "tickets" else "ticket_id"
        ids = moved.select(F.col("ticket_id").alias(key))
        write_table(df.join(ids, key, "left_semi").select(*df.columns), f"{out}/archive", name)
        write_table(df.join(ids, key, "left_anti").select(*df.columns), f"{out}/live", name)
    return moved


def pseudonymize_store(spark: SparkSession, folder: str, target: str | None = None, secret: str | None = None) -> DataFrame:
    """Write the store's people and ticket tables without identities; returns who got which pseudonym.

    The returned key is computed when it is read and never written beside the
    tables.  Keep ``secret`` to give the same people the same pseudonyms again; by
    default each run draws its own.
    """
    out, secret = target or new_output_folder(spark, "pseudonymize_store"), secret or secrets.token_hex(32)
    tables = {n: read_table(spark, folder, n) for n in pseudonyms.PERSON_COLUMNS}
    names = write_table(pseudonyms.full_names(tables["users"]), new_output_folder(spark, "names"), "names")
    parts = [r.part for r in names.select("part").distinct().collect()] or [0]
    for name, df in tables.items():
        df = pseudonyms.shareable(name, df, secret)
        for part in parts:
            df = pseudonyms.mask_texts(df, pseudonyms.TEXT_COLUMNS[name], [r.name for r in names.where(F.col("part") == part).collect()])
        write_table(df, out, name)
    return pseudonyms.person_key(tables, secret)


def export_personal_data(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write everything the store holds under each person's id; returns an overview of it.

    Each table lies in order of people, so that one person's records are read
    without the rest, and no record shows anyone else's id.
    """
    out, exported = target or new_output_folder(spark, "export_personal_data"), {}
    for name in personal.RELATIONS:
        records = personal.records_of_people(name, read_table(spark, folder, name))
        exported[name] = write_table(records.repartitionByRange("person_id", "id"), out, name, sort_within=["person_id", "id"])
    return personal.overview(exported)
