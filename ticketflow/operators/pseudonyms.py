"""A ticket store without identities: keyed pseudonyms, and names and addresses masked in free text.

A pseudonym is a keyed hash (HMAC with SHA-256) of a person's id, so it is alike in
every table and can't be computed from the id without the secret.  Names are found
with Aho-Corasick automata: one pass over a text looks for all names at once.  The
names go to the executors in parts of bounded size, one after another, however
many people there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns that hold person ids, by table.
PERSON_COLUMNS = {"users": ("id",), "tickets": ("reporter_id", "assignee_id"), "history": ("user_id",),
                  "comments": ("user_id",), "attachments": ("user_id",)}
#: The columns that hold text people wrote.
TEXT_COLUMNS = {"users": (), "tickets": ("title", "description"), "history": ("description", "old_value", "new_value"),
                "comments": ("content",), "attachments": ("file_name",)}
#: The columns left out of the shared tables.
LEFT_OUT = {"users": ("email", "full_name"), "attachments": ("storage_path",)}
#: name@domain, up to its last letter or digit.
ADDRESS = re.compile(r"""[^\s@<>()\[\],;:"]+(?:@[^\s@<>()\[\],;:"]*)*@[^\s@<>()\[\],;:"]*\w""")
ADDRESS_MASK, NAME_MASK = "[correo]", "[persona]"
#: Names that one pass looks for.
NAMES = 200_000


def pseudonym(person: Column, secret: str) -> Column:
    """HMAC-SHA256 of an id under ``secret``, in hexadecimal; null for null."""
    key = secret.encode().ljust(64, b"\0")
    if len(key) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, person.cast("binary")), 256))), 256)


def person_key(tables: dict[str, DataFrame], secret: str) -> DataFrame:
    """person_id, pseudonym and occurrences of every person id in the tables."""
    cells = [tables[t].groupBy(F.col(c).alias("person_id")).agg(F.count("*").alias("n")) for t, cs in PERSON_COLUMNS.items() for c in cs]
    return (reduce(DataFrame.unionByName, cells).where("person_id is not null").groupBy("person_id")
            .agg(F.sum("n").alias("occurrences")).select("person_id", pseudonym(F.col("person_id"), secret).alias("pseudonym"), "occurrences"))


def folded(text: str) -> str:
    """Lower case, character by character, so that places stay the same."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def masked(text: str | None, names) -> str | None:
    """``text`` without addresses, and without ``names`` (an automaton) that stand as whole words."""
    if text is None:
        return None
    text = ADDRESS.sub(ADDRESS_MASK, text) if "@" in text else text
    low, spans = folded(text), []
    for last, length in names.iter(low):
        start, end = last - length + 1, last + 1
        if not (start and (low[start - 1].isalnum())) and not (end < len(low) and low[end].isalnum()):
            while spans and spans[-1][1] > start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    for start, end in reversed(spans):
        text = text[:start] + NAME_MASK + text[end:]
    return text


def mask_texts(df: DataFrame, columns: tuple[str, ...], names: list[str]) -> DataFrame:
    """``df`` with addresses and the given names masked in some columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        found = ahocorasick.Automaton()
        for name in map(folded, shared.value):
            found.add_word(name, len(name))
        found.add_word("\0", 1)  # an empty automaton can't search
        found.make_automaton()
        for batch in batches:
            for c in columns:
                k = batch.schema.get_field_index(c)
                texts = pa.array([masked(t, found) for t in batch.column(k).to_pylist()], batch.schema.field(k).type)
                batch = batch.set_column(k, batch.schema.field(k), texts)
            yield batch

    shared = df.sparkSession.sparkContext.broadcast(names)
    return df.mapInArrow(run, df.schema) if columns else df


def full_names(users: DataFrame) -> DataFrame:
    """Every different full name of two or more words, in lower case, with the part it is looked for in."""
    name = F.lower(F.regexp_replace("full_name", r"(?U)^\s+|\s+$", ""))
    names = users.select(name.alias("name")).where(F.col("name").rlike(r"(?U)\S\s+\S")).distinct()
    return names.withColumn("part", F.pmod(F.xxhash64("name"), F.lit(max(1, -(-names.count() // NAMES)))))


def shareable(name: str, df: DataFrame, secret: str) -> DataFrame:
    """One table with pseudonyms for person ids, without the columns that name people; texts are still as written."""
    return df.withColumns({c: pseudonym(F.col(c), secret) for c in PERSON_COLUMNS[name]}).drop(*LEFT_OUT.get(name, ()))
