"""Landed zip archives -> member listings and school-count rows.

Zip decoding is per-archive Python (stdlib zipfile) inside ``mapInPandas``;
each archive is one task's input and its member is streamed out in batches,
so memory stays bounded whatever the member size. Everything after that is
Spark columns.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import clean_text, null_if_na
from ..functions.numbers import half_even_bigint

SCHOOL_MEMBER_GLOB = "spc_school_characteristics_*.csv"
SCHOOL_COLUMNS = ("time_period", "la_name", "number_of_schools")
MEMBER_SCHEMA = "archive_id bigint, member string, bytes bigint, chosen boolean, readable boolean"
SCHOOL_RAW_SCHEMA = ("archive_id bigint, member string, line_no bigint, "
                     "time_period string, la_name string, number_of_schools string")
_BATCH = 20_000


def choose_member(names: list[str], pattern: str = SCHOOL_MEMBER_GLOB) -> str | None:
    """First member name, in sorted order, matching the glob over the whole name."""
    hits = sorted(n for n in names if fnmatch.fnmatchcase(n, pattern))
    return hits[0] if hits else None


def _open(content: bytes) -> tuple[zipfile.ZipFile | None, str | None]:
    try:
        return zipfile.ZipFile(io.BytesIO(content)), None
    except (zipfile.BadZipFile, OSError, ValueError) as e:
        return None, f"{type(e).__name__}: {e}"


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for aid, content in zip(batch["archive_id"], batch["content"]):
            z, _ = _open(content)
            if z is None:
                out.append((aid, None, 0, False, False))
                continue
            files = [i for i in z.infolist() if not i.is_dir()]
            chosen = choose_member([i.filename for i in files])
            out += [(aid, i.filename, i.file_size, i.filename == chosen, True) for i in files]
        yield pd.DataFrame(out, columns=["archive_id", "member", "bytes", "chosen", "readable"])


def _school_member(content: bytes) -> tuple[zipfile.ZipFile | None, str | None, str | None]:
    """(archive, chosen member, problem). The member is read to its end once, so that a
    damaged one is known before any of its rows is used."""
    z, err = _open(content)
    if z is None:
        return None, None, f"cannot open: {err}"
    member = choose_member([i.filename for i in z.infolist() if not i.is_dir()])
    if member is None:
        return z, None, f"no member matching {SCHOOL_MEMBER_GLOB}"
    try:
        for _ in _records(z, member):
            pass
    except (zipfile.BadZipFile, zlib.error, EOFError, UnicodeDecodeError, csv.Error, NotImplementedError,
            RuntimeError) as e:  # damaged, not CSV text, of an unknown compression, or encrypted
        return z, None, f"cannot read {member}: {type(e).__name__}: {e}"
    return z, member, None


def _records(z: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    with z.open(member) as fh:
        yield from csv.reader(io.TextIOWrapper(fh, encoding="utf-8-sig", newline=""))


def _school_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_id", "member", "line_no", *SCHOOL_COLUMNS]
    for batch in batches:
        for aid, content in zip(batch["archive_id"], batch["content"]):
            z, member, _ = _school_member(content)
            if member is None:
                continue
            records = _records(z, member)
            header = next(records, None)
            if header is None:
                continue
            missing = [c for c in SCHOOL_COLUMNS if c not in header]
            if missing:
                raise ValueError(f"archive {aid} member {member} lacks columns {missing}")
            idx = [header.index(c) for c in SCHOOL_COLUMNS]
            lines = ((aid, member, n, *[rec[i] if i < len(rec) else None for i in idx])
                     for n, rec in enumerate(records, start=1))
            while rows := list(islice(lines, _BATCH)):
                yield pd.DataFrame(rows, columns=cols)


def _problems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["problem"] = [_school_member(content)[2] for content in batch.pop("content")]
        yield batch[batch["problem"].notna()]


def members(archives: DataFrame) -> DataFrame:
    """(archive_id, member, bytes, chosen, readable, error) per file member; one row for an unreadable archive."""
    return archives.select("archive_id", "content").mapInPandas(_list_members, MEMBER_SCHEMA)


def school_counts(archives: DataFrame) -> DataFrame:
    """(date, location_name, school_count) from each archive's chosen member; repeats kept."""
    raw = archives.select("archive_id", "content").mapInPandas(_school_lines, SCHOOL_RAW_SCHEMA)
    return (raw.select(clean_text(F.col("time_period")).alias("date"),
                       clean_text(F.col("la_name")).alias("location_name"),
                       half_even_bigint(F.col("number_of_schools")).alias("school_count"),
                       null_if_na(F.col("number_of_schools")).alias("school_count__text"))
            .where(F.col("location_name").isNotNull() & F.col("date").isNotNull()))


def archive_report(archives: DataFrame) -> DataFrame:
    """(archive_id, path, problem) of archives that fail to open, hold no matching member
    or hold a damaged one; none of their rows are used."""
    return archives.select("archive_id", "path", "content").mapInPandas(
        _problems, "archive_id bigint, path string, problem string")
