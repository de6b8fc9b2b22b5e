"""Sheet and archive ingest jobs against a direct reading of the same lines with
Python's csv module (the sheets are small, fixed-size inputs)."""

from __future__ import annotations

import csv
import io
import zipfile
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

import pytest

from tablegraph.functions.nulls import NA_TOKENS
from tablegraph.plans import ingest
from tablegraph.plans.common import Inputs


def _lines(spark, data_dir, sheet):
    rows = Inputs(spark, data_dir).sheet_lines.where(f"sheet = '{sheet}'").select("line_no", "line").collect()
    return {r["line_no"]: r["line"] for r in rows}


def _cells(line):
    return next(csv.reader([line]))


def _missing(cell):
    return cell is None or cell in NA_TOKENS


def _half_even(cell):
    if _missing(cell):
        return None
    try:
        return int(Decimal(cell.strip()).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    except (InvalidOperation, ValueError):
        return None


def _double(cell):
    if _missing(cell):
        return None
    try:
        return float(cell)
    except ValueError:
        return None


def _got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_additional_dwellings(spark, data_dir):
    lines = _lines(spark, data_dir, "additional_dwellings")
    header = _cells(lines[3])
    loc = header.index("Authority Data")
    want = []
    for no in sorted(n for n in lines if n > 5):
        cells = _cells(lines[no])
        name = cells[loc] if loc < len(cells) else None
        if _missing(name):
            continue
        for i, h in enumerate(header):
            if i == loc:
                continue
            value = cells[i] if i < len(cells) else None
            value = None if value == "[x]" else value
            want.append((name.lower(), str(int(h.strip()[:4]) + 1), _half_even(value)))
    assert _got(ingest.tidy_table(spark, data_dir, "additional_dwellings")) == sorted(want, key=repr)


def test_mortgage_rate(spark, data_dir):
    lines = _lines(spark, data_dir, "mortgage_rate")
    want = []
    for no in (25, 26):
        cells = _cells(lines[no])
        rate_type = cells[2]
        if _missing(rate_type):
            continue
        for k, cell in enumerate(cells[4:]):
            month = 3 + 3 * k
            date = f"{2007 + (month - 1) // 12:04d}-{(month - 1) % 12 + 1:02d}"
            want.append((rate_type.lower(), date, _double(cell)))
    assert _got(ingest.tidy_table(spark, data_dir, "mortgage_rate")) == sorted(want, key=repr)


def test_unemployment(spark, data_dir):
    lines = _lines(spark, data_dir, "unemployment")
    want = []
    for no in sorted(n for n in lines if n > 8):
        cells = _cells(lines[no])
        date = cells[0] if cells else None
        if _missing(date):
            continue
        want.append((date.lower(), _double(cells[1] if len(cells) > 1 else None)))
    assert _got(ingest.tidy_table(spark, data_dir, "unemployment")) == sorted(want, key=repr)


def test_school_count(spark, data_dir):
    want = []
    for r in Inputs(spark, data_dir).school_archives.collect():
        try:
            z = zipfile.ZipFile(io.BytesIO(r["content"]))
            names = sorted(n for n in z.namelist() if n.rsplit("/", 1)[-1].startswith("spc_school_characteristics_")
                           and n.endswith(".csv"))
        except zipfile.BadZipFile:
            continue
        if not names:
            continue
        text = z.read(names[0]).decode("utf-8")
        for row in csv.DictReader(io.StringIO(text)):
            date, name = row.get("time_period"), row.get("la_name")
            if _missing(date) or _missing(name):
                continue
            want.append((date.lower(), name.lower(), _half_even(row.get("number_of_schools"))))
    assert _got(ingest.tidy_table(spark, data_dir, "school_count")) == sorted(want, key=repr)


class _TableReader:
    """A small stdlib HTML reader: the header and body rows of the table with a given id."""

    def __init__(self, table_id):
        from html.parser import HTMLParser

        reader = self

        class _P(HTMLParser):
            def handle_starttag(self, tag, attrs):
                reader.start(tag, dict(attrs))

            def handle_endtag(self, tag):
                reader.end(tag)

            def handle_data(self, data):
                reader.data(data)

        self.parser, self.table_id = _P(convert_charrefs=True), table_id
        self.depth, self.section, self.cell, self.row = 0, None, None, None
        self.header, self.rows = [], []

    def start(self, tag, attrs):
        if tag == "table":
            if self.depth or attrs.get("id") == self.table_id:
                self.depth += 1
        elif self.depth == 1:
            if tag in ("thead", "tbody"):
                self.section = tag
            elif tag == "tr":
                self.row = []
            elif tag in ("th", "td"):
                self.cell = []

    def end(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
        elif self.depth == 1:
            if tag in ("th", "td") and self.cell is not None:
                text = "".join(self.cell).strip()
                if self.section == "thead":
                    self.header.append(text)
                elif self.row is not None:
                    self.row.append(text)
                self.cell = None
            elif tag == "tr" and self.section == "tbody" and self.row is not None:
                self.rows.append(self.row)
                self.row = None

    def data(self, data):
        if self.depth == 1 and self.cell is not None:
            self.cell.append(data)

    def read(self, html):
        self.parser.feed(html)
        self.parser.close()
        return self.header, self.rows


def test_bank_rate_table(spark, data_dir):
    want = []
    for page in Inputs(spark, data_dir).rate_pages.orderBy("page_id").collect():
        header, rows = _TableReader("stats-table").read(page["html"])
        if not header:
            continue
        di, ri = header.index("Date Changed"), header.index("Rate")
        for cells in rows:
            date = cells[di] if di < len(cells) else None
            if not date:
                continue
            want.append((date.lower(), _double(cells[ri] if ri < len(cells) else None)))
    assert _got(ingest.tidy_table(spark, data_dir, "boe_rate")) == sorted(want, key=repr)


def test_quarter_labels_of_the_mortgage_sheet(spark, data_dir):
    found = {r.position: r.label for r in ingest.quarter_column_labels(spark, data_dir).collect()}
    assert sorted(found) == list(range(len(found)))
    assert all(label == f"{2007 + (2 + 3 * i) // 12}-{(2 + 3 * i) % 12 + 1:02d}" for i, label in found.items())


def test_archive_members(spark, data_dir):
    want = {}
    for r in Inputs(spark, data_dir).school_archives.select("archive_id", "content").collect():
        try:
            with zipfile.ZipFile(io.BytesIO(r.content)) as archive:
                want[r.archive_id] = sorted(i.filename for i in archive.infolist() if not i.is_dir())
        except zipfile.BadZipFile:
            want[r.archive_id] = []
    found = {key: [] for key in want}
    for r in ingest.archive_members(spark, data_dir).collect():
        found[r.archive_id] += [r.member] if r.member is not None else []
    assert {key: sorted(names) for key, names in found.items()} == want
