"""Decoding of spreadsheet (.xlsx) ledger exports inside Spark tasks.

Spark has no xlsx source, so each file's bytes (one row of a binary-file or stored-file
table) are decoded on the executors with ``zipfile`` and a streaming XML parser. Only the
first sheet is read, its first row holds the headers, and the six aging columns come out as
text. Files are read whole and never split; parallelism comes from the number of files.
"""

from __future__ import annotations

import datetime as dt
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import ParseError, iterparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from duebook import config
from duebook.session import bounded_broadcast, ship_package, store

HEADERS = tuple(h for h, _ in config.SOURCE_HEADERS)

ROW_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("row_number", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in config.AGING_COLUMNS],
])

CHECK_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("data_rows", T.LongType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | frozenset(range(27, 37)) | frozenset(range(45, 48)) | frozenset(range(50, 59))
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
_CELL_COLUMN = re.compile(r"[A-Z]+")
_OUT_ROWS = 10_000


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(elem, name: str):
    for k, v in elem.attrib.items():
        if _local(k) == name:
            return v
    return None


def _column_index(ref: str) -> int:
    n = 0
    for ch in _CELL_COLUMN.match(ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    if not code or code.lower() == "general":
        return False
    return bool(_DATE_TOKENS.search(_QUOTED.sub("", code)))


def _text_of(elem) -> str:
    """Text of a string item: its ``t`` element or rich-text runs, phonetic runs skipped."""
    parts = []
    for child in elem:
        tag = _local(child.tag)
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child if _local(t.tag) == "t")
    return "".join(parts)


def format_number(value: float, is_date: bool, epoch: dt.datetime) -> str | None:
    """Cell text for a number: a date-time for date formats, else integer or decimal text."""
    if not np.isfinite(value):
        return None
    if is_date:
        try:
            stamp = epoch + dt.timedelta(seconds=round(value * 86400))
        except OverflowError:
            return None
        return stamp.strftime("%Y-%m-%d %H:%M:%S") if stamp.year >= 1000 else stamp.isoformat(sep=" ")
    if value == int(value):
        return str(int(value))
    return np.format_float_positional(value, unique=True, trim="-")


class Workbook:
    """Read access to the first sheet of one .xlsx file."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.names = set(self.zip.namelist())
        self.sheet_name, self.sheet_path, self.epoch = self._first_sheet()
        self.date_styles = self._date_styles()
        self._shared: list[str] | None = None

    def _read(self, name: str):
        return self.zip.open(name)

    def _first_sheet(self):
        epoch = EPOCH_1900
        first = None
        for _, elem in iterparse(self._read("xl/workbook.xml")):
            tag = _local(elem.tag)
            if tag == "workbookPr" and (elem.get("date1904") or "").lower() in ("1", "true"):
                epoch = EPOCH_1904
            elif tag == "sheet" and first is None:
                first = (elem.get("name"), _attr(elem, "id"))
        if first is None:
            raise ValueError("workbook has no sheet")
        targets = {}
        rels = "xl/_rels/workbook.xml.rels"
        if rels in self.names:
            for _, elem in iterparse(self._read(rels)):
                if _local(elem.tag) == "Relationship":
                    targets[elem.get("Id")] = elem.get("Target")
        target = targets.get(first[1], "worksheets/sheet1.xml")
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        return first[0], path, epoch

    def _date_styles(self) -> list[bool]:
        if "xl/styles.xml" not in self.names:
            return []
        custom: dict[int, str] = {}
        styles: list[bool] = []
        in_cell_xfs = False
        for event, elem in iterparse(self._read("xl/styles.xml"), events=("start", "end")):
            tag = _local(elem.tag)
            if event == "start":
                if tag == "cellXfs":
                    in_cell_xfs = True
                continue
            if tag == "numFmt":
                custom[int(elem.get("numFmtId"))] = elem.get("formatCode") or ""
            elif tag == "xf" and in_cell_xfs:
                fid = int(elem.get("numFmtId") or 0)
                styles.append(fid in BUILTIN_DATE_FORMATS if fid not in custom else _is_date_format(custom[fid]))
            elif tag == "cellXfs":
                in_cell_xfs = False
        return styles

    @property
    def shared(self) -> list[str]:
        if self._shared is None:
            self._shared = []
            if "xl/sharedStrings.xml" in self.names:
                for _, elem in iterparse(self._read("xl/sharedStrings.xml")):
                    if _local(elem.tag) == "si":
                        self._shared.append(_text_of(elem))
                        elem.clear()
        return self._shared

    def _cell_value(self, c) -> str | None:
        kind = c.get("t", "n")
        v = None
        inline = None
        for child in c:
            tag = _local(child.tag)
            if tag == "v":
                v = child.text
            elif tag == "is":
                inline = _text_of(child)
        if kind == "inlineStr":
            return inline
        if kind == "e" or v is None:
            return None
        if kind == "s":
            return self.shared[int(v)]
        if kind in ("str", "b"):
            return v
        try:
            number = float(v)
        except ValueError:
            return v
        style = int(c.get("s") or 0)
        is_date = style < len(self.date_styles) and self.date_styles[style]
        return format_number(number, is_date, self.epoch)

    def rows(self) -> Iterator[tuple[int, dict[int, str | None]]]:
        """(sheet row number, {column index: text}) for every row element of the sheet."""
        last = 0
        for _, elem in iterparse(self._read(self.sheet_path)):
            if _local(elem.tag) != "row":
                continue
            r = elem.get("r")
            number = int(r) if r else last + 1
            last = number
            cells: dict[int, str | None] = {}
            col = -1
            for c in elem:
                if _local(c.tag) != "c":
                    continue
                ref = c.get("r")
                col = _column_index(ref) if ref else col + 1
                cells[col] = self._cell_value(c)
            elem.clear()
            yield number, cells


# What a damaged, encrypted or foreign file raises while it is opened, inflated or parsed.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, ParseError, LookupError, ValueError,
              RuntimeError, TypeError, AttributeError, OverflowError)

# Rows of a file, and after them one record that says how the file was read.
_RECORD_SCHEMA = T.StructType([*ROW_SCHEMA.fields, T.StructField("check", T.StructType(CHECK_SCHEMA.fields[1:]))])


def decode(path: str, content: bytes) -> Iterator[tuple]:
    """The records of one file: its data rows if it has all headers, then its check."""
    sheet, count, missing = None, 0, list(HEADERS)
    try:
        book = Workbook(content)
        sheet = book.sheet_name
        rows = book.rows()
        _, header = next(rows, (0, {}))
        where: dict[str, int] = {}
        for column, text in sorted(header.items()):
            if text in HEADERS:
                where.setdefault(text, column)
        missing = [h for h in HEADERS if h not in where]
        for number, cells in rows:
            count += 1
            if not missing:
                yield path, number - 1, *(cells.get(where[h]) for h in HEADERS), None
        error = ("missing required column(s): " + ", ".join(missing)) if missing else None
        check = (sheet, count, missing, not missing, error)
    except UNREADABLE as exc:
        check = (None, None, list(HEADERS), False, f"unreadable workbook: {exc}")
    yield path, None, *[None] * len(HEADERS), dict(zip(CHECK_SCHEMA.names[1:], check))


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = to_arrow_schema(_RECORD_SCHEMA)
    for batch in batches:
        records = (r for path, content in zip(*batch.columns) for r in decode(path.as_py(), content.as_py() or b""))
        while part := list(islice(records, _OUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), kinds)], schema=kinds)


def read_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode every file once: its raw ledger rows, and how each file was read.

    ``files`` has ``file_path``, a key, and ``content``, the whole file. The rows are
    ``file_path``, ``row_number`` and the six aging columns as text; the checks hold the first
    sheet's name, its number of data rows, missing required headers and an error text. A file that cannot
    be read to its end, or lacks a header, gives a check but no rows, and others go on. Both
    results come from one stored table, so a file's rows are never held together in memory.
    """
    ship_package(files.sparkSession)
    records = store(files.select("file_path", "content").mapInArrow(_decode_files, _RECORD_SCHEMA), "decoded-workbooks")
    checks = records.where("check IS NOT NULL").select("file_path", "check.*")
    rejected = bounded_broadcast(checks.where("NOT ok").select("file_path"))
    return records.where("check IS NULL").drop("check").join(rejected, "file_path", "left_anti"), checks


def workbook_rows(files: DataFrame) -> DataFrame:
    """The raw ledger rows of every file (see :func:`read_workbooks`)."""
    return read_workbooks(files)[0]


def workbook_checks(files: DataFrame) -> DataFrame:
    """How each file was read (see :func:`read_workbooks`)."""
    return read_workbooks(files)[1]


def binary_files(spark, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """A folder of spreadsheet files as (file_path, modified_at, content)."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return df.selectExpr("path AS file_path", "modificationTime AS modified_at", "content")
