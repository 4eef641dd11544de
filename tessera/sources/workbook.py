"""Load a folder of .xlsx workbooks (first sheet each) as one typed table.

Spark has no spreadsheet source, so files are listed with the ``binaryFile`` source
and parsed inside the tasks by ``mapInPandas`` (the workbook format is a zip of XML
parts; only the standard library is needed).  Files are spread across tasks, one
workbook is parsed by one task, and the typed conversion runs back in the JVM.

Header texts are trimmed before they are matched to the caller's schema.  Empty
cells are nulls.  Date cells hold serial day numbers (days since 1899-12-30); they
become timestamps at second precision, read as UTC.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_EXCEL_EPOCH_OFFSET_DAYS = 25569  # serial day number of 1970-01-01


def column_index(letters: str) -> int:
    """Zero-based index of a column reference such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_PKG_REL):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet relationship")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    out = []
    for si in root.findall("m:si", _NS):
        out.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    return out


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """All rows of the first sheet as text cells (None for empty), padded to equal width."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    rows: dict[int, dict[int, str | None]] = {}
    width = 0
    with z.open(_first_sheet_path(z)) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{{{_NS['m']}}}c":
                continue
            ref = _CELL_REF.match(el.get("r", ""))
            if not ref:
                continue
            col, row = column_index(ref.group(1)), int(ref.group(2))
            kind = el.get("t", "n")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))
            else:
                v = el.find("m:v", _NS)
                value = None if v is None else v.text
                if value is not None and kind == "s":
                    value = strings[int(value)]
            rows.setdefault(row, {})[col] = value
            width = max(width, col + 1)
            el.clear()
    return [[rows[r].get(c) for c in range(width)] for r in sorted(rows)]


def _parse_files(names: list[str]):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                table = read_first_sheet(bytes(content))
                if not table:
                    continue
                header = [(h or "").strip() for h in table[0]]
                pos = {h: i for i, h in enumerate(header)}
                data = {n: [r[pos[n]] if n in pos else None for r in table[1:]] for n in names}
                data["__source"] = [path] * (len(table) - 1)
                data["__sheet_row"] = list(range(2, len(table) + 1))
                yield pd.DataFrame(data, columns=[*names, "__source", "__sheet_row"])
    return parse


def _typed(name: str, dtype: T.DataType):
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        serial = c.try_cast("double")
        seconds = F.round((serial - F.lit(_EXCEL_EPOCH_OFFSET_DAYS)) * F.lit(86400.0)).cast("long")
        return F.timestamp_seconds(seconds).cast(dtype).alias(name)
    if isinstance(dtype, T.DateType):
        serial = c.try_cast("double")
        return F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int")).alias(name)
    if isinstance(dtype, T.IntegralType):
        return c.try_cast("double").cast(dtype).alias(name)
    if isinstance(dtype, T.NumericType):
        return c.try_cast(dtype).alias(name)
    if isinstance(dtype, T.BooleanType):
        return (c == F.lit("1")).alias(name)
    return c.alias(name)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx",
                   with_source: bool = False) -> DataFrame:
    """Read the first sheet of every workbook under ``path`` into ``schema``'s columns and types."""
    names = [f.name for f in schema.fields]
    raw_schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names]
        + [T.StructField("__source", T.StringType()), T.StructField("__sheet_row", T.LongType())]
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    # binaryFile never splits a file, so each workbook is parsed whole by one task and
    # the files of a folder spread across tasks.
    parsed = files.select("path", "content").mapInPandas(_parse_files(names), raw_schema)
    out = parsed.select(*[_typed(f.name, f.dataType) for f in schema.fields], "__source", "__sheet_row")
    return out if with_source else out.drop("__source", "__sheet_row")
