"""Workbook ingestion: a folder of ``.xlsx`` files into one table per sheet.

Spark has no spreadsheet source. The folder is read with the ``binaryFile``
source (one row per workbook), and each workbook is decoded inside its task
by ``mapInPandas`` using the standard-library zip and XML readers. Only cell
values are read: the sheet is chosen by its 1-based position and its first
row is the header. Columns are then picked by header name and cast to a
declared schema in Spark.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.session import ship_package

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_RELS = "http://schemas.openxmlformats.org/package/2006/relationships"

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{MAIN}}}t"))


def _number_text(raw: str) -> str:
    value = float(raw)
    return str(int(value)) if value.is_integer() and abs(value) < 2**63 else repr(value)


def sheet_rows(content: bytes, sheet: int) -> list[list[str | None]]:
    """Cell values of the ``sheet``-th sheet (1-based) as text, row by row; blank rows kept empty."""
    book = zipfile.ZipFile(io.BytesIO(content))
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheets = list(workbook.find(f"{{{MAIN}}}sheets"))
    rel_id = sheets[sheet - 1].get(f"{{{RELS}}}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{{{PKG_RELS}}}Relationship") if r.get("Id") == rel_id)
    path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        strings = ET.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in strings.iter(f"{{{MAIN}}}si")]
    data = ET.fromstring(book.read(path)).find(f"{{{MAIN}}}sheetData")
    out: list[list[str | None]] = []
    for row in data.iter(f"{{{MAIN}}}row"):
        number = int(row.get("r", len(out) + 1))
        while len(out) < number - 1:
            out.append([])
        values: dict[int, str | None] = {}
        for i, cell in enumerate(row.iter(f"{{{MAIN}}}c")):
            col = _column_index(cell.get("r")) if cell.get("r") else i
            kind = cell.get("t", "n")
            v = cell.find(f"{{{MAIN}}}v")
            if kind == "s":
                values[col] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[col] = _text(cell)
            elif v is None or v.text is None:
                values[col] = None
            elif kind == "b":
                values[col] = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                values[col] = v.text
            else:
                values[col] = _number_text(v.text)
        width = max(values) + 1 if values else 0
        out.append([values.get(c) for c in range(width)])
    return out


def _decode(sheet: int):
    def decode(batches):
        for batch in batches:
            records = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [h if h is None else str(h) for h in rows[0]]
                for i, cells in enumerate(rows[1:], start=2):
                    if any(c is not None for c in cells):
                        records.append((path, i, header, cells))
            yield pd.DataFrame(records, columns=["source", "sheet_row", "header", "cells"])

    return decode


def read_sheet(spark: SparkSession, folder: str, sheet: int, schema: T.StructType,
               header_names: dict[str, str] | None = None) -> DataFrame:
    """Rows of sheet ``sheet`` of every ``.xlsx`` in ``folder`` as ``schema``.

    Each output column is the cell under the header of the same name (or
    the header given for it in ``header_names``), cast to its declared type;
    a header missing from a workbook gives nulls.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    cells = files.select("path", "content").mapInPandas(_decode(sheet), CELLS_SCHEMA)
    cols = []
    for field in schema.fields:
        name = (header_names or {}).get(field.name, field.name)
        pos = F.array_position("header", F.lit(name))
        value = F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return cells.select(*cols)


def ingest_offense_workbooks(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the offense-code sheet (1) and crime-class sheet (2) of every workbook as Parquet tables.

    Returns the written path of each table. A re-run replaces both.
    """
    from incidentlens.sources.tables import CRIME_CLASSES_SCHEMA, OFFENSE_CODES_SCHEMA

    codes = read_sheet(spark, folder, 1, OFFENSE_CODES_SCHEMA)
    classes = read_sheet(spark, folder, 2, CRIME_CLASSES_SCHEMA, header_names={"CRIME_CLASS": "CRIME CLASS"})
    paths = {"offense_codes": f"{out_dir}/offense_codes", "crime_classes": f"{out_dir}/crime_classes"}
    codes.write.mode("overwrite").parquet(paths["offense_codes"])
    classes.write.mode("overwrite").parquet(paths["crime_classes"])
    return paths
