"""File sources read in bulk: ZIP archive drops and spreadsheet workbooks.

Spark lists and reads the files (``binaryFile``); each task unpacks its own files
with the standard library and emits rows through Arrow batches.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.session import prepare

DROP_SCHEMA = "day string, archive string, entry string, line_no long, line string"
CELL_SCHEMA = "file string, sheet string, row long, col long, text string"


def _files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    prepare(spark)
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(root))


def _day_of(path: F.Column) -> F.Column:
    """The dated folder a file sits in (``.../<day>/<file>``)."""
    return F.element_at(F.split(path, "/"), -2)


def archive_drops(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every ZIP archive in dated folders ``<root>/<day>/`` that hold a
    ``<day>.done`` marker; folders still being filled are skipped."""
    # Markers are usually empty files, which a file scan skips, so they come from the
    # folder listing itself: one path per dated folder.
    listed = _files(spark, root, "*.done").inputFiles()
    markers = spark.createDataFrame([(p,) for p in listed], "path string").select(
        _day_of(F.col("path")).alias("day"), F.regexp_extract("path", r"([^/]+)\.done$", 1).alias("named"))
    done = markers.where(F.col("day") == F.col("named")).select("day").distinct()
    zips = _files(spark, root, "*.zip").select("path", "content").withColumn("day", _day_of(F.col("path")))
    ready = zips.join(done, "day", "left_semi")

    def unpack(batches):
        for pdf in batches:
            rows = []
            for day, path, content in zip(pdf["day"], pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for name in sorted(z.namelist()):
                        if name.endswith("/"):
                            continue
                        text = z.read(name).decode("utf-8", errors="replace")
                        lines = re.split(r"\r\n|\r|\n", text)
                        # What follows the last line break is a line only if it has characters.
                        for i, line in enumerate(lines if lines[-1] else lines[:-1]):
                            rows.append((day, posixpath.basename(path), name, i, line))
            yield pd.DataFrame(rows, columns=["day", "archive", "entry", "line_no", "line"])
    return ready.mapInPandas(unpack, DROP_SCHEMA)


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_cells(content: bytes, sheet: str | None = None):
    """``(sheet, row, col, text)`` of every non-empty cell of an XLSX workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        rels = {r.get("Id"): r.get("Target") for r in
                ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for s in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            name = s.get("name")
            if sheet is not None and name != sheet:
                continue
            target = rels[s.get(f"{{{_NS['r']}}}id")]
            target = target.lstrip("/") if target.startswith("/") else "xl/" + target
            data = ET.fromstring(z.read(target)).find("m:sheetData", _NS)
            for r in data.findall("m:row", _NS):
                row = int(r.get("r")) - 1
                for c in r.findall("m:c", _NS):
                    kind, v = c.get("t"), c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        text = shared[int(v.text)]
                    elif kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    else:
                        text = v.text if v is not None else None
                    if text is not None:
                        yield name, row, _col_index(c.get("r")), text


def workbooks(spark: SparkSession, root: str, sheet: str | None = None) -> DataFrame:
    """Cells of every ``*.xlsx`` workbook under ``root``, optionally of one sheet."""
    files = _files(spark, root, "*.xlsx").select("path", "content")

    def read(batches):
        for pdf in batches:
            rows = [(path, *cell) for path, content in zip(pdf["path"], pdf["content"])
                    for cell in workbook_cells(content, sheet)]
            yield pd.DataFrame(rows, columns=["file", "sheet", "row", "col", "text"])
    return files.mapInPandas(read, CELL_SCHEMA)


def workbook_lines(cells: DataFrame) -> DataFrame:
    """One comma-joined line per sheet row, cells in column order, absent cells skipped."""
    return (cells.groupBy("file", "sheet", "row")
            .agg(F.array_sort(F.collect_list(F.struct("col", "text"))).alias("cells"))
            .select("file", "sheet", "row",
                    F.array_join(F.transform("cells", lambda c: c["text"]), ",").alias("line")))
