"""Synthetic file drops and plain Python reference readers for validating the Spark readers."""

import csv
import io
import re
import zipfile
from datetime import date, datetime
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq

from cardwarden.sources import xlsx


def make_transaction_file(*lines: str) -> bytes:
    return "\n".join(["a header", *lines]).encode()


def write_daily_drops(
    folder: Path, day: date, lines=(), terminals=(), blacklist=()
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"transactions_{day:%d%m%Y}.csv").write_bytes(
        make_transaction_file(*lines)
    )
    for kind, rows in {"terminals": terminals, "passport_blacklist": blacklist}.items():
        (folder / f"{kind}_{day:%d%m%Y}.xlsx").write_bytes(
            xlsx.workbook([["a header"], *rows])
        )


def list_relative_paths(folder: Path) -> set[str]:
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


def read_sample_drops(data_dir: str, pattern: str):
    """Yield the path, date and content of each dated inbox file whose name matches ``pattern``."""
    for file in pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist():
        if match := re.fullmatch(pattern, file["file_path"].rpartition("/")[2]):
            try:
                day = datetime.strptime(match[1], "%d%m%Y").date()
            except ValueError:
                continue
            yield file["file_path"], day, file["file_bytes"]


def read_lines(content: bytes) -> list[list[str | None]]:
    lines = list(csv.reader(io.StringIO(content.decode("utf-8-sig")), delimiter=";"))[
        1:
    ]
    return [[field or None for field in line] for line in lines if len(line) == 7]


def read_sheet(content: bytes, columns: str) -> dict[int, list[str | None]] | None:
    """Return the first sheet's data rows keyed by row number, or None for a non-ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        column, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        value = get_text(cell, "v") + get_text(cell, "t")
        value = shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        if value and column in columns and row_number != "1":
            rows.setdefault(int(row_number), [None] * len(columns))[
                columns.index(column)
            ] = value
    return rows
