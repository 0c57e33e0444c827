import io
import re
import zipfile
from datetime import date, timedelta
from xml.dom import minidom

import pytest

from cardwarden.model import REPORT
from cardwarden.plans.warehouse.loader import Warehouse
from cardwarden.plans.warehouse.publishing import stage_export
from cardwarden.sources import export, xlsx
from tests.drops import read_sheet
from tests.support import parse_ts, to_multiset, create_df

# Synthetic edge cases for null handling, whitespace, quoting and escaping in writers and readers.
TEXTS = [None, "  ", " a ", "+7", '"', 'a"b;c', "a\nb", "a\r\nb\r"]
TEXTS += ["\\", "\\N", "#", "й", "<&>_x0041_"]


def make_report_rows(texts):
    start = parse_ts("2024-03-10 02:59:59")
    return [
        (
            start - timedelta(seconds=n),
            text,
            text,
            text,
            "CITY",
            date(2024, 3, 11 + n % 2),
        )
        for n, text in enumerate(texts * 2)
    ]


def test_text_export_round_trips_all_values(spark, tmp_path):
    rows = make_report_rows([*TEXTS, ""])
    export.export_text(create_df(spark, REPORT, rows), str(tmp_path / "text"))
    assert to_multiset(
        export.read_text_export(spark, str(tmp_path / "text"))
    ) == to_multiset(rows)


def test_workbook_export_round_trips_all_values_and_splits_large_partitions(
    spark, tmp_path
):
    rows = make_report_rows(TEXTS)
    export.export_workbooks(
        create_df(spark, REPORT, rows), str(tmp_path), rows_per_file=5
    )

    assert to_multiset(
        export.read_workbook_export(spark, str(tmp_path))
    ) == to_multiset(rows)
    sheets = [
        xlsx.read_first_sheet(file.read_bytes(), 6)
        for file in tmp_path.glob("*/*.xlsx")
    ]
    assert sorted(len(sheet) - 1 for sheet in sheets) == [3, 3, 5, 5, 5, 5]
    assert all(sheet[0][1] == REPORT.columns for sheet in sheets)


def test_empty_report_round_trips(spark, tmp_path):
    for format_name, write in export.EXPORT_FORMATS.items():
        write(create_df(spark, REPORT, []), str(tmp_path / format_name))
    assert export.read_text_export(spark, str(tmp_path / "csv")).isEmpty()
    assert export.read_workbook_export(spark, str(tmp_path / "xlsx")).isEmpty()


def test_export_directory_contains_only_latest_export(spark, store, tmp_path):
    export_dir = str(tmp_path / "for readers")
    for texts in (["old", "older"], ["new"]):
        transaction = store.begin()
        stage_export(
            transaction,
            create_df(spark, REPORT, make_report_rows(texts)),
            folder=export_dir,
        )
        transaction.commit()
        # Simulate the writer stopping after the commit; the next load publishes the staged export.
        Warehouse(spark, store.root).begin()
        assert to_multiset(
            export.read_text_export(spark, export_dir).select("fio")
        ) == to_multiset(zip(texts * 2))


def test_export_rejects_directory_with_unrelated_files(spark, store, tmp_path):
    (tmp_path / "notes.txt").write_text("unrelated")
    with pytest.raises(ValueError, match="more than an export"):
        stage_export(store.begin(), create_df(spark, REPORT, []), folder=str(tmp_path))


def test_workbook_is_a_complete_ooxml_package():
    content = xlsx.workbook([["a header"], ["й", "<&>"]])
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: minidom.parseString(package.read(name)) for name in package.namelist()
    }

    def get_attribute_values(part, tag, attribute):
        return {
            element.getAttribute(attribute)
            for element in parts[part].getElementsByTagName(tag)
        }

    referenced_parts = get_attribute_values("_rels/.rels", "Relationship", "Target") | {
        f"xl/{name}"
        for name in get_attribute_values(
            "xl/_rels/workbook.xml.rels", "Relationship", "Target"
        )
    }
    declared_parts = {
        name.lstrip("/")
        for name in get_attribute_values("[Content_Types].xml", "Override", "PartName")
    }
    assert (
        referenced_parts
        == declared_parts
        == {name for name in parts if re.fullmatch(r"xl/.*\.xml", name)}
    )
    assert read_sheet(content, "AB") == {2: ["й", "<&>"]}


def test_workbook_export_splits_single_day_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "WORKBOOK_ROWS_PER_TASK", 20, raising=False)
    rows = make_report_rows(["a"] * 90)[::2]
    export.export_workbooks(create_df(spark, REPORT, rows), str(tmp_path))

    files = sorted(tmp_path.glob("*/*.xlsx"))
    sheets = [xlsx.read_first_sheet(file.read_bytes(), 6)[1:] for file in files]
    event_times = [float(cells[0]) for sheet in sheets for _, cells, _ in sheet]
    assert max(map(len, sheets)) <= 20 and event_times == sorted(event_times)
    assert to_multiset(
        export.read_workbook_export(spark, str(tmp_path))
    ) == to_multiset(rows)
