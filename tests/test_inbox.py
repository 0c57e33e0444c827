"""Tests for inbox file discovery and parsing. The corrupt files and malformed lines are synthetic."""

import io
import zipfile
from collections import defaultdict
from datetime import date, timedelta

from cardwarden.model import BLACKLIST_FILE, INBOX_FILES
from cardwarden.plans.inbox import reading
from cardwarden.sources import inbox, xlsx
from tests.drops import read_lines, read_sheet, read_sample_drops, make_transaction_file
from tests.support import parse_ts, to_multiset, write_table

DAY = date(2024, 2, 29)
FILE_NAME_PATTERNS = {
    "transactions": r"transactions.*_(\d{8})\.csv",
    "terminals": r"terminals.*_(\d{8})\.xlsx",
    "blacklist": r"passport_blacklist.*_(\d{8})\.xlsx",
}


def create_inbox(directory, files):
    rows = [(path, parse_ts("2024-03-01"), content) for path, content in files.items()]
    write_table(directory, INBOX_FILES, rows)
    return str(directory)


def make_workbook(rows_xml):
    template_zip = zipfile.ZipFile(io.BytesIO(xlsx.workbook([])))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as output_zip:
        for name in template_zip.namelist():
            part = template_zip.read(name).decode()
            output_zip.writestr(
                name, part.replace("<sheetData>", f"<sheetData>{rows_xml}")
            )
    return buffer.getvalue()


def test_discovery_classifies_files_by_name_only(spark, tmp_path):
    recognised_files = {
        "terminals_29022024.xlsx": ("", "terminals", DAY),
        "in_01012020/a/transactions_b_29022024.csv": (
            "in_01012020/a",
            "transactions",
            DAY,
        ),
        "a/passport_blacklist_30022024.xlsx": ("a", "passport_blacklist", None),
        "a_29022024.csv/transactions.csv": ("a_29022024.csv", "transactions", None),
        "a/terminals_129022024.xlsx": ("a", "terminals", None),
    }
    ignored_paths = [
        "a/~$terminals_29022024.xlsx",
        "a/terminals_29022024.csv",
        "a/Terminals_29022024.xlsx",
        "a/transactions_29022024.csv.tmp",
        "a/passport-blacklist.xlsx",
        "terminals/x.xlsx",
    ]
    files = dict.fromkeys([*recognised_files, *ignored_paths], b"xy")
    discovered_df = reading.inbox_discovery(spark, create_inbox(tmp_path, files))
    assert to_multiset(discovered_df) == to_multiset(
        (path, *metadata, 2) for path, metadata in recognised_files.items()
    )


def test_parses_valid_lines_and_quarantines_malformed_lines(spark, tmp_path, store):
    long_field = '""' * 100_000
    valid_lines = {
        ' 1 ;;"";4;5;6;7\r': [" 1 ", None, None, "4", "5", "6", "7"],
        '"a;""b""";2"x;3;4;5;6;': ['a;"b"', '2"x', "3", "4", "5", "6", None],
        f'1;2;3;4;5;6;"{long_field}"': ["1", "2", "3", "4", "5", "6", '"' * 100_000],
        ";;;;;;": [None] * 7,
    }
    malformed_lines = {
        "1;2": "bad_field_count",
        ";" * 7: "bad_field_count",
        '1;2;3;4;5;6;"7': "bad_quotes",
    }
    files = {
        "transactions_29022024.csv": b"\xef\xbb\xbf"
        + make_transaction_file(*valid_lines, "", "\r", *malformed_lines),
        "other/transactions_29022024.csv": make_transaction_file("1;2;3;4;5;6;7")
        + b"\xff",
    }
    transactions_df = reading.inbox_transactions_read(
        spark, create_inbox(tmp_path, files), store.root
    )

    assert to_multiset(transactions_df.drop("file_path", "batch_dt")) == to_multiset(
        valid_lines.values()
    )
    quarantined_df = store.read(inbox.BAD_LINES)
    assert to_multiset(quarantined_df.select("line", "reason")) == to_multiset(
        malformed_lines.items()
    )


def test_preserves_cell_positions_and_nulls_invalid_dates(spark, tmp_path, store):
    def make_inline_cell(text):
        return f'<c t="inlineStr"><is><t>{text}</t></is></c>'

    workbook = make_workbook(
        f"""<row r="2"><c r="A2"><v>45351.75</v></c><c r="B2"><v>0012</v></c></row>
        <row r="3"><c r="B3" t="inlineStr"><is><r><t> a</t></r><r><t>b </t></r>
            <rPh><t>hint</t></rPh></is></c></row>
        <row r="5"><c r="C5"><v>1</v></c><c r="AA5"><v>1</v></c></row>
        <row>{make_inline_cell("2024-02-29")}{make_inline_cell("")}</row>
        <row>{make_inline_cell("45351")}</row><row>{make_inline_cell("2024-02-30")}</row>
        <row><c><v>1e99</v></c></row>"""
    )
    name = "passport_blacklist_29022024.xlsx"
    files = {name: workbook, f"cut/{name}": workbook[:-30], f"empty/{name}": b""}
    files[f"torn/{name}"] = make_workbook(
        f'<row r="2">{make_inline_cell("lost")}</row><row>'
    )
    blacklist_df = reading.inbox_blacklist_read(
        spark, create_inbox(tmp_path, files), store.root
    )

    valid_rows = [(2, DAY, "0012"), (3, None, " ab "), (6, DAY, None)]
    invalid_date_rows = [(row_number, None, None) for row_number in (7, 8, 9)]
    assert to_multiset(blacklist_df.drop("file_path", "batch_dt")) == to_multiset(
        valid_rows + invalid_date_rows
    )
    quarantined_df = store.read(inbox.get_workbook_quarantine_table(BLACKLIST_FILE))
    assert {row.file_path for row in quarantined_df.collect()} == files.keys() - {name}


def test_sample_transaction_files(spark, sample_dir):
    expected = [
        (path, day, *line)
        for path, day, content in read_sample_drops(
            sample_dir, FILE_NAME_PATTERNS["transactions"]
        )
        for line in read_lines(content)
    ]
    assert to_multiset(
        reading.inbox_transactions_read(spark, sample_dir)
    ) == to_multiset(expected)


def read_sample_sheet_rows(sample_dir, file_type, columns):
    for path, day, content in read_sample_drops(
        sample_dir, FILE_NAME_PATTERNS[file_type]
    ):
        for row_number, cells in (read_sheet(content, columns) or {}).items():
            yield path, row_number, day, *cells


def test_sample_terminal_workbooks(spark, sample_dir):
    expected = read_sample_sheet_rows(sample_dir, "terminals", "ABCD")
    assert to_multiset(reading.inbox_terminals_read(spark, sample_dir)) == to_multiset(
        expected
    )


def test_sample_blacklist_workbooks(spark, sample_dir):
    def parse_date(cell):
        if cell and cell.isdigit():
            return date(1899, 12, 30) + timedelta(days=int(cell))
        return date.fromisoformat(cell) if cell and cell[4:5] == "-" else None

    rows = read_sample_sheet_rows(sample_dir, "blacklist", "AB")
    expected = [
        (*metadata, parse_date(entry_date), passport)
        for *metadata, entry_date, passport in rows
    ]
    assert to_multiset(reading.inbox_blacklist_read(spark, sample_dir)) == to_multiset(
        expected
    )


def test_sample_day_readiness_requires_one_readable_file_per_type(spark, sample_dir):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for position, (file_type, pattern) in enumerate(FILE_NAME_PATTERNS.items()):
        for path, day, content in read_sample_drops(sample_dir, pattern):
            day_counts = counts[path.rpartition("/")[0], day]
            day_counts[position] += 1
            day_counts[3] += (
                file_type != "transactions" and read_sheet(content, "A") is None
            )
    expected = [
        (*key, *file_counts, file_counts == [1, 1, 1, 0])
        for key, file_counts in counts.items()
    ]

    assert {row[-1] for row in expected} == {True, False}
    readiness_df = reading.inbox_day_readiness(spark, sample_dir)
    assert to_multiset(readiness_df.drop("last_arrived_at")) == to_multiset(expected)
