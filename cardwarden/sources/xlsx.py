"""The part of the XLSX format that a task needs to read or write one sheet."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta
from functools import lru_cache
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.sax.saxutils import escape

# What a damaged archive or a missing or malformed part raises.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

SheetRow = tuple[int, list[str | None], list[bool]]

# A spreadsheet stores a date or a time as the number of days since this one.
EXCEL_EPOCH = datetime(1899, 12, 30)

# What XML cannot hold, and an underscore that would be read as the start of an escape.
_UNSAFE_CHAR_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

# The fixed parts of a workbook with one sheet, whose cell styles 1 and 2 show a date and a time.
_OPENXML = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OPENXML}/spreadsheetml/2006/main"
_RELATIONSHIP_NS = f"{_OPENXML}/officeDocument/2006/relationships"
_RELATIONSHIPS_TEMPLATE = (
    f'<Relationships xmlns="{_OPENXML}/package/2006/relationships">{{}}</Relationships>'
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_OPENXML}/package/2006/content-types">
        <Default Extension="rels"
            ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": _RELATIONSHIPS_TEMPLATE.format(
        f'<Relationship Id="rId1" Type="{_RELATIONSHIP_NS}/officeDocument" Target="xl/workbook.xml"/>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIPS_TEMPLATE.format(
        f'<Relationship Id="rId1" Type="{_RELATIONSHIP_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIP_NS}/styles" Target="styles.xml"/>'
    ),
    "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIP_NS}">
        <sheets><sheet name="Report" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
        <numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>
            <numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>
        <fonts><font/></fonts><fills><fill><patternFill/></fill></fills><borders><border/></borders>
        <cellXfs><xf/><xf numFmtId="164" applyNumberFormat="1"/>
            <xf numFmtId="165" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The parts that a part refers to, by relationship id and by relationship type."""
    folder, name = posixpath.split(part)
    links = {}
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        links[link.attrib["Id"]] = links[link.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return links


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _parse_string_item(item: ElementTree.Element) -> str:
    """A string item's runs joined, without phonetic hints and with ``_xHHHH_`` escapes undone."""
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return re.sub(
        r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text
    )


def _parse_cell_value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(map(_parse_string_item, cell.findall("{*}is"))) or None
    stored = cell.findtext("{*}v")
    return (shared[int(stored)] if stored and cell.get("t") == "s" else stored) or None


def _parse_column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    return (
        sum(
            (ord(letter) - 64) * 26**place for place, letter in enumerate(letters[::-1])
        )
        - 1
    )


def read_first_sheet(content: bytes, width: int) -> list[SheetRow]:
    """The first sheet's rows with a value in the first ``width`` columns.

    Each is its row number, the cells' stored text, and which cells are numbers. A workbook gives
    all its rows, of which the format allows about a million, or raises one of ``UNREADABLE``.
    """
    return list(iter_sheet_rows(content, width))


def iter_sheet_rows(content: bytes, width: int) -> Iterator[SheetRow]:
    """The rows of ``first_sheet`` one by one. Damage may show only after some were given."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if damaged := archive.testzip():
            raise zipfile.BadZipFile(f"{damaged} is damaged")
        book = _read_relationships(archive, "")["officeDocument"]
        links = _read_relationships(archive, book)
        tab = ElementTree.fromstring(archive.read(book)).findall("{*}sheets/{*}sheet")[
            0
        ]
        sheet = [links[value] for name, value in tab.items() if name.endswith("}id")][0]
        shared = []
        if "sharedStrings" in links:
            shared = [
                _parse_string_item(item)
                for item in _iter_elements(archive, links["sharedStrings"], "si")
            ]

        number = 0
        for row in _iter_elements(archive, sheet, "row"):
            number, column = int(row.get("r", number + 1)), -1
            if not 0 < number <= 2**20:
                raise ValueError(f"a sheet has no row {number}")
            cells, numeric = [None] * width, [False] * width
            for cell in row.findall("{*}c"):
                column = (
                    _parse_column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else column + 1
                )
                if 0 <= column < width:
                    cells[column], numeric[column] = (
                        _parse_cell_value(cell, shared),
                        cell.get("t", "n") == "n",
                    )
            if any(cells):
                yield number, cells, numeric


@lru_cache(maxsize=1024)
def _render_cell(value: str | date | datetime) -> str:
    """A cell's markup after its address."""
    if isinstance(value, datetime):
        return f's="2"><v>{(value - EXCEL_EPOCH) / timedelta(days=1)}</v></c>'
    if isinstance(value, date):
        return f's="1"><v>{(value - EXCEL_EPOCH.date()).days}</v></c>'
    text = escape(value)
    if "_x" in text or not text.isprintable():
        text = _UNSAFE_CHAR_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    return f't="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _render_row(number: int, values: Sequence) -> str:
    cells = [
        f'<c r="{ascii_uppercase[n]}{number}" {_render_cell(value)}'
        for n, value in enumerate(values)
        if value is not None
    ]
    return f'<row r="{number}">{"".join(cells)}</row>'


def workbook(rows: Iterable[Sequence]) -> bytes:
    """A workbook with the rows of up to 26 texts, dates and times on its only sheet."""
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=3
    ) as archive:
        for name, part in _FIXED_PARTS.items():
            archive.writestr(name, part)
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8"
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>')
            sheet.writelines(
                _render_row(number, row) for number, row in enumerate(rows, start=1)
            )
            sheet.write("</sheetData></worksheet>")
    return content.getvalue()
