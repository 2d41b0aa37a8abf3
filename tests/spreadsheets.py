"""Test helpers that build and parse workbooks and CSV text independently of the library."""

from __future__ import annotations

import csv
import html
import io
import re
import zipfile

from settlebook.functions.text import MISSING_TOKENS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def text_cell(address: str, text: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t>{html.escape(text)}</t></is></c>'


def text_row(row_number: int, *texts: str) -> str:
    cells = (
        text_cell(f"{column}{row_number}", text)
        for column, text in zip("ABCDEF", texts)
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet holds `rows_xml` but is stored after another sheet."""

    def build_relationships(**targets: str) -> str:
        entries = (
            f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NS}/{name.rstrip("12")}" Target="{target}"/>'
            for name, target in targets.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": build_relationships(
            worksheet1="worksheets/sheet1.xml",
            worksheet2="/xl/worksheets/sheet2.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
            '<sheet r:id="worksheet2"/><sheet r:id="worksheet1"/></sheets></workbook>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for sheet_number, data in ((1, text_row(1, "draft")), (2, rows_xml)):
        sheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_number}.xml"] = sheet
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as package:
        for name, xml in parts.items():
            package.writestr(zipfile.ZipInfo(name), xml)
    return content.getvalue()


def make_payment_workbook(*payments: tuple[str, str, str]) -> bytes:
    rows = [("Id", "Descripcion", "Monto"), *payments]
    return make_workbook(
        "".join(text_row(row_number, *row) for row_number, row in enumerate(rows, 1))
    )


def read_sheet_cells(content: bytes) -> dict[tuple[int, str], tuple[str, str]]:
    """Map (row, column letter) to (type, text) for each non-empty cell in the first sheet."""
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}

    def extract_text(xml: str) -> str:
        runs = "".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml))
        return re.sub(
            "_x([0-9A-F]{4})_", lambda m: chr(int(m[1], 16)), html.unescape(runs)
        )

    sheet_rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    name = re.search(
        rf'Id="{sheet_rel_id}"[^>]*/(\w+\.xml)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    cells = {}
    for column, row, cell_type, xml in re.findall(
        cell_pattern, parts[f"xl/worksheets/{name}"], re.DOTALL
    ):
        if value := extract_text(
            shared_strings[int(extract_text(xml))] if cell_type == "s" else xml
        ):
            cells[int(row), column] = cell_type, (
                str(value == "1") if cell_type == "b" else value
            )
    return cells


def _null_if_missing(text: str | None) -> str | None:
    return None if text in MISSING_TOKENS else text


def _parse_bigint(text: str | None) -> int | None:
    match = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", text or "")
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def payments_in(name: str, content: bytes) -> list[tuple]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    cells = {
        address: None if cell_type == "e" else text
        for address, (cell_type, text) in read_sheet_cells(content).items()
    }
    header = {
        text: column for (row, column), text in reversed(cells.items()) if row == 1
    }
    columns = [header.get(title) for title in ("Id", "Descripcion", "Monto")]
    row_numbers = range(2, max(row for row, _ in cells) + 1) if all(columns) else ()
    records = (
        (row, *(_null_if_missing(cells.get((row, column))) for column in columns))
        for row in row_numbers
    )
    return [
        (name, row, _parse_bigint(raw_id), description, amount)
        for row, raw_id, description, amount in records
    ]


def catalog_in(name: str, content: str) -> list[tuple]:
    lines = io.StringIO(content.encode().decode("utf-8-sig"), newline="")
    try:
        header, *records = filter(None, csv.reader(lines, strict=True))
    except csv.Error:
        return []
    if not {"Id", "Categoria"} <= set(header):
        return []
    numbered_records = enumerate((dict(zip(header, record)) for record in records), 2)
    return [
        (name, row, _parse_bigint(r.get("Id")), _null_if_missing(r.get("Categoria")))
        for row, r in numbered_records
    ]
