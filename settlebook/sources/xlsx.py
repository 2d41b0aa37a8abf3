"""The little of the XLSX format that a task needs to open one workbook or to wrap one sheet."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from settlebook.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SHEET_ROWS = 1_048_576

# A sheet that starts out longer than this might pass 2 GiB, for which it needs ZIP64 headers.
_PLAIN_ZIP_LENGTH = 2**26

_SCHEMAS = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_INVALID_XML_CHARS = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """The number and the non-empty cells, by column, of each row of a workbook's first tab.

    A cell gives its stored text, a formula its cached value and an error None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        book = dict(_read_relationships(package, "").values())["officeDocument"]
        parts = _read_relationships(package, book)
        tab = ElementTree.fromstring(package.read(book)).findall("{*}sheets/{*}sheet")[
            0
        ]
        _, sheet = parts[
            [value for key, value in tab.items() if key.endswith("}id")][0]
        ]
        strings = dict(parts.values()).get("sharedStrings")
        items = _iter_elements(package, strings, "si") if strings else ()
        shared = [_parse_rich_text(item, space) for item, space in items]

        number = 0
        for row, space in _iter_elements(package, sheet, "row"):
            number, column, cells = int(row.get("r", number + 1)), 0, {}
            if not 0 < number <= MAX_SHEET_ROWS:
                raise ValueError(f"row {number} lies outside the sheet")
            for cell in row.findall(f"{space}c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                if (text := _parse_cell_text(cell, space, shared)) != "":
                    cells[column] = text
            yield number, cells


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """The kind and path of each part that `part` refers to, by id."""
    folder, name = posixpath.split(part)
    listing = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        entry.attrib["Id"]: (
            posixpath.basename(entry.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, entry.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for entry in listing
    }


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[tuple[Element, str]]:
    """Each element of a part that has a tag, with its namespace, which differs among producers."""
    qualified = "}" + tag
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(qualified) or element.tag == tag:
                yield element, element.tag.removesuffix(tag)
                element.clear()


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_rich_text(item: Element, space: str) -> str:
    runs = [item, *item.findall(f"{space}r")]
    return _unescape("".join([run.findtext(f"{space}t", "") for run in runs]))


def _parse_cell_text(cell: Element, space: str, shared: list[str]) -> str | None:
    value = cell.findtext(f"{space}v", "")
    match cell.get("t"):
        case "e":
            return None
        case "inlineStr" if (item := cell.find(f"{space}is")) is not None:
            return _parse_rich_text(item, space)
        case "s" if value:
            return shared[int(value)]
        case "b" if value:
            return str(value.strip() in ("1", "true"))
        case "str":
            return _unescape(value)
    return value


def _build_relationship_xml(kind: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/></Relationships>'
    )


def _encode_xml(xml: str) -> bytes:
    return _INVALID_XML_CHARS.sub(lambda match: f"_x{ord(match[0]):04X}_", xml).encode()


def pack_sheet(rows: Iterable[str], target: BinaryIO) -> None:
    """Stream out a workbook whose only sheet consists of the given `<row>` elements.

    Characters that XML forbids are written as `_xHHHH_`. The same rows give the same bytes.
    """
    spreadsheet = f"{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml"
    fixed_parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{spreadsheet}.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml"'
            f' ContentType="{spreadsheet}.worksheet+xml"/></Types>'
        ),
        "_rels/.rels": _build_relationship_xml("officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _build_relationship_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
    }
    # The rows that are read ahead to choose the kind of headers wait in compressed form.
    rows, start, length = iter(rows), [], 0
    while length <= _PLAIN_ZIP_LENGTH and (xml := next(rows, None)) is not None:
        start.append(zlib.compress(_encode_xml(xml), 1))
        length += len(xml)

    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for name, xml in fixed_parts.items():
            with package.open(name, "w") as part:
                part.write(f"{_XML_DECLARATION}{xml}".encode())
        large = length > _PLAIN_ZIP_LENGTH
        with package.open("xl/worksheets/sheet1.xml", "w", force_zip64=large) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
            )
            for encoded in chain(map(zlib.decompress, start), map(_encode_xml, rows)):
                sheet.write(encoded)
            sheet.write(b"</sheetData></worksheet>")
