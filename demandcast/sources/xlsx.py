"""Extract two named columns from an XLSX file, since Spark has no built-in XLSX reader."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# XLSX escapes for characters that XML disallows. Excludes surrogates, which are invalid alone.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class Cell(NamedTuple):
    text: str
    is_number: bool


class Sheet(NamedTuple):
    """A parsed sheet. ``rows`` lists (row number, cell, cell) or is None if a header is missing."""

    from_1904: bool
    rows: list[tuple[int, Cell | None, Cell | None]] | None


def read_columns(content: bytes, first_header: str, second_header: str) -> Sheet:
    """Read the leftmost column matching each header from the workbook's first sheet.

    Skips rows where both columns are empty. Raises an exception if the file is corrupt.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = _read_relationships(package, "")["officeDocument"]
        workbook = ElementTree.fromstring(package.read(workbook_part))
        parts = _read_relationships(package, workbook_part)
        sheet_attrs = workbook.find("{*}sheets/{*}sheet").attrib
        sheet_part = parts[
            next(value for key, value in sheet_attrs.items() if key.endswith("}id"))
        ]
        properties = workbook.find("{*}workbookPr")
        from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(package, parts["sharedStrings"], "si")
            ]

        first_col = second_col = None
        rows = []
        row_no = 0
        for row in _iter_elements(package, sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells = dict(_iter_cells(row, shared_strings))
            if row_no == 1:
                header_map = {
                    cells[column].text: column for column in sorted(cells, reverse=True)
                }
                first_col, second_col = header_map.get(first_header), header_map.get(
                    second_header
                )
            elif first_col in cells or second_col in cells:
                rows.append((row_no, cells.get(first_col), cells.get(second_col)))
        return Sheet(from_1904, rows if first_col and second_col else None)


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the ``tag`` elements of a part, clearing each after use to limit memory usage."""
    tag_suffix = "}" + tag
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _extract_text(element: Element) -> str:
    """Return plain text or rich text runs as one string, excluding phonetic guides."""
    segments = (
        node.text or ""
        for child in element
        if not child.tag.endswith("}rPh")
        for node in child.iter()
        if node.tag.endswith("}t")
    )
    return _ESCAPED_CHAR_PATTERN.sub(
        lambda match: chr(int(match[1], 16)), "".join(segments)
    )


def _iter_cells(row: Element, shared_strings: list[str]) -> Iterator[tuple[int, Cell]]:
    """Yield (1-based column number, cell) for each cell in ``row`` that has a value."""
    column = 0
    for cell in row:
        column = _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
        cell_type = cell.get("t", "n")
        for value in cell:
            if value.tag.endswith("}is"):
                yield column, Cell(_extract_text(value), False)
            elif value.tag.endswith("}v") and (value.text or cell_type == "str"):
                text = (
                    shared_strings[int(value.text)]
                    if cell_type == "s"
                    else value.text or ""
                )
                yield column, Cell(text, cell_type == "n")


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
