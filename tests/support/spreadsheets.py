"""Builds small XLSX files in the format variants that spreadsheet applications produce."""

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _relationships_xml(*targets):
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'


def _worksheet_xml(rows):
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"


def build_xlsx_package(sheet_data, shared_strings=(), from_1904=False):
    """Build an XLSX file with ``sheet_data`` in its first listed sheet; ``sheet1.xml`` is a draft."""
    draft_xml = '<row r="1"><c r="A1" t="inlineStr"><is><t>draft</t></is></c></row>'
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>'
        '<sheet name="sales" sheetId="2" r:id="rId2"/><sheet name="draft" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _worksheet_xml(draft_xml),
        "xl/worksheets/sheet2.xml": _worksheet_xml(sheet_data),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(rows, header=("timestamp", "menu"), text="shared", from_1904=False):
    """Build an XLSX file from rows of datetimes, numbers, strings and None.

    ``text`` selects how strings are stored: "shared", "inline" or "runs" (rich text).
    """
    shared_strings = []
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def render_text(value):
        return f'<t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t>'

    def render_cell(cell_ref, value):
        if value is None:
            return ""
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="1"><v>{(value - epoch) / timedelta(1):.10f}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        if text == "inline":
            return f'<c r="{cell_ref}" t="inlineStr"><is>{render_text(value)}</is></c>'
        runs_xml = f"<r><rPr><b/></rPr>{render_text(value[:2])}</r><r>{render_text(value[2:])}</r>"
        shared_strings.append(runs_xml if text == "runs" else render_text(value))
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    xml_rows = []
    for row_no, values in enumerate([header, *rows], 1):
        cells = (
            render_cell(f"{column}{row_no}", value)
            for column, value in zip("ABCDEFGH", values)
        )
        xml_rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return build_xlsx_package("".join(xml_rows), shared_strings, from_1904)
