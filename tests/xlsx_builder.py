"""Writes minimal .xlsx files for tests (cells and values are made up for the tests)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def build(rows, date1904=False, sheet_name="Data", extra_sheet=True) -> bytes:
    """``rows`` is a list of lists of cells; a cell is None, ("s", text) shared string,
    ("i", text) inline string, ("n", number), ("d", serial) date-formatted number,
    ("e", "#N/A") error."""
    shared: list[str] = []
    sheet = [f'<worksheet xmlns="{NS}"><sheetData>']
    for r, cells in enumerate(rows, start=1):
        sheet.append(f'<row r="{r}">')
        for c, cell in enumerate(cells):
            if cell is None:
                continue
            kind, value = cell
            ref = f"{_col(c)}{r}"
            if kind == "s":
                shared.append(value)
                sheet.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif kind == "i":
                sheet.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
            elif kind == "n":
                sheet.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif kind == "d":
                sheet.append(f'<c r="{ref}" s="1"><v>{value}</v></c>')
            elif kind == "e":
                sheet.append(f'<c r="{ref}" t="e"><v>{value}</v></c>')
        sheet.append("</row>")
    sheet.append("</sheetData></worksheet>")
    sst = [f'<sst xmlns="{NS}">'] + [f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared] + ["</sst>"]
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    sheets = f'<sheet name="{sheet_name}" sheetId="1" r:id="rId1"/>'
    if extra_sheet:
        sheets += '<sheet name="Other" sheetId="2" r:id="rId4"/>'
    workbook = f'<workbook xmlns="{NS}" xmlns:r="{RNS}">{pr}<sheets>{sheets}</sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/>'
            '<Relationship Id="rId4" Target="worksheets/sheet2.xml" Type="worksheet"/></Relationships>')
    styles = (f'<styleSheet xmlns="{NS}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
              '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="4"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", "".join(sst))
        z.writestr("xl/worksheets/sheet1.xml", "".join(sheet))
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{NS}"><sheetData/></worksheet>')
    return buf.getvalue()
