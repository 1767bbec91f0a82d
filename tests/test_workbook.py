"""Workbook decoding on packages built here with zipfile (made up for the test)."""

import io
import zipfile

from wattline.sources.workbook import decoded_workbooks, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def package(rows_xml, shared=None, date1904=False, second_sheet=False):
    buf = io.BytesIO()
    sheets = '<sheet name="data" sheetId="1" r:id="rId1"/>'
    rels = '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
    if second_sheet:
        sheets += '<sheet name="other" sheetId="2" r:id="rId2"/>'
        rels += '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr date1904='
                   f'"{1 if date1904 else 0}"/><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>")
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" '
                   'formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts><cellXfs><xf numFmtId="0"/>'
                   '<xf numFmtId="164"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml",
                       f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" '
                       't="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


HEADER = ('<row r="1">' + inline("A1", "building") + inline("B1", "device")
          + inline("C1", "timestamp") + inline("D1", "pointName") + inline("E1", "value")
          + "</row>")


def test_cells_of_every_kind(spark):
    shared = ["building", "device", "timestamp", "pointName", "value", "B1", "main", "kW"]
    shared_rows = (
        '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDE"))
        + '</row><row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2" t="s"><v>6</v></c>'
        '<c r="C2" s="1"><v>45672</v></c><c r="D2" t="s"><v>7</v></c><c r="E2"><v>125.5</v></c>'
        '</row><row r="3"><c r="A3" t="s"><v>5</v></c><c r="B3" t="s"><v>6</v></c>'
        '<c r="C3" s="1"><v>45672.010416666664</v></c><c r="D3" t="s"><v>7</v></c>'
        '<c r="E3"><f>A1*2</f><v>5</v></c></row>')
    dated_1904 = (HEADER + '<row r="2">' + inline("A2", "B1") + inline("B2", "main")
                  + '<c r="C2" s="1"><v>44210</v></c>' + inline("D2", "kW")
                  + inline("E2", "1,234") + '</row><row r="3">' + inline("A3", "B1")
                  + inline("B3", "main") + inline("C3", "2025-01-15T00:30:00")
                  + inline("D3", "kW") + '<c r="E3" t="e"><v>#DIV/0!</v></c></row>')
    books = [
        ("shared.xlsx", package(shared_rows, shared=shared, second_sheet=True)),
        ("dated.XLSX", package(dated_1904, date1904=True)),
        ("fake.xls", b"not a workbook"),
        ("nohead.xlsx", package('<row r="1">' + inline("A1", "building") + "</row>")),
    ]
    df = spark.createDataFrame(books, "path string, content binary")
    got = sorted(tuple(r) for r in scan_workbooks(df).collect())
    assert got == [
        ("dated.XLSX", 1, "B1", "main", "2025-01-15T00:00:00", "kW", "1,234"),
        ("dated.XLSX", 2, "B1", "main", "2025-01-15T00:30:00", "kW", None),
        ("shared.xlsx", 1, "B1", "main", "2025-01-15T00:00:00", "kW", "125.5"),
        ("shared.xlsx", 2, "B1", "main", "2025-01-15T00:15:00", "kW", "5"),
    ]
    problems = {r.source_file: r.problem for r in decoded_workbooks(df).collect() if r.problem}
    assert problems == {"fake.xls": "unreadable", "nohead.xlsx": "missing_columns"}
