"""Writers of small shapefiles and workbooks, so the scans can be tested by round trip."""

from __future__ import annotations

import os
import struct
import zipfile
from xml.sax.saxutils import escape

BNG_PRJ = 'PROJCS["British_National_Grid",GEOGCS["GCS_OSGB_1936",DATUM["D_OSGB_1936"]],PROJECTION["Transverse_Mercator"]]'
WGS84_PRJ = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]]]'


def _polygon_record(rings) -> bytes:
    points = [p for ring in rings for p in ring]
    xs = [p[0] for p in points] or [0.0]
    ys = [p[1] for p in points] or [0.0]
    parts, start = [], 0
    for ring in rings:
        parts.append(start)
        start += len(ring)
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(points))
    body += struct.pack(f"<{len(parts)}i", *parts)
    body += b"".join(struct.pack("<2d", x, y) for x, y in points)
    return body


def write_shapefile(base: str, fields: list[tuple[str, int]], records: list[tuple[dict, list | None]], prj: str | None = BNG_PRJ, cpg: str | None = "UTF-8") -> None:
    """Write ``base``.shp/.shx/.dbf (and .prj, .cpg) with text fields of the given widths.

    Each record is ``(attributes, rings)``; rings are lists of (x, y) and None is a null shape.
    """
    bodies = [struct.pack("<i", 0) if rings is None else _polygon_record(rings) for _, rings in records]
    def header(length: int) -> bytes:
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length) + struct.pack("<2i8d", 1000, 5, *([0.0] * 8))

    shp, shx, offset = b"", b"", 50
    for i, body in enumerate(bodies, 1):
        shp += struct.pack(">2i", i, len(body) // 2) + body
        shx += struct.pack(">2i", offset, len(body) // 2)
        offset += 4 + len(body) // 2
    with open(base + ".shp", "wb") as f:
        f.write(header(50 + len(shp) // 2) + shp)
    with open(base + ".shx", "wb") as f:
        f.write(header(50 + len(shx) // 2) + shx)
    enc = (cpg or "latin-1").lower()
    record_len = 1 + sum(w for _, w in fields)
    dbf = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(records), 32 + 32 * len(fields) + 1, record_len)
    for name, width in fields:
        dbf += name.encode("ascii").ljust(11, b"\0") + b"C" + b"\0" * 4 + bytes([width, 0]) + b"\0" * 14
    dbf += b"\r"
    for attrs, _ in records:
        dbf += b" " + b"".join(str(attrs.get(n) or "").encode(enc)[:w].ljust(w, b" ") for n, w in fields)
    dbf += b"\x1a"
    with open(base + ".dbf", "wb") as f:
        f.write(dbf)
    if prj is not None:
        with open(base + ".prj", "w") as f:
            f.write(prj)
    if cpg is not None:
        with open(base + ".cpg", "w") as f:
            f.write(cpg)


def _column_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write_workbook(path: str, sheets: dict[str, list[list]], shared: bool = True) -> None:
    """Write a minimal .xlsx with the given sheets; None cells are left out (sparse rows).

    Text goes to the shared-string table when ``shared``, else inline; numbers
    and booleans are typed cells.
    """
    strings: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = {}
    for name, rows in sheets.items():
        out = []
        for r, row in enumerate(rows, 1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{_column_letters(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
                elif shared:
                    if v not in index:
                        index[v] = len(strings)
                        strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
            if cells:
                out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml[name] = ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                           f'<sheetData>{"".join(out)}</sheetData></worksheet>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        entries = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheet_xml, 1))
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheet_xml) + 1)
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, xml in enumerate(sheet_xml.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
        if strings:
            sst = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{main}">{sst}</sst>')


def ensure_dir(path: str) -> str:
    os.makedirs(path, exist_ok=True)
    return path
