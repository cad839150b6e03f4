"""Builds small dBASE III tables and ZIP archives for tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import io
import struct
import zipfile

# Field layout used by most tests: (name, type, width, decimals).
FIELDS = [
    ("NUMERO", "N", 7, 0),
    ("ANO", "N", 4, 0),
    ("AREA_HA", "N", 12, 2),
    ("ID", "N", 16, 0),
    ("PROCESSO", "C", 11, 0),
    ("FASE", "C", 50, 0),
    ("ULT_EVENTO", "C", 150, 0),
    ("NOME", "C", 150, 0),
    ("SUBS", "C", 50, 0),
    ("USO", "C", 50, 0),
    ("UF", "C", 2, 0),
    ("DTREG", "D", 8, 0),
    ("ATIVO", "L", 1, 0),
]


def _cell(value, ftype: str, width: int, decimals: int, charset: str) -> bytes:
    if value is None:
        return b" " * width
    if ftype == "C":
        raw = value.encode(charset) if isinstance(value, str) else value
        return raw[:width].ljust(width, b" ")
    if ftype in "NF":
        text = f"{value:.{decimals}f}" if decimals else str(int(value))
        return text.rjust(width).encode("ascii")
    if ftype == "D":
        return value.strftime("%Y%m%d").encode("ascii") if isinstance(value, dt.date) else value
    if ftype == "L":
        return value.encode("ascii") if isinstance(value, str) else (b"T" if value else b"F")
    raise ValueError(ftype)


def dbf_bytes(
    rows: list[dict],
    fields=FIELDS,
    deleted: set[int] = frozenset(),
    charset: str = "latin-1",
    eof: bool = True,
) -> bytes:
    """A dBASE III table; rows are dicts by field name, ``deleted`` holds record indexes."""
    rec_len = 1 + sum(f[2] for f in fields)
    hdr_len = 32 + 32 * len(fields) + 1
    out = io.BytesIO()
    out.write(struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(rows), hdr_len, rec_len))
    for name, ftype, width, dec in fields:
        out.write(struct.pack("<11sc4xBB14x", name.encode("ascii"), ftype.encode("ascii"), width, dec))
    out.write(b"\r")
    for i, row in enumerate(rows):
        out.write(b"*" if i in deleted else b" ")
        for name, ftype, width, dec in fields:
            out.write(_cell(row.get(name), ftype, width, dec, charset))
    if eof:
        out.write(b"\x1a")
    return out.getvalue()


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def archive(name: str, rows: list[dict], **kw) -> bytes:
    """NAME.zip bytes holding NAME.dbf and geometry members that carry no records."""
    return zip_bytes(
        {f"{name}.shp": b"\x00" * 100, f"{name}.dbf": dbf_bytes(rows, **kw), f"{name}.prj": b"GEOGCS"}
    )
