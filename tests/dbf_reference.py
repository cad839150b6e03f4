"""A plain-Python dBASE III reader for checking the Spark decoder record by record."""

from __future__ import annotations

import datetime as dt
import io
import struct
import zipfile


def read_member(path: str, content: bytes):
    """(rows, error): rows as dicts with src_row, for the archive's NAME.dbf member."""
    name = path.rsplit("/", 1)[-1][:-4]
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None, "unreadable_archive"
    if name + ".dbf" not in zf.namelist():
        return None, "missing_member"
    data = zf.read(name + ".dbf")
    n = struct.unpack("<I", data[4:8])[0]
    hlen, rlen = struct.unpack("<HH", data[8:12])
    fields, pos, off = [], 32, 1
    while data[pos] != 0x0D:
        d = data[pos : pos + 32]
        fields.append((d[:11].split(b"\0")[0].decode(), chr(d[11]), d[16], d[17], off))
        off += d[16]
        pos += 32
    if len(data) not in (hlen + n * rlen, hlen + n * rlen + 1):
        return [], "bad_table"
    rows = []
    for i in range(n):
        rec = data[hlen + i * rlen : hlen + (i + 1) * rlen]
        if rec[0:1] == b"*":
            continue
        row = {"path": path, "src_row": i}
        for fname, ftype, width, dec, o in fields:
            raw = rec[o : o + width]
            s = raw.strip()
            if ftype == "C":
                row[fname] = raw.rstrip(b"\0").decode("latin-1").rstrip(" ")
            elif ftype in "NF":
                row[fname] = None if not s else (float(s) if dec else int(s))
            elif ftype == "D":
                row[fname] = None if not s else dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))
            elif ftype == "L":
                row[fname] = {b"T": True, b"t": True, b"Y": True, b"y": True,
                              b"F": False, b"f": False, b"N": False, b"n": False}.get(s[:1])
        rows.append(row)
    return rows, None
