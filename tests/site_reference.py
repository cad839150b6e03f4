"""A plain-Python replay of a directory server: what it answers, which regions are stale, and
what their archives hold. Cleaning and roll-up come from the reference SQL."""

from __future__ import annotations

import zlib
from zipfile import BadZipFile

import duckdb
import pandas as pd

from lodestone.jobs import claims_sql
from tests import dbf_reference as dbf
from tests import listing_reference as lr

FIELDS = "src_row NUMERO ANO AREA_HA ID PROCESSO FASE ULT_EVENTO NOME SUBS USO UF".split()


def answer(site, url, at=None):
    """The row that answers a request for ``url`` at a time, or None."""
    rows = [r for r in site if r.url == url and (at is None or r.served_from <= at)]
    return max(rows, key=lambda r: (r.served_from, r.file_id), default=None)


def published(site, url, at=None) -> dict:
    """Region to listing time, from the listing answered at ``url``."""
    row = answer(site, url, at)
    body = lr.body_of(lr.page_text(bytes(row.body).decode())) if row is not None and row.status == 200 else None
    times = [(uf, lr.parse_time(raw)) for _, raw, uf in lr.entries(lr.squeeze(body or ""))]
    return {uf: t for uf, t in times if t and uf in lr.CODES}


def records(row, uf) -> tuple[list[tuple] | None, str | None]:
    """(records in the order of FIELDS, error) of the archive in an answer."""
    if row is None or row.status != 200:
        return None, "download_failed"
    try:
        rows, error = dbf.read_member(f"x/{uf}.zip", bytes(row.body))
    except (BadZipFile, zlib.error, EOFError):
        return None, "unreadable_archive"
    return None if error else [tuple(uf if f == "UF" else r.get(f) for f in FIELDS) for r in rows], error


def run(sql: str, rows: list[tuple]) -> list[dict]:
    """A reference query over ``rows`` as the claim table."""
    text = {f: "string" for f in ("PROCESSO", "FASE", "ULT_EVENTO", "NOME", "SUBS", "USO", "UF")}
    whole = {f: "Int64" for f in ("src_row", "NUMERO", "ANO", "ID")}
    frame = pd.DataFrame(rows, columns=FIELDS).astype(text | whole | {"AREA_HA": "Float64"})
    con = duckdb.connect()
    con.register("frame", frame)
    con.execute("CREATE VIEW claim_rows AS SELECT * FROM frame")
    found = con.execute(sql)
    names = [c[0] for c in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def clean(rows: list[tuple]) -> list[dict]:
    return run(claims_sql.CLEAN_CLAIMS_SQL, rows)


def entities(rows: list[tuple]) -> dict[tuple, dict]:
    return {(r["numero"], r["ano"]): r for r in run(claims_sql.BUILD_ENTITIES_SQL, rows)}
