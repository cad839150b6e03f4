"""Loads from archives that are damaged or differ in their fields, and long markup."""

from __future__ import annotations

import datetime as dt
import zipfile
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from lodestone.functions.listing import html_to_text
from lodestone.operators.state import LOAD_LOG_SCHEMA, region_freshness
from lodestone.plans import refresh as rf
from lodestone.plans.store import Store, read_loads
from lodestone.sources import archives as ar
from tests import dbf_writer as w
from tests.listing_reference import page_text

URL = "https://example.test/claims/"
FILES = "path string, modification_time timestamp, length bigint, content binary"
WHEN = dt.datetime(2024, 2, 1, 12)


def _rows(n: int, **own) -> list[dict]:
    """Made-up records of one region's file."""
    row = dict(AREA_HA=1, ID=1, PROCESSO="p", FASE="LAVRA", ULT_EVENTO="10 - A EM 01/02/2020",
               NOME="HOLDER", SUBS="OURO", USO="U", UF="XX")
    return [dict(row, NUMERO=i + 1, ANO=2020, NOME=f"HOLDER {i * 7919 % 1000}", **own) for i in range(n)]


def _damaged(name: str) -> bytes:
    """An archive deliberately corrupted for the test, in its table long after the header."""
    data = bytearray(w.archive(name, _rows(3000)))
    info = zipfile.ZipFile(BytesIO(bytes(data))).getinfo(f"{name}.dbf")
    at = info.header_offset + 60 + info.compress_size * 3 // 4
    data[at : at + 40] = bytes(40)
    return bytes(data)


def _files(spark, *rows):
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows], FILES)


def test_a_damaged_archive_fails_its_own_region_only(spark, tmp_path):
    files = _files(spark, ("a/AC.zip", WHEN, w.archive("AC", _rows(2))), ("a/MG.zip", WHEN, _damaged("MG")))
    store = Store(str(tmp_path / "store"))
    statuses = {s["uf"]: s for s in rf.ingest(spark, store, files, [("AC", WHEN), ("MG", WHEN)], URL)}
    assert statuses["AC"]["error"] is None and statuses["AC"]["live_records"] == 2
    assert statuses["MG"]["error"] is not None and statuses["MG"]["live_records"] is None
    assert [r.uf for r in read_loads(spark, store).collect()] == ["AC"]
    layouts = ar.table_layouts(ar.inspect_archives(files))
    assert {r.path for r in ar.scan_dbf(files, layouts).select("path").collect()} == {"a/AC.zip"}


def test_first_load_falls_back_and_forgets_regions_without_files(spark, tmp_path):
    store = Store(str(tmp_path / "store"))
    old = WHEN - dt.timedelta(days=9)
    ac, mg = ("a/AC.zip", WHEN, w.archive("AC", _rows(2))), ("old/MG.zip", old, w.archive("MG", _rows(4)))
    rj = ("a/RJ.zip", WHEN, w.archive("RJ", _rows(9)[8:]))
    rf.initial_load(spark, store, _files(spark, ac, rj), URL)
    again = rf.initial_load(spark, store, _files(spark, ac, ("a/MG.zip", WHEN, _damaged("MG")), mg), URL)
    assert sorted(r.numero for r in again.collect()) == ["1", "2", "3", "4"]  # 9 was RJ's
    assert {r.url for r in read_loads(spark, store).collect()} == {URL}


def test_files_with_other_fields_keep_their_values(spark, tmp_path):
    plain = [f for f in w.FIELDS if f[0] != "USO"]
    whole = [("AREA_HA", "N", 12, 0) if f[0] == "AREA_HA" else f for f in w.FIELDS]
    store = Store(str(tmp_path / "store"))
    for uf, fields in (("AC", plain), ("MG", whole)):
        content = w.archive(uf, _rows(2), fields=fields)
        rf.ingest(spark, store, _files(spark, (f"a/{uf}.zip", WHEN, content)), [(uf, WHEN)], URL)
    found = {r.UF: r for r in rf.current_raw(spark, store, None).where("NUMERO = 1").collect()}
    assert (found["AC"].USO, found["MG"].USO) == (None, "U")
    assert (found["AC"].AREA_HA, found["MG"].AREA_HA) == (1.0, 1.0)


def test_wide_whole_numbers_stay_exact(spark):
    fields = [("NUMERO", "N", 20, 0)]
    rows = [dict(NUMERO=9007199254740993), dict(NUMERO=99999999999999999999), dict(NUMERO=None)]
    files = _files(spark, ("a/AC.ZIP", WHEN, w.archive("AC", rows, fields=fields)))
    decoded = ar.tag_region(ar.scan_dbf(files, ar.table_layouts(ar.inspect_archives(files))))
    assert [(r.NUMERO, r.UF) for r in decoded.orderBy("src_row").collect()] == [
        (9007199254740993, "AC"), (None, "AC"), (None, "AC")]


@pytest.mark.parametrize("page, text", [
    ("a<b " + "x" * 200_000 + ">c", "ac"),
    ("a<script " + "x" * 200_000 + ">" + "y" * 200_000 + "</script>c", "ac"),
    ("a<style>" + "y" * 200_000 + "</style>c", "ac"),
    ('a<b title="' + "x" * 200_000 + '">c', "ac"),
])
def test_long_markup_leaves_no_text(spark, page, text):
    got = spark.createDataFrame([(page,)], "page string").select(html_to_text(F.col("page")).alias("t")).first().t
    assert got == text


@pytest.mark.parametrize("tag, text", [("a", "xyz"), ("script", "xz"), ("style", "xz")])
def test_tags_with_very_many_attributes(spark, tag, text):
    page = f"x<{tag} " + """b="1>" c='2' d """ * 100_000 + f">y</{tag}>z"
    got = spark.createDataFrame([(page,)], "page string").select(html_to_text(F.col("page")).alias("t")).first().t
    assert got == text == page_text(page)


def test_an_unclosed_long_tag_does_not_fail(spark):
    page = "a<b " + "x" * 200_000
    assert spark.createDataFrame([(page,)], "page string").select(html_to_text(F.col("page"))).first()[0].startswith("a")


def test_lag_does_not_depend_on_the_session_s_zone(spark):
    manifest = spark.sql(f"SELECT '{URL}' AS url, 'AC' AS uf, TIMESTAMP_NTZ'2018-11-10 00:00:00' AS published_at")
    log = spark.createDataFrame(
        [(1, URL, "AC", dt.datetime(2018, 11, 1), dt.datetime(2018, 11, 1), "ok", 1, None)], LOAD_LOG_SCHEMA)
    expected = region_freshness(manifest, log).first()
    assert expected.stale
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert region_freshness(manifest, log).first().lag_hours == expected.lag_hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
