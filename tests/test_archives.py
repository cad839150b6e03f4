"""Archive inspection and dBASE decoding on hand-built archives and the landed files."""

from __future__ import annotations

import datetime as dt

import pytest
from lodestone.sources import archives as ar
from tests import dbf_writer as w

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up records: accented text, byte 0x85, leading spaces, blank numbers and dates,
# every logical letter, a wrong in-file region.
ROWS = [
    dict(NUMERO=100, ANO=2020, AREA_HA=10.5, ID=1, PROCESSO="000100/2020", FASE="LAVRA",
         ULT_EVENTO="100 - REQ EM 05/03/2020", NOME=" AÇÃO MINERAÇÃO", SUBS="OURO",
         USO="INDUSTRIAL", UF="ZZ", DTREG=dt.date(2020, 3, 5), ATIVO="T"),
    dict(NUMERO=None, ANO=2021, AREA_HA=None, ID=2, PROCESSO="", FASE="PESQUISA",
         ULT_EVENTO="1 - X\x85Y EM 01/02/2021", NOME="B", SUBS=None, USO="", UF="",
         DTREG=None, ATIVO="?"),
    dict(NUMERO=7, ANO=2019, AREA_HA=0.0, ID=3, PROCESSO="000007/2019", FASE="LAVRA",
         ULT_EVENTO="SEM EVENTO", NOME="C", SUBS="AREIA", USO="GEMA", UF="MG",
         DTREG=dt.date(2019, 1, 31), ATIVO="n"),
    dict(NUMERO=8, ANO=2019, AREA_HA=1.25, ID=4, PROCESSO="x", FASE="F", ULT_EVENTO="e",
         NOME="D", SUBS="S", USO="U", UF="MG", DTREG=None, ATIVO="y"),
]


def _files(spark, items):
    return spark.createDataFrame(
        [(p, T0 + dt.timedelta(hours=i), len(c), c) for i, (p, c) in enumerate(items)],
        "path string, modification_time timestamp, length bigint, content binary",
    )


@pytest.fixture(scope="module")
def landed(spark):
    good = w.archive("AC", ROWS, deleted={2})
    obs_fields = w.FIELDS[:-2] + [("OBS", "C", 40, 0)]
    extra = w.archive("MG", [dict(r, OBS="nota") for r in ROWS[:2]], fields=obs_fields)
    empty = w.archive("GO", [])
    bad_size = w.zip_bytes({"RJ.dbf": w.dbf_bytes(ROWS)[:-200]})
    # An HTML error page saved under an archive name (made up).
    html = b"<!DOCTYPE html><html><body>404 - File or directory not found.</body></html>"
    items = [
        ("landing/2024-01-01/b0/AC.zip", good),
        ("landing/2024-01-01/b0/MG.zip", extra),
        ("landing/2024-01-01/b0/GO.zip", empty),
        ("landing/2024-01-01/b0/RJ.zip", bad_size),
        ("landing/2024-01-01/b0/SP.zip", html),
        ("landing/2024-01-01/b0/PA.zip", good[: len(good) // 2]),
        ("landing/2024-01-01/b0/RS.zip", w.zip_bytes({"RS.shp": b"x"})),
        ("landing/2024-01-01/b0/BRASIL.zip", w.archive("BRASIL", ROWS[:1])),
    ]
    return _files(spark, items)


def test_member_errors(spark, landed):
    got = {r.path.rsplit("/", 1)[1]: (r.member, r.error) for r in ar.extract_zip_member(ar.inspect_archives(landed)).collect()}
    assert got["AC.zip"] == ("AC.dbf", None)
    assert got["SP.zip"] == ("SP.dbf", "unreadable_archive")
    assert got["PA.zip"] == ("PA.dbf", "unreadable_archive")
    assert got["RS.zip"] == ("RS.dbf", "missing_member")
    assert got["BRASIL.zip"] == ("BRASIL.dbf", None)


def test_decode_values(spark, landed):
    layouts = ar.table_layouts(ar.inspect_archives(landed))
    assert ar.scan_dbf(landed, layouts).columns[-1] == "OBS"
    rows = {(r.path.rsplit("/", 1)[1], r.src_row): r.asDict() for r in ar.scan_dbf(landed, layouts).collect()}
    ac = {k[1]: v for k, v in rows.items() if k[0] == "AC.zip"}
    assert sorted(ac) == [0, 1, 3]  # record 2 is deleted; positions count it
    assert ac[0]["NOME"] == " AÇÃO MINERAÇÃO" and ac[0]["UF"] == "ZZ"
    assert ac[0]["AREA_HA"] == 10.5 and ac[0]["DTREG"] == dt.date(2020, 3, 5) and ac[0]["ATIVO"] is True
    assert ac[1]["NUMERO"] is None and ac[1]["AREA_HA"] is None and ac[1]["DTREG"] is None
    assert ac[1]["ULT_EVENTO"] == "1 - X\x85Y EM 01/02/2021" and ac[1]["USO"] == ""
    assert ac[1]["ATIVO"] is None and ac[3]["ATIVO"] is True and ac[0]["OBS"] is None
    mg = {k[1]: v for k, v in rows.items() if k[0] == "MG.zip"}
    assert mg[0]["OBS"] == "nota" and mg[0]["DTREG"] is None
    assert not any(k[0] in ("GO.zip", "RJ.zip") for k in rows)
    tagged = {r.src_row: r.UF for r in ar.tag_region(ar.scan_dbf(landed, layouts)).collect()
              if r.path.endswith("/AC.zip")}
    assert set(tagged.values()) == {"AC"}


def test_health_and_pick(spark, landed):
    health = {r.name: r for r in ar.archive_health(ar.inspect_archives(landed)).collect()}
    assert (health["AC"].live_records, health["AC"].deleted_records) == (3, 1)
    assert health["MG"].extra_fields == "OBS" and health["MG"].missing_fields == "DTREG,ATIVO"
    assert health["AC"].extra_fields == "" and health["AC"].missing_fields == ""
    assert health["SP"].live_records is None and health["SP"].extra_fields is None
    assert health["BRASIL"].known_region is False and health["GO"].live_records == 0
    picked = {r.name: r.skipped for r in ar.pick_region_archives(ar.extract_zip_member(ar.inspect_archives(landed)), landed).collect()}
    assert "SP" not in picked and "PA" not in picked and picked["AC"] == 0


def test_newer_failed_archives_are_skipped(spark):
    good = w.archive("AC", ROWS[:1])
    files = _files(spark, [
        ("l/1/AC.zip", good),
        ("l/2/AC.zip", b"<html>not a zip</html>"),
        ("l/3/AC.zip", w.zip_bytes({"x.dbf": b""})),
    ])
    r = ar.pick_region_archives(ar.extract_zip_member(ar.inspect_archives(files)), files).first()
    assert (r.path, r.skipped) == ("l/1/AC.zip", 2)


def test_archives_read_from_a_landing_folder(spark, tmp_path):
    for region in ("AC", "MG"):
        folder = tmp_path / "2024-01-01" / "b0"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{region}.zip").write_bytes(w.archive(region, ROWS))
    landed = ar.landed_files(spark, str(tmp_path))
    assert landed.columns == ["path", "modification_time"]
    chosen = [r.path for r in landed.collect() if r.path.endswith("MG.zip")]
    files = ar.contents(landed, chosen)
    rows = ar.tag_region(ar.scan_dbf(files, ar.table_layouts(ar.inspect_archives(files)))).collect()
    assert [r.UF for r in rows] == ["MG"] * len(ROWS)


def test_a_table_larger_than_a_block_keeps_its_positions(spark, monkeypatch):
    rows = [dict(r, NUMERO=i, ID=i) for i in range(40) for r in ROWS[:1]]
    files = _files(spark, [("l/MG.zip", w.archive("MG", rows, deleted={3, 17}))])
    monkeypatch.setattr(ar, "BLOCK_BYTES", 5 * (1 + sum(f[2] for f in w.FIELDS)))
    layouts = ar.table_layouts(ar.inspect_archives(files))
    got = sorted((r.src_row, r.NUMERO) for r in ar.scan_dbf(files, layouts).collect())
    assert got == [(i, i) for i in range(40) if i not in (3, 17)]
