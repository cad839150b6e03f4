"""Composed runs: incremental refresh against a full rebuild, reruns, recovery, initial load."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestone.jobs import claims_sql
from lodestone.operators.state import LOAD_LOG_SCHEMA
from lodestone.plans import refresh as rf
from lodestone.plans.store import Store, exists, read_loads
from lodestone.sources.fetch import recorded_answers
from tests import dbf_reference as ref
from tests import dbf_writer as w
from tests.compare import rows_of

URL = "https://example.test/claims/"
UTC = dt.timezone.utc
SENT = "DADO NÃO CADASTRADO"
RAW_DDL = (
    "src_row bigint, NUMERO bigint, ANO bigint, AREA_HA double, ID bigint, PROCESSO string, "
    "FASE string, ULT_EVENTO string, NOME string, SUBS string, USO string, UF string"
)

# Made-up raw records already held for three regions; claim 1/2020 spans AC and MG.
BASE = [
    (0, 1, 2020, 1.0, 1, "p", "LAVRA", "10 - A EM 01/02/2020", "OLD AC", "S", "U", "AC"),
    (1, 2, 2020, 2.0, 1, "p", "LAVRA", "SEM EVENTO", "OLD AC 2", None, "U", "AC"),
    (0, 1, 2020, 3.0, 1, "p", "PESQUISA", "11 - B EM 03/04/2020", "MG HOLDER", "S2", "U", "MG"),
    (0, 5, 2019, 4.0, 1, "p", "LAVRA", "12 - C EM 05/06/2019", "RJ HOLDER", "S3", SENT, "RJ"),
]
# Made-up records of the newly landed AC archive.
NEW_AC = [
    dict(NUMERO=1, ANO=2020, AREA_HA=7.5, ID=9, PROCESSO="p", FASE="LAVRA",
         ULT_EVENTO="20 - NEW EM 07/08/2021", NOME="NEW AC", SUBS="OURO", USO="", UF="XX",
         DTREG=None, ATIVO="T"),
    dict(NUMERO=3, ANO=2021, AREA_HA=None, ID=9, PROCESSO="p", FASE="PESQUISA",
         ULT_EVENTO="bad", NOME="NEW AC 3", SUBS=None, USO="U", UF="XX", DTREG=None, ATIVO="F"),
]


def _listing(entries: list[tuple[str, str]]) -> str:
    lines = "".join(f"<br>{t}  1234 <A HREF=\"{uf}.zip\">{uf}.zip</A>" for t, uf in entries)
    return f'<pre><A HREF="/">[To Parent Directory]</A><br>{lines}<br></pre>'


@pytest.fixture()
def scenario(spark):
    pages = spark.createDataFrame(
        [(1, URL, dt.datetime(2024, 3, 1, tzinfo=UTC), 200,
          _listing([("2/1/2024 10:00 AM", "AC"), ("2/2/2024 10:00 AM", "MG"),
                    ("1/1/2020 10:00 AM", "RJ"), ("2/3/2024 10:00 AM", "SP")]))],
        "page_id bigint, url string, fetched_at timestamp, status int, html string",
    )
    log = spark.createDataFrame(
        [(1, URL, "AC", dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2023, 1, 2, tzinfo=UTC), "ok", 2, None),
         (2, URL, "MG", dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2023, 1, 2, tzinfo=UTC), "ok", 1, None),
         (3, URL, "RJ", None, dt.datetime(2020, 1, 2, tzinfo=UTC), "seeded", None, None)],
        LOAD_LOG_SCHEMA,
    )
    ac = w.archive("AC", NEW_AC)
    rj = w.archive("RJ", NEW_AC)
    files = spark.createDataFrame(
        [("l/2024-02-01/AC.zip", dt.datetime(2024, 2, 1, 12, tzinfo=UTC), len(ac), ac),
         ("l/2024-02-02/MG.zip", dt.datetime(2024, 2, 2, 12, tzinfo=UTC), 5, b"<html>"),
         ("l/2024-02-03/RJ.zip", dt.datetime(2024, 2, 3, 12, tzinfo=UTC), len(rj), rj)],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    base = spark.createDataFrame(BASE, RAW_DDL)
    return pages, log, files, base


def _expected_entities(raw_rows: list[tuple]) -> list[tuple]:
    con = duckdb.connect()
    cols = [c.split()[0] for c in RAW_DDL.split(", ")]
    frame = pd.DataFrame(raw_rows, columns=cols)
    con.register("claim_rows_frame", frame)
    con.execute("CREATE VIEW claim_rows AS SELECT * FROM claim_rows_frame")
    return rows_of(con.execute(claims_sql.BUILD_ENTITIES_SQL).df())


def _decoded_ac() -> list[tuple]:
    rows, _ = ref.read_member("l/2024-02-01/AC.zip", w.archive("AC", NEW_AC))
    return [
        (r["src_row"], r["NUMERO"], r["ANO"], r["AREA_HA"], r["ID"], r["PROCESSO"], r["FASE"],
         r["ULT_EVENTO"], r["NOME"], r["SUBS"], r["USO"], "AC")
        for r in rows
    ]


def test_refresh_equals_full_rebuild_and_rerun_writes_nothing(spark, scenario):
    pages, log, files, base = scenario
    store = Store(tempfile.mkdtemp(prefix="lodestone-store-"))
    out = rf.incremental_refresh(spark, store, pages, log, files, base, URL)
    want = _expected_entities([r for r in BASE if r[-1] != "AC"] + _decoded_ac())
    assert rows_of(out.select(*out.columns).toPandas()) == want
    loads = {(r.uf, r.status, r.error) for r in read_loads(spark, store).collect()}
    # AC loaded; MG's archive is an HTML page and SP has none, so both stay stale.
    assert loads == {("AC", "ok", None), ("MG", "failed", "unreadable_archive"), ("SP", "failed", "no_archive")}
    commits = spark.read.parquet(store.published + "/commits").count()
    again = rf.incremental_refresh(spark, store, pages, log, files, base, URL)
    assert rows_of(again.toPandas()) == want
    # MG and SP are still stale, but nothing new decodes, so no new version is published.
    assert spark.read.parquet(store.published + "/commits").count() == commits


def test_strict_failure_publishes_nothing_and_next_run_redoes(spark, scenario):
    pages, log, files, base = scenario
    store = Store(tempfile.mkdtemp(prefix="lodestone-store-"))
    # Claim 3/2021's event does not parse, so fases.mes is null: a not-null violation.
    with pytest.raises(rf.ConstraintViolation, match="mes"):
        rf.incremental_refresh(spark, store, pages, log, files, base, URL, strict=True)
    assert read_loads(spark, store).count() == 0
    out = rf.incremental_refresh(spark, store, pages, log, files, base, URL)
    want = _expected_entities([r for r in BASE if r[-1] != "AC"] + _decoded_ac())
    assert rows_of(out.toPandas()) == want


@pytest.fixture(params=["nothing stale", "failed download", "no listing"])
def nothing_loaded(spark, request):
    """(run, store, base rows, stale regions) of a first refresh that can load no region."""
    times = {"AC": dt.datetime(2024, 2, 1, 10, tzinfo=UTC), "MG": dt.datetime(2024, 2, 2, 10, tzinfo=UTC)}
    page = _listing([("2/1/2024 10:00 AM", "AC"), ("2/2/2024 10:00 AM", "MG")]).encode()
    listed = 404 if request.param == "no listing" else 200
    site = spark.createDataFrame(
        [(1, URL, times["MG"], listed, page), (2, f"{URL}AC.zip", times["AC"], 404, b"gone")],
        "file_id bigint, url string, served_from timestamp, status int, body binary",
    )
    stale = ["AC"] if request.param == "failed download" else []
    log = spark.createDataFrame(
        [(i, URL, uf, at, at, "ok", 2, None) for i, (uf, at) in enumerate(times.items()) if uf not in stale],
        LOAD_LOG_SCHEMA,
    )
    base = spark.createDataFrame(BASE, RAW_DDL)
    store = Store(tempfile.mkdtemp(prefix="lodestone-store-"))
    landing = tempfile.mkdtemp(prefix="lodestone-landing-")
    return rf.download_and_refresh(spark, store, recorded_answers(site), landing, URL, log, base), store, base, stale


def test_a_first_refresh_that_loads_nothing_gives_the_tables_of_the_rows_held(spark, nothing_loaded):
    statuses, store, base, stale = nothing_loaded
    assert [(s["uf"], s["error"]) for s in statuses] == [(uf, "download_failed") for uf in stale]
    assert rows_of(rf.published(spark, store, base).toPandas()) == _expected_entities(BASE)
    assert not exists(spark, store.published)


def test_the_report_of_a_refresh_that_loads_nothing_shows_the_rows_kept(spark, nothing_loaded):
    statuses, store, base, stale = nothing_loaded
    found = rf.refresh_report(spark, store, statuses, base).collect()
    # AC holds two rows, one of them with an event that does not parse.
    kept = dict(raw_rows=2, distinct_rows=2, required_rows=2, clean_rows=2, unparsed_events=1, fases_rows=2, processos_rows=2)
    assert [(r.uf, r.error, r.live_records) for r in found] == [(uf, "download_failed", None) for uf in stale]
    assert all(r[c] == n for r in found for c, n in kept.items())


def test_ingest_empties_a_region_with_an_empty_archive(spark):
    store = Store(tempfile.mkdtemp(prefix="lodestone-store-"))
    first = w.archive("GO", NEW_AC)
    empty = w.archive("GO", [])
    files = spark.createDataFrame(
        [("a/GO.zip", dt.datetime(2024, 1, 1, tzinfo=UTC), len(first), first)],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    rf.ingest(spark, store, files, [("GO", dt.datetime(2024, 1, 1))], URL)
    assert spark.read.parquet(store.raw).count() == 2
    files2 = files.union(spark.createDataFrame(
        [("b/GO.zip", dt.datetime(2024, 2, 1, tzinfo=UTC), len(empty), empty)], files.schema))
    status = rf.ingest(spark, store, files2, [("GO", dt.datetime(2024, 2, 1))], URL)
    assert status[0]["live_records"] == 0 and status[0]["error"] is None
    assert spark.read.parquet(store.raw).count() == 0
    assert {r.uf for r in read_loads(spark, store).where(F.col("status") == "ok").collect()} == {"GO"}


def test_initial_load_uses_newest_usable_archive(spark, scenario):
    _, _, files, _ = scenario
    store = Store(tempfile.mkdtemp(prefix="lodestone-store-"))
    out = rf.initial_load(spark, store, files)
    # AC and RJ hold the same records; MG's only file is unusable.
    decoded = _decoded_ac()
    want = _expected_entities(decoded + [r[:-1] + ("RJ",) for r in decoded])
    assert rows_of(out.toPandas()) == want
    seeded = {r.uf for r in read_loads(spark, store).collect()}
    assert seeded == {"AC", "RJ"}
