"""Refreshing from downloads and the history of served archives, against a plain replay."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pytest

from lodestone.functions.text import _bare
from lodestone.jobs import site as jobs
from lodestone.jobs.listing import DEFAULT_LISTING_URL as URL
from tests import site_reference as ref
from tests.conftest import data_dir
from tests.listing_reference import CODES

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def data(spark, request):
    """The recorded answers and earlier loads of one data folder, as plain rows."""
    root = data_dir(request.param)
    site = spark.read.parquet(f"{root}/site_files.parquet").collect()
    raw = [tuple(r) for r in spark.read.parquet(f"{root}/claim_rows.parquet").select(*ref.FIELDS).collect()]
    loaded: dict = {}
    for r in spark.read.parquet(f"{root}/load_history.parquet").collect():
        if r.status in ("ok", "seeded"):
            time = r.listed_at or r.loaded_at
            loaded[r.url, r.uf] = max(time, loaded.get((r.url, r.uf), time))
    return SimpleNamespace(root=root, site=site, raw=raw, loaded=loaded)


def _stale(data, url, at=None, loaded=None) -> dict:
    state = data.loaded if loaded is None else loaded
    return {uf: t for uf, t in ref.published(data.site, url, at).items() if (url, uf) not in state or state[url, uf] < t}


def _close(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-6 * max(abs(a), abs(b), 1))


def _same(found: dict, want: dict) -> None:
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert all(_close(found[key][c], v) for c, v in row.items()), (key, found[key], row)


def test_fetch_urls(spark, data):
    want = {}
    for url in {r.url for r in data.site if r.url.endswith("/")}:
        for uf, address in [(None, url), *((uf, f"{url}{uf}.zip") for uf in _stale(data, url))]:
            row = ref.answer(data.site, address)
            want[address] = (uf, None if row is not None and row.status == 200 else str(row.status) if row else "no_answer")
    found = jobs.fetch_urls(spark, data.root).collect()
    assert len(found) == len(want) and {r.url: (r.uf, r.error) for r in found} == want
    landed = {r.path.rsplit("/", 2)[1]: r for r in found if r.path}
    assert len(landed) == sum(error is None for _, error in want.values())
    for file in spark.read.format("binaryFile").load([r.path for r in landed.values()]).collect():
        row = landed[file.path.rsplit("/", 2)[1]]
        assert bytes(file.content) == bytes(ref.answer(data.site, row.url).body) and row.n_bytes == len(file.content)


def _refreshed(data) -> tuple[dict, list[tuple]]:
    """(region to error and records of its archive, raw rows after the refresh)."""
    archives = {uf: ref.records(ref.answer(data.site, f"{URL}{uf}.zip"), uf) for uf in _stale(data, URL)}
    replaced = {uf for uf, (_, error) in archives.items() if error is None}
    kept = [r for r in data.raw if r[-1] not in replaced]
    return archives, kept + [r for uf in sorted(replaced) for r in archives[uf][0]]


def test_download_and_refresh(spark, data):
    _, raw = _refreshed(data)
    found = {(r.numero, r.ano): r.asDict() for r in jobs.download_and_refresh(spark, data.root).collect()}
    _same(found, ref.entities(raw))


def test_refresh_report(spark, data):
    archives, raw = _refreshed(data)
    clean = ref.clean(raw)
    found = {r.uf: r for r in jobs.refresh_report(spark, data.root).collect()}
    times = _stale(data, URL)
    assert found.keys() == archives.keys()
    assert any(r.error for r in found.values()) and any(r.error is None for r in found.values())
    for uf, (rows, error) in archives.items():
        r, own = found[uf], [c for c in clean if c["uf"] == uf]
        assert (r.error, r.live_records, r.published_at) == (error, None if error else len(rows), times[uf])
        held = [x for x in raw if x[-1] == uf]
        assert (r.raw_rows, r.distinct_rows) == (len(held), len({x[1:] for x in held}))
        assert (r.clean_rows, r.fases_rows) == (len(own), len(own))
        assert r.unparsed_events == sum(c["cod_ult"] is None for c in own)
        assert r.processos_rows == len({(c["numero"], c["ano"]) for c in own})


def test_a_second_run_loads_only_what_the_first_left_stale(spark, data):
    listed = [r.served_from for r in data.site if r.url == URL and r.status == 200]
    state: dict = {}
    held: dict = {}
    want = {}
    for run, at in enumerate((min(listed), max(listed)), 1):
        stale = _stale(data, URL, at, state)
        archives = {uf: ref.records(ref.answer(data.site, f"{URL}{uf}.zip", at), uf) for uf in stale}
        for uf, (rows, error) in archives.items():
            if error is None:
                held[uf], state[URL, uf] = rows, stale[uf]
        rows = Counter(c["uf"] for c in ref.clean([r for own in held.values() for r in own]))
        for uf, (own, error) in archives.items():
            want[run, uf] = (stale[uf], None if error else len(own), error, rows[uf])
    found = jobs.load_then_refresh(spark, data.root).collect()
    assert {(r.run, r.uf): (r.published_at, r.live_records, r.error, r.fases_rows) for r in found} == want


@pytest.fixture(scope="module")
def versions(data):
    """Per region, (time, raw rows) of its intact archives in order."""
    found: dict = {}
    for uf in sorted(CODES):
        own: dict = {}
        for row in sorted((r for r in data.site if r.url == f"{URL}{uf}.zip"), key=lambda r: r.file_id):
            rows, error = ref.records(row, uf)
            if error is None:
                own[row.served_from] = rows
        found[uf] = sorted(own.items(), key=lambda v: v[0])
    return found


def test_claim_history(spark, data, versions):
    values = ("nome", "area_ha", "subs", "uso", "cod_ult", "desc_ult", "dia", "mes")
    want = []
    for uf, own in versions.items():
        held: dict = {}  # key to (state, since)
        for time, rows in [*own, (None, [])]:
            now = {(c["numero"], c["ano"], c["fase"], uf): tuple(c[v] for v in values) for c in ref.clean(rows)} if rows else {}
            for key, (state, since) in list(held.items()):
                if time is None or now.get(key) != state:
                    want.append((*key, since, time, *state))
                    del held[key]
            for key, state in now.items():
                held.setdefault(key, (state, time))
    found = [tuple(r) for r in jobs.claim_history(spark, data.root).collect()]
    assert len(found) == len(want) and set(found) == set(want)
    assert any(r[5] for r in found)


def _publications(data, versions) -> dict:
    """Entities by publication time."""
    times = sorted({r.served_from for r in data.site if r.url == URL and r.status == 200})
    return {
        at: ref.entities([r for own in versions.values() for r in max(
            (v for v in own if v[0] <= at), key=lambda v: v[0], default=(None, []))[1]])
        for at in times
    }


def test_publication_changes_turn_the_earlier_table_into_the_later(spark, data, versions):
    *_, before, after = _publications(data, versions).values()
    found = {(r.numero, r.ano): r.asDict() for r in jobs.publication_changes(spark, data.root).collect()}
    assert {k for k, r in found.items() if r["change"] == "added"} == after.keys() - before.keys()
    assert {k for k, r in found.items() if r["change"] == "removed"} == before.keys() - after.keys()
    for key in after.keys() & before.keys():
        names = [c for c, v in after[key].items() if (round(v, 2) != round(before[key][c], 2) if c == "area_ha" else v != before[key][c])]
        assert (found[key]["changed_columns"] if key in found else "") == ",".join(names)
    patched = {k: r for k, r in before.items() if k not in found}
    patched |= {k: {c: r[c] for c in after[k]} for k, r in found.items() if r["change"] != "removed"}
    _same(patched, after)


def test_holder_transfers(spark, data, versions):
    last: dict = {}
    want = []
    for at, table in _publications(data, versions).items():
        for key, row in table.items():
            if key in last and _bare(last[key]) != _bare(row["nome"]):
                want.append((*key, at, last[key], row["nome"]))
            last[key] = row["nome"]
    found = [tuple(r)[:5] for r in jobs.holder_transfers(spark, data.root).collect()]
    assert sorted(found) == sorted(want)


def test_phase_transitions(spark, data, versions):
    moves: Counter = Counter()
    claims: dict = {}
    for uf, own in versions.items():
        last: dict = {}
        for _, rows in own:
            now: dict = {}
            for c in ref.clean(rows) if rows else []:
                now.setdefault((c["numero"], c["ano"]), set()).add(c["fase"])
            for key, phases in now.items():
                for a in last.get(key, phases) - phases:
                    for b in phases - last[key]:
                        moves[uf, a, b] += 1
                        claims.setdefault((uf, a, b), set()).add(key)
            last |= now
    found = {(r.uf, r.from_fase, r.to_fase): (r.moves, r.claims) for r in jobs.phase_transitions(spark, data.root).collect()}
    assert found == {k: (n, len(claims[k])) for k, n in moves.items()}
