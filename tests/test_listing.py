"""Listings and load state: against a plain-Python parser and hand-written pages."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from lodestone.jobs import listing as jobs
from lodestone.operators import listing as ls
from lodestone.operators import state as st
from tests import listing_reference as ref
from tests.compare import assert_same, duck
from tests.conftest import data_dir

URL = "https://example.test/claims/"

# A made-up listing in the served format: one line, an entry glued to the previous name,
# a region listed twice (the later, older entry wins), 12 AM, BRASIL.zip, ZZ.zip and an
# impossible date.
LISTING = (
    '<pre><A HREF="/up/">[To Parent Directory]</A><br><br> 3/6/2024 12:30 PM       123456 '
    '<A HREF="AC.zip">AC.zip</A><br>12/31/2023  1:00 PM     98765432 <A HREF="MG.zip">MG.zip</A>'
    '<br> 3/5/2024  1:00 AM    999999999 <A HREF="BRASIL.zip">BRASIL.zip</A><br> 3/5/2024 12:05 AM'
    '       123999 <A HREF="AC.zip">AC.zip</A><br> 1/2/2024  9:15 AM         4096 '
    '<A HREF="SP.zip">SP.zip</A><br> 1/3/2024  9:15 AM  12 <A HREF="ZZ.zip">ZZ.zip</A><br>'
    ' 2/30/2024  1:00 AM  12 <A HREF="RS.zip">RS.zip</A><br></pre>'
)
ERROR_PAGE = "<html><body><h1>Service Unavailable</h1><p>busy &amp; retry</p></body></html>"


def _pages(spark):
    # Made-up fetches: page 1 is the listing, page 2 an error page with status 200.
    rows = [
        (1, URL, dt.datetime(2024, 3, 7, 10, 0, tzinfo=dt.timezone.utc), 200, LISTING),
        (2, URL, dt.datetime(2024, 3, 7, 11, 0, tzinfo=dt.timezone.utc), 200, ERROR_PAGE),
    ]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, fetched_at timestamp, status int, html string"
    )


def test_manifest_and_rejects_of_a_listing(spark):
    pages = _pages(spark)
    bodies, checked = ls.parse_pages(pages)
    manifest = {
        r.uf: r.published_at
        for r in ls.listing_manifest(pages, bodies, ls.latest_entry_per_key(checked)).collect()
    }
    assert manifest == {
        "AC": dt.datetime(2024, 3, 5, 0, 5),
        "MG": dt.datetime(2023, 12, 31, 13, 0),
        "SP": dt.datetime(2024, 1, 2, 9, 15),
    }
    rejects = {(r.page_id, r.entry, r.reason) for r in ls.listing_rejects(pages, bodies, checked).collect()}
    assert rejects == {
        (2, None, "no_marker"),
        (1, "1/3/2024 9:15 AM ZZ", "unknown_region"),
        (1, "2/30/2024 1:00 AM RS", "bad_time"),
    }


def test_stale_regions(spark):
    pages = _pages(spark)
    bodies, checked = ls.parse_pages(pages)
    manifest = ls.listing_manifest(pages, bodies, ls.latest_entry_per_key(checked))
    utc = dt.timezone.utc
    log = spark.createDataFrame(
        [
            (1, URL, "AC", dt.datetime(2024, 3, 5, 0, 5, tzinfo=utc), dt.datetime(2024, 3, 6, tzinfo=utc), "ok", 5, None),
            (2, URL, "MG", None, dt.datetime(2023, 12, 31, 12, 59, tzinfo=utc), "seeded", None, None),
            (3, URL, "MG", dt.datetime(2024, 1, 1, tzinfo=utc), dt.datetime(2024, 1, 2, tzinfo=utc), "failed", None, "boom\nline"),
            (4, URL, "RJ", None, dt.datetime(2020, 1, 1, tzinfo=utc), "seeded", None, None),
        ],
        st.LOAD_LOG_SCHEMA,
    )
    stale = {r.uf: r.loaded_ts for r in st.find_stale_partitions(manifest, log).collect()}
    # AC equal is fresh; MG's failed attempt never counts; SP was never loaded; RJ is local only.
    assert stale == {"MG": dt.datetime(2023, 12, 31, 12, 59), "SP": None}
    state = {r.uf: (r.last_status, r.last_error) for r in st.region_load_state(log).collect()}
    assert state["MG"] == ("failed", "boom\nline")


@pytest.mark.parametrize("raw,expected", [
    ("3/6/2024 12:30 PM", dt.datetime(2024, 3, 6, 12, 30)),
    ("03/05/2024 12:05 AM", dt.datetime(2024, 3, 5, 0, 5)),
    ("2/29/2024 1:00 AM", dt.datetime(2024, 2, 29, 1, 0)),
    ("2/30/2024 1:00 AM", None),
    ("1/2/2024 13:15 PM", None),
    ("1/2/2024 0:15 AM", None),
    ("1/2/2024 9:60 AM", None),
])
def test_listing_time_parsing(spark, raw, expected):
    df = spark.createDataFrame([(1, 0, raw, "AC")], "page_id bigint, pos int, raw_ts string, uf string")
    r = ls.parse_listing_timestamp(df).first()
    assert r.published_at == expected
    assert r.reason == (None if expected else "bad_time")


TRICKY_HTML = [
    # Made-up markup: comments, doctype, script holding "</p>", style, upper-case tags,
    # quoted '>' in an attribute, entities (named, decimal, hexadecimal), stray '<'.
    "<!DOCTYPE html><HTML><Body>a &amp; b<!-- c <p>x</p> --> d</BODY></HTML>",
    '<script type="x">var s = "</p>";</script>keep<style>p{}</style> me',
    '<a title="x>y" href="q">link</a> 3 &lt; 4 &middot; &copy; &#233; &#x41; &quot;q&quot;',
    "line one\r\n  line two\t<br>tail < 5",
    "<p>unclosed <b>bold",
]


@pytest.mark.parametrize("html", TRICKY_HTML)
def test_html_text_matches_html_parser(spark, html):
    df = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    assert ls.html_to_text(df).first().text == ref.page_text(html)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listing_jobs_match_reference(spark, scale):
    root = data_dir(scale)
    pages = spark.read.parquet(f"{root}/listing_pages.parquet").toPandas()
    texts = {r.page_id: r.text for r in jobs.html_to_text(spark, root).collect()}
    want_entries = {}
    for r in pages.itertuples():
        text = ref.page_text(r.html)
        assert texts[r.page_id] == text
        body = ref.body_of(text)
        if body is None:
            continue
        for pos, raw, uf in ref.entries(ref.squeeze(body)):
            t = ref.parse_time(raw)
            want_entries[(r.page_id, pos)] = (raw, uf, t, None if t else "bad_time")
    got = {
        (r.page_id, r.pos): (r.raw_ts, r.uf, r.published_at, r.reason)
        for r in jobs.parse_listing_timestamp(spark, root).collect()
    }
    assert got == want_entries
    con = duck(root)
    assert_same(jobs.region_load_state(spark, root), con, jobs.REGION_LOAD_STATE_SQL)
    assert_same(jobs.scan_file_inventory(spark, root), con, jobs.SCAN_FILE_INVENTORY_SQL)


def test_manifest_brute_force(spark):
    root = data_dir("sf0.01")
    pages = spark.read.parquet(f"{root}/listing_pages.parquet").toPandas()
    best: dict[str, tuple] = {}
    for r in pages.itertuples():
        body = ref.body_of(ref.page_text(r.html))
        if body is None:
            continue
        key = (r.fetched_at, r.page_id)
        if r.url not in best or key > best[r.url][0]:
            best[r.url] = (key, r.page_id, body)
    want = {}
    for url, (_, page_id, body) in best.items():
        for _, raw, uf in ref.entries(ref.squeeze(body)):
            t = ref.parse_time(raw)
            if t is not None and uf in ref.CODES:
                want[(url, uf)] = (t, page_id)
    got = {(r.url, r.uf): (r.published_at, r.page_id) for r in jobs.listing_manifest(spark, root).collect()}
    assert got == want


def _reference_pages(root):
    """Per page of a data folder: (page_id, url, fetched_at, body or None, checked entries)."""
    pages = pd.read_parquet(f"{root}/listing_pages.parquet")
    out = []
    for r in pages.itertuples():
        body = ref.body_of(ref.page_text(r.html))
        entries = []
        if body is not None:
            for pos, raw, uf in ref.entries(ref.squeeze(body)):
                t = ref.parse_time(raw)
                reason = "bad_time" if t is None else (None if uf in ref.CODES else "unknown_region")
                entries.append((pos, raw, uf, t, reason))
        out.append((r.page_id, r.url, r.fetched_at.to_pydatetime(), body, entries))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_history_and_latest_entries_brute_force(spark, scale):
    root = data_dir(scale)
    pages = _reference_pages(root)
    want_rejects = set()
    want_latest = {}
    for page_id, url, fetched, body, entries in pages:
        if body is None:
            want_rejects.add((page_id, url, None, None, "no_marker"))
        for pos, raw, uf, t, reason in entries:
            if reason:
                want_rejects.add((page_id, url, pos, f"{raw} {uf}", reason))
            else:
                want_latest[(page_id, uf)] = (pos, t)
    got_rejects = {(r.page_id, r.url, r.pos, r.entry, r.reason) for r in jobs.listing_rejects(spark, root).collect()}
    assert got_rejects == want_rejects
    got_latest = {(r.page_id, r.uf): r.published_at for r in jobs.latest_entry_per_key(spark, root).collect()}
    assert got_latest == {k: v[1] for k, v in want_latest.items()}
    by_page = {p[0]: p for p in pages}
    history: dict[tuple, list] = {}
    for (page_id, uf), (_, t) in want_latest.items():
        _, url, fetched, _, _ = by_page[page_id]
        history.setdefault((url, uf, t), []).append((fetched, page_id))
    want_history = {
        k: (min(v)[0].replace(tzinfo=None), min(v)[1], len(v)) for k, v in history.items()
    }
    got_history = {
        (r.url, r.uf, r.published_at): (r.first_seen_at, r.first_page_id, r.pages)
        for r in jobs.publication_history(spark, root).collect()
    }
    assert got_history == want_history


def test_seed_rows_make_landed_regions_fresh(spark):
    files = spark.createDataFrame(
        [("l/a/AC.zip", dt.datetime(2024, 3, 5, 0, 5, tzinfo=dt.timezone.utc)),
         ("l/b/AC.zip", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)),
         ("l/b/BRASIL.zip", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))],
        "path string, modification_time timestamp",
    )
    inventory = st.scan_file_inventory(files)
    assert [(r.uf, r.loaded_ts, r.files_seen) for r in inventory.collect()] == [
        ("AC", dt.datetime(2024, 3, 5, 0, 5), 2)
    ]
    seeded = st.seed_load_log(inventory, URL)
    pages = _pages(spark)
    bodies, checked = ls.parse_pages(pages)
    manifest = ls.listing_manifest(pages, bodies, ls.latest_entry_per_key(checked))
    stale = {r.uf for r in st.find_stale_partitions(manifest, seeded).collect()}
    assert stale == {"MG", "SP"}


def test_strict_listing_stops_on_rejects(spark):
    from lodestone.plans import refresh as rf

    log = spark.createDataFrame([], st.LOAD_LOG_SCHEMA)
    with pytest.raises(rf.ListingRejected, match="ZZ"):
        rf.stale_regions(_pages(spark), log, URL, strict_listing=True)
    assert {uf for uf, _ in rf.stale_regions(_pages(spark), log, URL)} == {"AC", "MG", "SP"}


def test_zone_less_times_do_not_depend_on_the_session_zone(spark):
    root = data_dir("sf0.001")
    before = sorted(jobs.find_stale_partitions(spark, root).collect())
    inventory = sorted(jobs.scan_file_inventory(spark, root).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert sorted(jobs.find_stale_partitions(spark, root).collect()) == before
        assert sorted(jobs.scan_file_inventory(spark, root).collect()) == inventory
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
