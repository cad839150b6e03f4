"""Reading directory listings: which region archive was published when.

A listing page becomes text, the text after the parent-directory marker, one row per
archive entry, and a parsed time per entry. Rejected pages and entries are returned with a
reason rather than stopping the run. Everything is row-local until the per-key
aggregates, which group by page or (url, region) and aggregate map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone import preset
from lodestone.functions import listing as fl


def html_to_text(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """page_id and the page's text content (plus any ``carry`` columns)."""
    return pages.select("page_id", *carry, fl.html_to_text(F.col("html")).alias("text"))


def text_after_marker(
    texts: DataFrame, marker: str = preset.LISTING_MARKER, carry: Sequence[str] = ()
) -> DataFrame:
    """page_id, body after the marker, and reason 'no_marker' when the page lacks it."""
    body = fl.text_after(F.col("text"), marker)
    return texts.select(
        "page_id",
        *carry,
        body.alias("body"),
        F.when(body.isNull(), F.lit("no_marker")).alias("reason"),
    )


def squeeze_spaces(bodies: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """page_id and the body with runs of spaces collapsed, for pages that have a body."""
    return bodies.where(F.col("body").isNotNull()).select(
        "page_id", *carry, fl.squeeze_spaces(F.col("body")).alias("text")
    )


def extract_listing_entries(
    texts: DataFrame, pattern: str = preset.LISTING_ENTRY_PATTERN, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per archive entry: page_id, pos (0-based, page order), raw_ts, uf."""
    return texts.select(
        "page_id", *carry, F.posexplode(fl.listing_entries(F.col("text"), pattern))
    ).select(
        "page_id",
        *carry,
        F.col("pos").cast("int").alias("pos"),
        F.col("col.raw_ts").alias("raw_ts"),
        F.col("col.uf").alias("uf"),
    )


def parse_listing_timestamp(
    entries: DataFrame, fmt: str = preset.LISTING_TIME_FORMAT, carry: Sequence[str] = ()
) -> DataFrame:
    """Entries with published_at parsed; reason 'bad_time' when the time does not exist."""
    ts = fl.parse_listing_time(F.col("raw_ts"), fmt)
    return entries.select(
        "page_id",
        *carry,
        "pos",
        "uf",
        "raw_ts",
        ts.alias("published_at"),
        F.when(ts.isNull(), F.lit("bad_time")).alias("reason"),
    )


def check_region_domain(
    parsed: DataFrame, codes: Sequence[str] = preset.REGION_CODES, carry: Sequence[str] = ()
) -> DataFrame:
    """accepted is true for a parsed time and a known code; else reason says why."""
    known = F.col("uf").isin(list(codes))
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~known, F.lit("unknown_region"))
    )
    return parsed.select(
        "page_id",
        *carry,
        "pos",
        "uf",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        "raw_ts",
        "published_at",
    )


def checked_entries(
    pages: DataFrame,
    carry: Sequence[str] = (),
    marker: str = preset.LISTING_MARKER,
    pattern: str = preset.LISTING_ENTRY_PATTERN,
    fmt: str = preset.LISTING_TIME_FORMAT,
    codes: Sequence[str] = preset.REGION_CODES,
) -> DataFrame:
    """Every entry of every page, parsed and checked, keeping the page's ``carry`` columns.

    Row-local from page to entries, so it also runs on a stream of pages.
    """
    bodies = text_after_marker(html_to_text(pages, carry), marker, carry)
    entries = extract_listing_entries(squeeze_spaces(bodies, carry), pattern, carry)
    return check_region_domain(parse_listing_timestamp(entries, fmt, carry), codes, carry)


def latest_entry_per_key(checked: DataFrame) -> DataFrame:
    """Per (page_id, uf) among accepted entries, the one last in page order."""
    return (
        checked.where(F.col("accepted"))
        .groupBy("page_id", "uf")
        .agg(F.max_by("published_at", "pos").alias("published_at"))
    )


def parse_pages(
    pages: DataFrame,
    marker: str = preset.LISTING_MARKER,
    pattern: str = preset.LISTING_ENTRY_PATTERN,
    fmt: str = preset.LISTING_TIME_FORMAT,
    codes: Sequence[str] = preset.REGION_CODES,
) -> tuple[DataFrame, DataFrame]:
    """(bodies, checked entries) of fetched pages: the two products every listing report uses.

    Reports join both products back to the pages, so the page texts (the only Python step)
    are materialized once in the checkpoint folder instead of being extracted per branch.
    """
    bodies = text_after_marker(html_to_text(pages).checkpoint(), marker)
    checked = check_region_domain(
        parse_listing_timestamp(extract_listing_entries(squeeze_spaces(bodies), pattern), fmt),
        codes,
    )
    return bodies, checked


def listing_manifest(pages: DataFrame, bodies: DataFrame, latest: DataFrame) -> DataFrame:
    """Per url, the newest usable page (greatest fetched_at, then page_id) and its entries."""
    usable = pages.select("page_id", "url", "fetched_at").join(
        bodies.where(F.col("reason").isNull()).select("page_id"), "page_id"
    )
    newest = usable.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return newest.join(latest, "page_id").select("url", "uf", "published_at", "page_id")


def listing_rejects(pages: DataFrame, bodies: DataFrame, checked: DataFrame) -> DataFrame:
    """Every reason a listing could not be used in full, one row per page or entry."""
    urls = pages.select("page_id", "url")
    no_marker = bodies.where(F.col("reason").isNotNull()).join(urls, "page_id").select(
        "page_id",
        "url",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("entry"),
        "reason",
    )
    bad = checked.where(~F.col("accepted")).join(urls, "page_id").select(
        "page_id",
        "url",
        "pos",
        F.concat_ws(" ", "raw_ts", "uf").alias("entry"),
        "reason",
    )
    return no_marker.unionByName(bad)


def publication_history(pages: DataFrame, latest: DataFrame) -> DataFrame:
    """Every distinct (url, uf, published_at) seen, with the fetch that first showed it."""
    seen = latest.join(pages.select("page_id", "url", "fetched_at"), "page_id")
    return seen.groupBy("url", "uf", "published_at").agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.min_by("page_id", F.struct("fetched_at", "page_id")).alias("first_page_id"),
        F.count(F.lit(1)).alias("pages"),
    )
