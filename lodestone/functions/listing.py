"""Column expressions for fetched directory listings.

Markup is stripped JVM-side with one left-to-right regular expression that plays the role
of an HTML tokenizer: at each position it removes whichever comes first of a comment, a
script or style element with its content, a declaration (doctype), a processing
instruction, or a tag. Only character references are decoded in Python, by the standard
library's HTML5 table, in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodestone import preset

# Markup that leaves no text, matched left to right: comments, script and style elements
# (their content is raw text, so "</p>" inside a script does not end it), declarations,
# processing instructions, and start or end tags (quoted attribute values may hold '>').
MARKUP_PATTERN = (
    r"(?is)<!--.*?-->"
    r"|<script(?=[\s/>])(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</script[^>]*>|$)"
    r"|<style(?=[\s/>])(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</style[^>]*>|$)"
    r"|<![^>]*>"
    r"|<\?[^>]*>"
    r"|</?[a-z](?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>"
)


@F.pandas_udf(StringType())
def decode_character_references(text: pd.Series) -> pd.Series:
    """Decode named (HTML5), decimal and hexadecimal character references."""
    return text.map(lambda t: t if t is None or "&" not in t else html.unescape(t))


def html_to_text(page: Column) -> Column:
    """Text content of an HTML page: text nodes concatenated with nothing added."""
    return decode_character_references(F.regexp_replace(page, MARKUP_PATTERN, ""))


def text_after(text: Column, marker: str = preset.LISTING_MARKER) -> Column:
    """Text after the first ``marker`` up to the next one or the end; null without it."""
    return F.when(
        F.instr(text, marker) > 0, F.split_part(text, F.lit(marker), F.lit(2))
    )


def squeeze_spaces(text: Column) -> Column:
    """Every run of U+0020 spaces becomes one space; other white space is kept."""
    return F.regexp_replace(text, " +", " ")


def listing_entries(text: Column, pattern: str = preset.LISTING_ENTRY_PATTERN) -> Column:
    """Array of (raw_ts, uf) structs, one per non-overlapping match in page order."""
    return F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), 1).alias("raw_ts"),
        F.regexp_extract_all(text, F.lit(pattern), 2).alias("uf"),
    )


def parse_listing_time(raw: Column, fmt: str = preset.LISTING_TIME_FORMAT) -> Column:
    """Month-first 12-hour listing time as a zone-less timestamp; null when impossible."""
    valid = F.try_to_timestamp(raw, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(raw, F.lit(fmt)))


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp's UTC wall-clock time as a zone-less timestamp, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
