"""Column expressions for the register's text fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodestone import preset


def null_if_sentinel(c: Column, sentinel: str = preset.MISSING_SENTINEL) -> Column:
    """Null when the whole value equals the sentinel (exact: case, accents, no trimming)."""
    return F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)


def null_if_empty(c: Column) -> Column:
    """Null when the value has length 0; spaces-only text and 'NA' stay as they are."""
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def integer_text(c: Column, floating: bool = False) -> Column:
    """Decimal text of an integer key without padding or decimal part; null stays null.

    Floating values go through bigint first, or 1234.0 would print as '1234.0'.
    """
    if floating:
        c = c.cast("bigint")
    return c.cast("string")


def split_event(c: Column, pattern: str = preset.EVENT_PATTERN) -> dict[str, Column]:
    """Split '<code> - <description> EM dd/mm/yyyy' into code, description, day and month.

    The search is unanchored and takes the leftmost match; the description is greedy, so
    the last date that fits wins. The code group is never empty on a match, so an empty
    code means no match and all four parts are null. The description may be '' on a match.
    """
    code = F.regexp_extract(c, pattern, 1)
    matched = code != F.lit("")
    return {
        "cod_ult": F.when(matched, code),
        "desc_ult": F.when(matched, F.regexp_extract(c, pattern, 2)),
        "dia": F.when(matched, F.regexp_extract(c, pattern, 3)),
        "mes": F.when(matched, F.regexp_extract(c, pattern, 4)),
    }


def trimmed_length(c: Column) -> Column:
    """Characters (code points) after removing trailing spaces."""
    return F.length(F.rtrim(c))


def _bare(name: str | None) -> str | None:
    if name is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    bare = "".join(c for c in plain.upper() if unicodedata.category(c).startswith("L") or unicodedata.category(c) == "Nd")
    # Names without letters or digits stay apart; the space keeps them from any bare name.
    return bare or f" {name}"


@F.pandas_udf(StringType())
def holder_key(name: pd.Series) -> pd.Series:
    """Equal for spellings that differ in case, accents, white space and punctuation only.

    Apply it to distinct names: Spark has no expression for canonical decomposition.
    """
    return name.map(_bare)


def same_holder(a: Column, b: Column) -> Column:
    """Whether two names are spellings of one holder."""
    return holder_key(a) == holder_key(b)
