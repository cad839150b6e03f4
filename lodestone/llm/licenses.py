"""License notices in texts: MinHash bands retrieve templates, shingles verify them.

Spark expressions only.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Names of licenses as notices spell them out, and the short forms in use.
NAMES = {
    "0bsd": (["Zero-Clause BSD License", "BSD Zero Clause License"], ["0BSD"]),
    "afl-3.0": (["Academic Free License version 3.0", "Academic Free License v3.0"], ["AFL-3.0"]),
    "agpl": (["GNU Affero General Public License"], ["AGPL", "GNU AGPL"]),
    "apache": (["Apache License"], []),
    "apache-1.1": (["Apache License, Version 1.1", "Apache Software License, Version 1.1"], ["Apache-1.1"]),
    "apache-2.0": (["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                    "Apache License, Version 2", "Apache Software License, Version 2.0"], ["Apache-2.0"]),
    "artistic-2.0": (["Artistic License 2.0", "Artistic License, Version 2.0"], ["Artistic-2.0"]),
    "bsd": (["BSD License"], []),
    "bsd-2-clause": (["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License",
                      "two-clause BSD License"], ["BSD-2-Clause"]),
    "bsd-3-clause": (["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                      "three-clause BSD License", "Revised BSD License"], ["BSD-3-Clause"]),
    "bsl-1.0": (["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"], ["BSL-1.0"]),
    "cc0-1.0": (["CC0 1.0 Universal license", "Creative Commons Zero v1.0 Universal license", "Creative Commons Zero license",
                 "Creative Commons CC0 license", "CC0 license", "CC0 1.0 license"],
                ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"]),
    "cddl-1.0": (["Common Development and Distribution License", "Common Development and Distribution License, Version 1.0"],
                 ["CDDL-1.0", "CDDL"]),
    "epl-1.0": (["Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"], ["EPL-1.0"]),
    "epl-2.0": (["Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0",
                 "Eclipse Public License v. 2.0"], ["EPL-2.0"]),
    "eupl-1.2": (["European Union Public Licence 1.2", "European Union Public Licence v1.2", "European Union Public License 1.2",
                  "European Union Public Licence, Version 1.2"], ["EUPL-1.2"]),
    "gfdl": (["GNU Free Documentation License"], ["GFDL"]),
    "gpl": (["GNU General Public License", "GNU Public License"], ["GPL", "GNU GPL"]),
    "isc": (["ISC License"], ["ISC"]),
    "lgpl": (["GNU Lesser General Public License", "GNU Library General Public License"], ["LGPL", "GNU LGPL"]),
    "mit": (["MIT License", "MIT/X11 License", "Expat License", "MIT Licence", "MIT open source license"], ["MIT"]),
    "mpl-1.1": (["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "Mozilla Public License Version 1.1"], ["MPL-1.1"]),
    "mpl-2.0": (["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"], ["MPL-2.0"]),
    "odbl-1.0": (["Open Database License", "Open Data Commons Open Database License"], ["ODbL", "ODbL-1.0"]),
    "ofl-1.1": (["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "SIL Open Font License"], ["OFL-1.1"]),
    "unlicense": (["Unlicense"], []),
    "wtfpl": (["Do What The Fuck You Want To Public License"], ["WTFPL"]),
    "zlib": (["zlib License", "zlib/libpng License"], ["Zlib"]),
}
GNU = {"agpl": ("Affero General", ["3"]), "gpl": ("General", ["1", "2", "3"]), "lgpl": ("Lesser General", ["2.1", "3"])}
WAYS = ["under", "under the", "under a", "under an", "under the terms of the", "subject to the", "subject to the terms of the"]
CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Passages of license texts, and notices that don't say "under" a license.
PASSAGES = {
    "all-rights-reserved": ["All rights reserved."],
    "apache-2.0": ["Apache License Version 2.0, January 2004"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met"],
    "bsd-3-clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
                     " promote products derived from this software without specific prior written permission"],
    "bsl-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
                " and accompanying documentation covered by this license"],
    "cc0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files"],
    "mpl-2.0": ["Mozilla Public License Version 2.0 1. Definitions"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held"
             " liable for any damages arising from the use of this software"],
    "gpl-1.0": ["GNU General Public License Version 1, February 1989"],
    "gpl-2.0": ["GNU General Public License Version 2, June 1991"],
    "gpl-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "agpl-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "lgpl-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "lgpl-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
}


def common_notices() -> dict[str, list[str]]:
    """The usual notices of each license: its names and short forms as they are declared, and passages."""
    names = {name: (list(full), list(short)) for name, (full, short) in NAMES.items()}
    notices = {name: list(texts) for name, texts in PASSAGES.items()}
    for family, (title, versions) in GNU.items():
        for v in versions:
            full, short = names.setdefault(f"{family}-{v}" if "." in v else f"{family}-{v}.0", ([], []))
            for number in [v] if "." in v else [v, f"{v}.0"]:
                full += [f"GNU {title} Public License{by}{number}" for by in (", version ", " v", " ")]
                short += [f"{gnu}{family}{by}{number}" for gnu in ("", "GNU ") for by in ("-", "v", " v", " version ")]
            notices.setdefault(f"{family}-{v}" if "." in v else f"{family}-{v}.0", []).append(
                f"you can redistribute it and/or modify it under the terms of the GNU {title} Public License as published by"
                f" the Free Software Foundation, either version {v} of the License, or (at your option) any later version"
            )
    for code, title in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            kind = "International" if v == "4.0" else "Unported"
            names[f"cc-{code}-{v}"] = (
                [f"Creative Commons {title} {v} {kind} License", f"Creative Commons {title} {v} License", f"CC {code} {v} license"],
                [f"CC {code} {v}", f"Creative Commons {title} {v}", f"Creative Commons {title} {v} {kind}"],
            )
    for name, (full, short) in names.items():
        own = notices.setdefault(name, [])
        own += [f"{way} {n}" for n in full for way in WAYS]
        own += [f"{way} under {the}{n}" for n in short for way in ("licensed", "released", "distributed", "available") for the in ("", "the ")]
        own += [f"SPDX-License-Identifier: {n}" for n in [*short, name]]
    return notices


def words_of(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def shingles_of(words: list[str], k: int) -> list[str]:
    return list(dict.fromkeys(" ".join(words[i : i + k]) for i in range(len(words) - k + 1)))


def telling_words(words: list[str], k: int, containment: float) -> list[str]:
    """Words of a template of which any text that contains enough of it has one at least.

    Longest words first, until the shingles without any of them are too few to pass.
    """
    shingles, chosen = shingles_of(words, k), []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        chosen.append(word)
        left = [s for s in shingles if not set(chosen) & set(s.split())]
        if len(left) < containment * len(shingles):
            return chosen
    return chosen


def holds_any(text: Column, words: set[str]) -> Column:
    """Whether the lower-cased text holds one of the words, in part of a word or whole."""
    parts = sorted(w for w in words if not any(v in w for v in words - {w}))
    # The array gives the lambda a text that is lower-cased once for all words.
    return F.exists(F.array(F.lower(text)), lambda t: reduce(or_, [t.contains(p) for p in parts]))


def band_keys(hashes: Column, bands: int, rows: int) -> Column:
    """One key per band of MinHash values; a value is the hash nearest to a fixed random point."""
    def least(i: int) -> Column:
        point = F.xxhash64(F.lit(i))
        return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(point)))

    return F.array(*[
        F.xxhash64(F.lit(b), *[least(b * rows + r) for r in range(rows)]) for b in range(bands)
    ])


def shingle_strings(words: Column, k: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - k + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, k), " ")))


def license_notices(
    docs: DataFrame,
    notices: dict[str, list[str]] | None = None,
    shingle_words: int = 5,
    containment: float = 0.8,
    bands: int = 16,
    rows: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, license, containment, first_word) per text and notice found in it.

    Texts are read as lower-cased runs of a-z and 0-9. A notice is found where a window of
    the text holds at least ``containment`` of its word shingles (the whole notice is one
    shingle if it is shorter than ``shingle_words``). Notices under 16 words have to stand
    there word for word, as one other word or number can name another license. Windows are as
    long as the notice and start at every eighth of its length, so one of them overlaps any
    occurrence nearly in full: at a Jaccard similarity of 0.6 the default bands meet with a
    chance of 99.9 %. Where notices overlap, the one that shares most words with the text counts.
    Texts that hold none of the words that every occurrence needs are passed over first.

    containment is the best of all windows, first_word the first matching window's position.
    Null and empty texts, and texts without notice, give no row. Rows with repeated ids count
    as one text each and their notices are merged.
    """
    notices = common_notices() if notices is None else notices
    found = dict.fromkeys((name, *words_of(text)) for name, texts in notices.items() for text in texts)
    found = [(name, words) for name, *words in found if words]
    spark: SparkSession = docs.sparkSession
    if not found:
        return docs.select(F.col(id_col), F.lit("").alias("license"), F.lit(0.0).alias("containment"),
                           F.lit(0).alias("first_word")).limit(0)
    templates, telling = [], {}
    for name, words in found:
        k = min(shingle_words, len(words))
        templates.append((name, len(words), k, shingles_of(words, k)))
        telling.setdefault((len(words), k), set()).update(telling_words(words, k, containment if len(words) >= 16 else 1.0))
    sizes = F.array(*[
        F.struct(F.lit(n).alias("n"), F.lit(k).alias("k"), F.lit(max(1, n // 8)).alias("step"),
                 F.array(*map(F.lit, sorted(own))).alias("telling"))
        for (n, k), own in sorted(telling.items())
    ])

    template_bands = (
        spark.createDataFrame(templates, "license string, n int, k int, shingles array<string>")
        .withColumn("hashes", F.transform("shingles", lambda s: F.xxhash64(s)))
        .withColumn("band", F.explode(band_keys(F.col("hashes"), bands, rows)))
        .select("license", "n", "k", "shingles", "band")
    )
    # Positions of telling words, the windows that hold one, and both slices of each window:
    # exploding the slices alone keeps a long text from being copied for every window.
    words, n, k, step = F.col("words"), F.col("n"), F.col("k"), F.col("step")
    spare = F.when(step > 1, step).otherwise(0)
    hits = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains("telling", F.get(words, i)))
    starts = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(
        (F.ceil(F.greatest(h - n + 1, F.lit(0)) / step) * step).cast("int"), h, step))))
    windows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .where(holds_any(F.col("_text"), set().union(*telling.values())))
        .select(F.struct("_id", F.xxhash64("_text").alias("text")).alias("_id"), F.array_remove(F.split(F.lower("_text"), "[^a-z0-9]+"), "").alias("words"))
        .where(F.size("words") > 0)
        .select("_id", "words", F.explode(sizes).alias("size"))
        .select("_id", "words", "size.*")
        .withColumn("hits", hits)
        .where(F.size("hits") > 0)
        .select("_id", "n", "k", F.explode(F.transform(starts, lambda i: F.struct(
            i.alias("at"),
            F.slice(words, i + 1, n).alias("window"),
            # For the exact test: one step more on either side, unless every word starts one.
            F.slice(words, F.greatest(i + 1 - spare, F.lit(1)), n + 2 * spare).alias("wide"),
            spare.alias("spare"),
        ))).alias("window"))
        .select("_id", "n", "k", "window.*")
        .withColumn("hashes", F.transform(shingle_strings(F.col("window"), k), lambda s: F.xxhash64(s)))
        .withColumn("band", F.explode(F.array_distinct(band_keys(F.col("hashes"), bands, rows))))
    )
    shared = F.size(F.array_intersect(shingle_strings(F.col("wide"), F.col("k")), F.col("shingles")))
    matches = (
        windows.join(F.broadcast(template_bands), ["n", "k", "band"])
        .select("_id", "license", "at", "n", "spare", (shared / F.size("shingles")).alias("part"))
        .where(F.col("part") >= F.when(n < 16, 1.0).otherwise(containment))
        .groupBy("_id", "license", "at", "n", "spare")
        .agg(F.max("part").alias("part"))
    )
    # Runs of overlapping matches. Those with spare words may lie that far off on either side.
    first, end = F.col("at") + F.col("spare"), F.col("at") + n - F.col("spare")
    by_place = Window.partitionBy("_id").orderBy(first, end, "license")
    before = F.max(end).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("apart", F.coalesce(first >= before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_id", "run", "license")
        .agg(F.max(F.struct((F.col("part") * n).alias("words"), "part")).alias("best"), F.min("at").alias("at"))
        .groupBy("_id", "run")
        .agg(F.max(F.struct("best", "license", "at")).alias("top"))
        .groupBy(F.col("_id._id").alias(id_col), F.col("top.license").alias("license"))
        .agg(F.max("top.best.part").alias("containment"), F.min("top.at").alias("first_word"))
    )
