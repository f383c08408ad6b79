"""Find documents that are licence texts, and the licence notices inside others, by digests of canonical text.

Canonical text has lower case, no title, punctuation or copyright lines and one spelling for equivalent words, so copies of a
licence that differ only in these share a digest.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence. The right one is used.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorised": "authorized",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "judgement": "judgment",
    "licence": "license",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "sub license": "sublicense",
    "whilst": "while",
    "https": "http",
}
# How notices name each licence.
NAMES = {
    "MIT": ["the MIT License", "the MIT licence terms", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0", "Apache-2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0", "GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["the ISC License", "ISC"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = [
    "Licensed under {}", "Released under {}", "License: {}", "SPDX-License-Identifier: {}", "This work is licensed under {}",
    "This work is released under {}", "This software is licensed under {}", "This software is released under {}",
    "This project is licensed under {}", "This page is licensed under {}", "This text is licensed under {}",
]
# Every line whose canonical text is a notice matches this.
MAY_BE_NOTICE = r"licen[cs]e|released[^\p{L}\p{N}]+under"
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)[^\p{L}\p{N}\n]*(?:c\)|©|\d{4}|<?year|yyyy)[^\n]*$"

# What may stand before a licence's first sentence: lines that are empty, name the licence, or say who holds the rights. A sentence
# further down may begin a line with "copyright", so there only lines with a year or a sign go.
HEAD = (
    r"\A(?:[^\p{L}\p{N}\n]*(?:(?:copyright|\(c\)|©)[^\n]*|all rights reserved[^\p{L}\p{N}\n]*"
    r"|(?:[\p{L}\p{N}.-]+[ \t\"“”]+){0,6}licen[cs]e(?:[ \t]*\([^)\n]*\))?[^\p{L}\p{N}\n]*|)(?:\n|\z))*+"
)


def canonical(text: Column) -> Column:
    """The text as compared: see the module's description."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), r"[^\p{L}\p{N}]+", " ")
    for found, used in EQUIVALENT.items():
        text = F.replace(text, F.lit(found), F.lit(used))
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def licence_digest(text: Column) -> Column:
    """Digest of a whole text without its head."""
    return digest(F.regexp_replace(F.lower(text), HEAD, ""))


def known_licences(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """(license, digest) of the licence texts in a folder of <identifier>.txt files, by default those of this package."""
    files = sorted(Path(folder or Path(__file__).parent / "licences").glob("*.txt"))
    texts = spark.createDataFrame([(f.stem, f.read_text(encoding="utf-8")) for f in files], "license string, text string")
    return texts.select("license", licence_digest(F.col("text")).alias("digest"))


def notice_digests(spark: SparkSession) -> Column:
    """A map from the digest of every known notice line to its licence."""
    rows = [(name, n.format(said)) for name, forms in NAMES.items() for said in forms for n in NOTICES]
    known = spark.createDataFrame(rows, "license string, text string").select(digest(F.col("text")), "license").collect()
    return F.create_map(*[F.lit(x) for pair in sorted({r[0]: r[1] for r in known}.items()) for x in pair])


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """docs with digest, license and notices.

    license names the licence whose canonical text the whole document equals, else null. notices lists, sorted, the
    licences named by lines that are a known notice. licences has columns license and digest, one row per digest, and
    few enough rows to be sent to every executor. A null text has no digest, no license and no notices; an empty text
    has the digest of an empty string and matches nothing."""
    spark = docs.sparkSession
    known = (licences if licences is not None else known_licences(spark)).select(
        F.col("digest").alias("_digest"), F.col("license").alias("_license")
    )
    kept = docs.drop("digest", "license", "notices")
    lines = F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike(MAY_BE_NOTICE))
    known_notices = notice_digests(spark)
    found = F.transform(lines, lambda line: F.element_at(known_notices, digest(line)))
    notices = F.coalesce(F.array_sort(F.array_distinct(F.array_compact(found))), F.array().cast("array<string>"))
    marked = kept.withColumns({"digest": licence_digest(F.col("text")), "notices": notices})
    joined = marked.join(F.broadcast(known), F.col("digest") == F.col("_digest"), "left")
    return joined.select(*kept.columns, "digest", F.col("_license").alias("license"), "notices")
