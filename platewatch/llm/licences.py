"""Licence texts found by canonical digest.

A text is brought to a canonical form, in which case, punctuation, white space,
copyright lines and spelling variants no longer count.  Its digest is then
joined with the digests of known licences, so one hash join settles any number
of licences.  Whole documents are looked up, and so are their paragraphs and
lines, because notices stand on a line of their own or are wrapped over several.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

#: Spellings that licence texts use for one another, each with the form that stands for both.
EQUIVALENT = {
    "licence": "license", "organisation": "organization", "authoris": "authoriz", "favour": "favor",
    "noninfringement": "non infringement", "copyright owner": "copyright holder", "per cent": "percent",
    "https": "http",
}
#: Notices and opening passages by their SPDX identifier.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    *[(f"{short}-{version}-or-later",
       f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} "
       f"Public License as published by the Free Software Foundation{mark} either version {number} of the License, or "
       "(at your option) any later version.")
      for short, name, works, versions in (
          ("GPL", "General", ("program",), (("2.0", "2"), ("3.0", "3"))),
          ("LGPL", "Lesser General", ("library", "program"), (("2.1", "2.1"), ("3.0", "3"))))
      for work in works for version, number in versions for mark in ";,"],
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
]
#: Headings that may stand above a short licence.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
}
TERMS_END = "END OF TERMS AND CONDITIONS"
#: Lines that name a holder or a year, but not wrapped sentences that go on with "copyright notice" or a clause (c).
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:(?i:copyright)[ \t:,-]*(?:\([cC]\)|[©\d<\[{])|Copyright[ \t]+(?:by[ \t]+)?\p{Lu}"
                  r"|\([cC]\)[^\n]*\d{4}|©)[^\n]*$")


def one_spelling(plain: Column) -> Column:
    for spelling, form in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(form))
    return plain


def passages(text: Column) -> Column:
    """Structs of ``line`` and ``plain``: the canonical text (line 0), its lines, and its paragraphs of several lines.

    Canonical are lower-case words of letters and digits with single spaces, in
    one spelling, without copyright lines.
    """
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))

    def passage(line: Column, words: Column) -> Column:
        return F.struct(line.cast("int").alias("line"), one_spelling(words).alias("plain"))

    def cut(found: Column) -> Column:
        # Every line carries its number, so that a paragraph knows where it starts.
        numbered = F.array_join(F.transform(found, lambda line, i: F.when(line == "", "").otherwise(
            F.concat((i + 1).cast("string"), F.lit("\t"), line))), "\n")
        paragraphs = F.filter(F.split(F.btrim(numbered, F.lit("\n")), "\n\n+"), lambda p: F.contains(p, F.lit("\n")))
        return F.concat(
            F.array(passage(F.lit(0), F.array_join(F.filter(found, lambda line: line != ""), " "))),
            F.transform(found, lambda line, i: passage(i + 1, line)),
            F.transform(paragraphs, lambda p: passage(
                F.substring_index(p, "\t", 1), F.trim(F.regexp_replace(p, r"(?m)\n?^\d+\t", " ")))))
    # The one-element array binds the lines, so that they are worked out once.
    return F.transform(F.array(lines), cut)[0]


def forms(licence: str, text: str) -> list[str]:
    """The ways in which a licence's text is commonly given: with or without heading, appendix and clause numbers."""
    if licence not in TITLES:
        terms, end, _ = text.partition(TERMS_END)
        return [text, terms + end, terms] if end else [text]
    bodies = {text, re.sub(r"(?m)^\d\. ", "* ", text)}
    return [f"{title}\n{reserved}\n{body}" for title in ["", *TITLES[licence]]
            for reserved in ("", "All rights reserved.") for body in sorted(bodies)]


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of notices, and of the complete licences in the folder ``licence_texts``."""
    complete = [(name, form) for file in resources.files(__package__).joinpath("licence_texts").iterdir()
                if (name := file.name.removesuffix(".txt")) != file.name
                for form in forms(name, file.read_text("utf-8"))]
    return spark.createDataFrame(KNOWN + complete, "licence string, text string")


def find_licences(documents: DataFrame, licences: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document and licence: ``id_col``, ``licence``, ``whole_text``, ``lines`` and ``first_line``.

    ``licences`` holds ``licence`` and ``text``, any number of texts for one
    licence.  ``whole_text`` tells that the entire document is the licence;
    ``lines`` counts the lines and wrapped paragraphs that are, from
    ``first_line`` on (counted from 1, null if there is none).  Null, empty and blank texts match nothing.
    """
    digests = (licences.select("licence", passages(F.col("text"))[0]["plain"].alias("plain")).where("plain != ''")
               .select("licence", F.unhex(F.md5("plain")).alias("digest")).distinct())
    return (documents.select(F.col(id_col).alias("_id"), F.inline(passages(F.col(text_col))).alias("_line", "_plain"))
            .where("_plain != ''").select("_id", "_line", F.unhex(F.md5("_plain")).alias("digest"))
            .join(digests, "digest").groupBy("_id", "licence")
            .agg(F.max(F.col("_line") == 0).alias("whole_text"), F.count_if(F.col("_line") > 0).alias("lines"),
                 F.min(F.when(F.col("_line") > 0, F.col("_line"))).alias("first_line"))
            .withColumnRenamed("_id", id_col))


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences and licence notices in every document."""
    return find_licences(table(spark, folder, "documents"), known_licences(spark))
