"""Recognise known licence texts by the digest of their normalised form."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import materialise, same, table

# Spellings that licence-matching guidelines treat as equal.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "organisation": "organization", "authorised": "authorized", "whilst": "while", "wilful": "willful",
    "copyright holder": "copyright owner", "copyright holders": "copyright owners",
    "non commercial": "noncommercial", "per cent": "percent", "https": "http",
}

# Places where a licence names the owner of the work, and the name they get.
OWNERS = {
    r"neither the name of .{1,100}? nor the names of (its|their|the|other) contributors":
        "neither the name of the copyright owner nor the names of its contributors",
    r"software is provided by .{1,100}? as is": "software is provided by the copyright owner as is",
    r"in no event shall .{1,100}? be liable": "in no event shall the copyright owner be liable",
}

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""
_APACHE_URL = "http://www.apache.org/licenses/LICENSE-2.0"
_APACHE_REST = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
for the specific language governing permissions and limitations under the License."""
_FOUNDATION = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file
to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Short notices and standard headers by which a work declares its licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License");',
                   *(f"{head}{rest}" for head in (_APACHE, _FOUNDATION)
                     for rest in ("", f" {_APACHE_URL}", f" {_APACHE_URL} {_APACHE_REST}"))],
    "MPL-2.0": [_MOZILLA],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
}

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_DISCLAIMED = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# The GNU licences' header: licence, its name there, version.
_GNU = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
        ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]


def _gnu_headers() -> list[tuple[str, str]]:
    return [(licence, f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU
                {name}General Public License as published by the Free Software Foundation; {version}""")
            for licence, name, number in _GNU for work in ("program", "library", "file", "software")
            for version in (f"either version {number} of the License, or (at your option) any later version.",
                            f"version {number} of the License.", f"version {number}.")]


# Full texts of short licences, without their title and copyright lines.
FULL_TEXTS = {
    "MIT": ["""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _AS_IS],
    "ISC": ["""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _DISCLAIMED],
    "0BSD": ["""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
""" + _DISCLAIMED],
}


_MARGIN = r"[\s*#/;-]*"  # what may precede a line in a comment


def normalise(text: Column) -> Column:
    """Canonical form of a licence text.

    Lower case; without titles such as "MIT License" or "The BSD 3-Clause License",
    copyright notices (which go on in the next line after a comma or "and") and
    numbers of list items; words separated by single
    spaces; one spelling for words with several, one name for all owners.
    """
    text = F.lower(text)
    text = F.regexp_replace(text, rf"(?m)^{_MARGIN}(copyright\b(?! notice| holder| owner)|\(c\)|©|all rights reserved)"
                                  r"(.*(,|&|\band|\bby|\bof)[ \t]*\n)*.*$", " ")
    text = F.regexp_replace(text, rf"^{_MARGIN}(?!licen[cs]ed|released|distributed|this )([\w.-]+ ){{1,5}}licen[cs]e( \([^)\n]*\))?\s*\n", " ")
    text = F.regexp_replace(text, r"(?m)^[\s*#/;-]*\(?([0-9]{1,2}|[a-z])[.)]\s+", " ")
    text = F.regexp_replace(text, r"(?m)^\s*(the )?[a-z0-9-]+ licen[cs]e( \([a-z0-9-]+\))?\s*$", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{spelling}\b", usual)
    for phrase, usual in OWNERS.items():
        text = F.regexp_replace(text, rf"\b{phrase}\b", usual)
    return text


def digest(text: Column) -> Column:
    """Digest of the canonical form; null if nothing remains of the text."""
    text = normalise(text)
    return F.when(text != "", F.sha2(text, 256))


def licence_texts() -> list[tuple[str, str]]:
    """The catalogue: (licence, text) of notices, headers and full texts.

    Full texts are those above and the files in licence_texts, which are named
    by licence; after "~" follows the number of another version of the text.
    Many works leave out what follows the terms, so those count without it too.
    """
    texts = [(name, text) for group in (NOTICES, FULL_TEXTS) for name, some in group.items() for text in some] + _gnu_headers()
    end = "END OF TERMS AND CONDITIONS"
    for file in sorted(resources.files("plantpulse.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("~")[0], file.read_text("utf-8")
        texts += [(name, text)] + [(name, text[:text.index(end)] + x) for x in ("", end) if end in text]
    for name in sorted({name for name, _ in texts}):
        gnu = ("", "-only", "-or-later", "+") if "GPL" in name or "GFDL" in name else ("",)
        texts += [(name, f"SPDX-License-Identifier: {name}{x}") for x in gnu]
    return texts


def known_licences(spark: SparkSession, more: DataFrame | None = None) -> DataFrame:
    """Digests of the catalogue and of ``more`` texts (licence, text): licence, digest, sign.

    A sign is a pattern that any spelling of the text contains: it names a
    licence or a permission, or else it is the text's longest word.
    """
    texts = spark.createDataFrame(licence_texts(), "licence string, text string")
    if more is not None:
        texts = texts.unionByName(more.select("licence", "text"))
    changed = sorted({w for pair in (SPELLINGS | OWNERS).items() for x in pair for w in x.split()})
    plain = F.filter(F.split("normal", " "), lambda w: ~w.isin(changed))
    longest = F.array_max(F.transform(plain, lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    sign = F.when(F.col("normal").contains("license"), "licen[cs]e").when(F.col("normal").contains("permission"), "permission") \
        .otherwise(F.coalesce(longest, F.lit("")))
    known = texts.withColumn("normal", normalise(F.col("text"))).select("licence", digest(F.col("text")).alias("digest"), sign.alias("sign"))
    return materialise(known.filter("digest is not null").distinct(), "known-licences")


def scan_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Known licences of every text: ``licence`` if the whole text is one, ``notices`` for its lines and paragraphs.

    ``known`` comes from :func:`known_licences`. A line or paragraph counts only
    as a whole, like a text; lines without letters part paragraphs. Texts that are null, empty or
    hold no known licence have a null licence and no notices. If several
    licences share a digest, the first by name counts. Returns one row (key,
    licence, notices) for every input row, repeated rows included.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Every known text has one of the signs; testing for them first spares most lines the normal form.
    speaks = "(?iu)" + "|".join(sorted(r["sign"] for r in known.select("sign").distinct().collect()))
    rows = docs.select("key", F.xxhash64("text").alias("version"), "text").filter(F.col("text").rlike(speaks))
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), lambda x: x.contains("\n"))
    lines = F.filter(F.concat(F.split("text", "\n"), paragraphs), lambda x: x.rlike(speaks))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part")))
    parts = F.concat(whole, F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part"))))
    units = rows.select("key", "version", F.inline(parts)).select("key", "version", "whole", digest(F.col("part")).alias("digest"))
    found = units.join(known.select("licence", "digest"), "digest").groupBy("key", "version").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")) \
        .select(F.col("key").alias("k"), F.col("version").alias("v"), "licence", "notices")
    every = docs.select("key", F.xxhash64("text").alias("version"))
    return every.join(found, same(every, found, {"key": "k", "version": "v"}), "left").select(
        F.col("key").alias(key), "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences of all documents."""
    return scan_licences(table(spark, folder, "documents"), known_licences(spark))
