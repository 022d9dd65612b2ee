"""Licence notices and texts in documents, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the copyright
lines of their owners. The canonical form leaves these out, so equal licences have equal
digests, and a hash join with the digests of known licences finds them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import slices

# Spellings that count as the same word.
SAME_WORD = {"licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
             "organisation": "organization", "organisations": "organizations", "merchantibility": "merchantability",
             "acknowledgement": "acknowledgment", "noncommercial": "non commercial", "https": "http"}

WARRANTY_MIT = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
GRANT_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
TEXT_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Names that notices give a licence, and the words that notices put before them.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "MIT": ["the MIT License", "the MIT License (MIT)", "MIT"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{f"{short}-{version}": [f"the GNU {name}, version {version.removesuffix('.0')}", f"the GNU {name} v{version}",
                              f"the GNU {name} v{version.removesuffix('.0')}", f"the {short} v{version.removesuffix('.0')}"]
       for short, name, versions in [("GPL", "General Public License", ["2.0", "3.0"]), ("AGPL", "Affero General Public License", ["3.0"]),
                                     ("LGPL", "Lesser General Public License", ["2.1", "3.0"])] for version in versions},
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"a Creative Commons {name} 4.0 International License"]
       for kind, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]},
}
VERBS = ["Licensed under", "Released under", "Distributed under", *(f"This {work} is {verb} under" for verb in ("licensed", "released")
                                                                   for work in ("work", "project", "software", "program", "file"))]
GNU_HEADER = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
APACHE_HEADER = 'Licensed under the Apache License, Version 2.0 (the "License");'

# Licence and text: notices as authors put them above a work, the telling sentence of standard headers, and short licences.
KNOWN_LICENSES = [
    *((name, f"{verb} {words}") for name, phrases in NAMES.items() for words in phrases for verb in VERBS),
    *((name, f"SPDX-License-Identifier: {name}{suffix}") for name in NAMES for suffix in ("", "-only", "-or-later")),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", f"{APACHE_HEADER} you may not use this file except in compliance with the License."),
    *((name, GNU_HEADER.format(work, words, version))
      for name, words, version in [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                                   ("AGPL-3.0", "Affero General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
                                   ("LGPL-3.0", "Lesser General Public License", "3")]
      for work in ("This program", "This library", "This software", "This file", "It")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *(("MIT", f"{title} {GRANT_MIT} {WARRANTY_MIT}") for title in ("", "MIT License", "The MIT License", "The MIT License (MIT)")),
    *(("ISC", f"{title} {TEXT_ISC}") for title in ("", "ISC License", "The ISC License")),
]
TEXTS = "license_texts"

# A copyright statement, but not a line of prose that happens to begin with the word.
STATEMENT = re.compile(r"""[\W_]*(?:copyright\b(?!\W*(?:$|(?:notice|holder|owner|licen[cs]e|law|statement|interest|right|disclaimer|and|or|in|on
    |is|to|of|as|for|if|also|those|line|doctrine|treat|patent|permission|resulting|status|material|the\ (?:software|library))(?:s|y|ies)?\b))
    |(?:\(c\)|©)(?!\W*(?:you|the|if|any|a|in|to|under|for|that|no|affirmer|representations)\b)|all\ rights\ reserved)""", re.IGNORECASE | re.VERBOSE)
WORD = re.compile(r"[^\W_]+")
SENTENCE_END = re.compile(r"(?<!\bv)[.!?][^\w\s]*\s")
OPENING_WORDS = 3
# What differs between copies of one licence: the owner's name in its clauses and the address of its publisher.
OWNER = re.compile(r"(?<=neither the name of ).{1,200}?(?= nor the names of )|(?<=software is provided by ).{1,200}?(?= as is )"
                   r"|(?<=in no event shall ).{1,200}?(?= be liable )|(?<= as is and ).{1,200}?(?= disclaims all warranties )")
ADDRESS = re.compile(r"\b(?:51 franklin|59 temple|675 mass)\b[a-z0-9 ]{1,40}? ma \d{5}(?: \d{4})?(?: usa)? ?")


def words_of(text: str) -> list[str]:
    """The lower-case words of a text in one spelling."""
    return [SAME_WORD.get(word, word) for word in WORD.findall(text.lower())]


def opening(words: list[str]) -> str:
    return " ".join(words[:OPENING_WORDS])


def after_statement(line: str, openings: set[str]) -> str:
    """What follows the copyright statement of a line, from the first opening of a known text on."""
    for word in WORD.finditer(line):
        rest = line[word.start():]
        if opening(words_of(rest)) in openings:
            return rest
    return ""


def canonical_texts(text: str, openings: set[str]) -> tuple[str, set[str]]:
    """The canonical form of a text without copyright statements, and those of its lines and sentences.

    Sentences may run over several lines of a paragraph. Of lines and sentences only those that
    begin like a known text are returned, as no other can equal one.
    """
    whole, parts, paragraph = [], set(), []

    def add(words: list[str]) -> None:
        if opening(words) in openings:
            parts.add(" ".join(words))

    def close() -> None:
        for sentence in SENTENCE_END.split("\n".join(paragraph) + "\n"):
            add(words_of(sentence))
        paragraph.clear()

    for line in text.splitlines():
        if STATEMENT.match(line):
            close()
            line = after_statement(line, openings)
        words = words_of(line)
        if words:
            whole += words
            paragraph.append(line)
            add(words)
        else:
            close()
    close()
    return ADDRESS.sub("", OWNER.sub("owner", " ".join(whole))), parts


def digest(canonical: str) -> bytes:
    return hashlib.sha256(canonical.encode("utf-8", "replace")).digest()


def whole_texts() -> list[tuple[str, str]]:
    """Licence and text of the files beside this module, as they stand and in the forms that copies take.

    Copies may end with the terms, leave out the appendix on their use, or mark list items without numbers.
    """
    found = []
    for file in resources.files(__package__).joinpath(TEXTS).iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = [text, terms, terms + end]
        if name == "BSD-3-Clause":
            two = re.sub(r"(?s)3\. Neither.*?permission\.\n", "", text)
            found += [("BSD-2-Clause", f"{title}\n{form}") for title in ("", "BSD 2-Clause License", "The BSD 2-Clause License")
                      for form in (two, re.sub(r"(?m)^\d\. ", "", two))]
            forms += [f"{title}\n{text}" for title in ("BSD 3-Clause License", "The BSD 3-Clause License")]
        found += [(name, form) for text in forms for form in (text, re.sub(r"(?m)^\s*\d\. ", "", text))]
    return found


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """The licences of each row of ``docs``: ``row`` (its other columns), ``text_license``, ``licenses``.

    ``text_license`` names the licence that the entire text is a copy of, null for most; ``licenses``
    lists, sorted, those and the licences that an entire line or sentence states. Null and empty texts
    have none. ``known`` (by default the notices and texts of this package) is a list in the program, so its digests
    are small enough to broadcast. Where two known licences share a canonical text the first name in the alphabet counts.
    """
    spark = docs.sparkSession
    known = KNOWN_LICENSES + whole_texts() if known is None else known
    openings = {opening(words_of("\n".join(line for line in words.splitlines() if not STATEMENT.match(line)))) for _, words in known} - {""}
    listed = (spark.createDataFrame([(name, bytearray(digest(canonical_texts(words, openings)[0]))) for name, words in known],
                                    "license string, digest binary")
              .groupBy("digest").agg(F.min("license").alias("license")))

    @F.arrow_udf("array<struct<entire: boolean, digest: binary>>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("entire", pa.bool_()), ("digest", pa.binary())]))
        for batch in slices(batches):
            found = []
            for value in batch.to_pylist():
                whole, parts = canonical_texts(value or "", openings)
                units = [(True, whole)] * bool(whole) + [(False, part) for part in parts]
                found.append([{"entire": entire, "digest": digest(unit)} for entire, unit in units])
            yield pa.array(found, kind)

    others = [F.col(f"`{name}`") for name in docs.columns if name != text]
    units = (docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*others).alias("row"), digests(text).alias("units"))
             .select("row_id", "row", F.explode_outer("units").alias("unit"))
             .select("row_id", "row", "unit.entire", "unit.digest"))
    return (units.join(F.broadcast(listed), "digest", "left").groupBy("row_id")
            .agg(F.first("row").alias("row"), F.min(F.when(F.col("entire"), F.col("license"))).alias("text_license"),
                 F.array_sort(F.collect_set("license")).alias("licenses"))
            .drop("row_id"))
