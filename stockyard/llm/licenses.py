"""Licence recognition by sentences.

A text is cut into fragments at sentence ends and line breaks, which are
normalised to lower-case words.  Fragments, or several in a row where a sentence
is wrapped over lines, are looked up among known licence sentences.  The
sequence of sentence identifiers is then matched against ordered rules, the
longest first, so that a text with all clauses of a licence is not taken for a
shorter licence that shares some.
"""

from __future__ import annotations

import re

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.common import read_table

# Identifier and normalised text of sentences that licences and notices are made of.
SENTENCES = {
    "apache-2.0-notice": "licensed under the apache license version 2 0",
    "apache-2.0-compliance": "you may not use this file except in compliance with the license",
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-inclusion": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"
    ),
    "gpl-3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-free": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later version"
    ),
    "cc-by-nc-4-notice": "licensed under cc by nc 4 0",
    "cc-by-4-notice": "licensed under cc by 4 0",
    "cc-by-sa-4-notice": "licensed under cc by sa 4 0",
    "bsd-use": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "apache-2.0-address": "http www apache org licenses license 2 0",
    "mpl-2.0-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "apache-2.0-title": "apache license version 2 0 january 2004",
    "gpl-2-title": "gnu general public license version 2 june 1991",
    "gpl-3-title": "gnu general public license version 3 29 june 2007",
    "lgpl-2.1-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl-3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl-3-title": "gnu affero general public license version 3 19 november 2007",
    "mpl-2.0-title": "mozilla public license version 2 0",
    "epl-2.0-title": "eclipse public license v 2 0",
    "cc0-title": "cc0 1 0 universal",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "zlib-grant": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and "
        "redistribute it freely subject to the following restrictions"
    ),
    "all-rights-reserved": "all rights reserved",
}
# Other wordings of the same sentences.
VARIANTS = (
    ("apache-2.0-notice", SENTENCES["apache-2.0-notice"] + " the license"),
    ("apache-2.0-address", "https www apache org licenses license 2 0"),
    ("mpl-2.0-notice", "this source code form is subject to the terms of the mozilla public license version 2 0"),
    ("isc-grant", SENTENCES["isc-grant"].replace("and or distribute", "and distribute")),
    ("mit-inclusion", SENTENCES["mit-inclusion"].replace("this permission notice", "this permission notice including the next paragraph")),
    ("bsd-binary", SENTENCES["bsd-binary"].replace("and or other", "and other")),
)
# Names of licences as notices give them.
NAMES = {
    "MIT": r"(?:mit|expat)(?: license)?",
    "Apache-2.0": r"apache(?: software)?(?: license)?(?: version| v)? ?(?:2 0|2|v2|v2 0)(?: license)?(?: the license)?",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?",
    "ISC": r"isc(?: license)?",
    "MPL-2.0": r"(?:mozilla public license|mpl)(?: version| v)? 2 0",
    "GPL-2.0": r"(?:gnu general public license|gnu gpl|gpl)(?: version| v)? (?:2|v2)(?: 0)?",
    "GPL-3.0": r"(?:gnu general public license|gnu gpl|gpl)(?: version| v)? (?:3|v3)(?: 0)?",
    "LGPL-2.1": r"(?:gnu lesser general public license|gnu lgpl|lgpl)(?: version| v)? (?:2|v2) 1",
    "LGPL-3.0": r"(?:gnu lesser general public license|gnu lgpl|lgpl)(?: version| v)? (?:3|v3)(?: 0)?",
    "AGPL-3.0": r"(?:gnu affero general public license|gnu agpl|agpl)(?: version| v)? (?:3|v3)(?: 0)?",
    "EPL-2.0": r"(?:eclipse public license|epl)(?: version| v)? 2 0",
    "CC0-1.0": r"(?:creative commons )?(?:cc0|zero)(?: v)? 1 0(?: universal)?(?: license)?",
    "Unlicense": r"unlicense",
    "Zlib": r"zlib(?: license)?",
}
_ATTRIBUTION = {"BY": "", "BY-SA": " share ?alike", "BY-ND": " no ?derivatives", "BY-NC": " non ?commercial", "BY-NC-SA": " non ?commercial share ?alike"}
NAMES |= {
    f"CC-{kind}-4.0": rf"(?:creative commons attribution{words}|cc {kind.lower().replace('-', ' ')})(?: license)? 4 0(?: international)?(?: public)?(?: license)?"
    for kind, words in _ATTRIBUTION.items()
}
_NOTICE = (
    r"(?:(?:this|the|all) (?:\w+ ){1,8}(?:is|are) )?(?:licensed|released|distributed|published|available|made available|provided) "
    r"under (?:the )?(?:terms of )?(?:the |an? )?"
)
_DETAILS = r"(?: see (?:the )?(?:\w+ ){1,4}for (?:more |full )?(?:details|information|terms))?"
_FREE = (
    r"(?:\w+ ){1,4}is free software you can redistribute it and or modify it under the terms of the gnu %sgeneral public license "
    r"as published by the free software foundation(?: inc)? %s"
)
_FAMILIES = (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "(?:lesser |library )", "2"), ("LGPL", "lesser ", "2 1"), ("LGPL", "lesser ", "3"), ("AGPL", "affero ", "3"))
_GRANTS = {
    f"{family}-{version.replace(' ', '.') if ' ' in version else version + '.0'}-{ending}": _FREE % (kind, form.format(version))
    for family, kind, version in _FAMILIES
    for ending, form in (
        ("or-later", "(?:either )?version {}(?: 0)?(?: of the license)? or at your option any later version"),
        ("only", "version {}(?: 0)?(?: of the license)?"),
    )
}
# Identifier and form of sentences that name a work or its owner.
FORMS = {
    "bsd-endorsement": (
        r"(?:neither )?the names? of (?:\w+ ){1,12}may (?:not )?be used to endorse or promote products derived from this software "
        r"without (?:specific )?prior written permission"
    ),
    **{f"{name.lower()}-named": _NOTICE + f"(?:{form})" + _DETAILS for name, form in NAMES.items()},
    **{f"{name.lower()}-grant": form for name, form in _GRANTS.items()},
    **{f"{name.lower()}-tag": "spdx license identifier " + re.sub(r"\W+", " ", name.lower()) for name in (*NAMES, *_GRANTS)},
    "cc0-waiver": r"to the extent possible under law (?:\w+ ){1,12}waived all copyright and related or neighboring rights to(?: \w+){1,12}",
}
# Licence and the sentence identifiers that make it up, in their order.
RULES = (
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-inclusion")),
    ("Apache-2.0", ("apache-2.0-notice", "apache-2.0-compliance", "apache-2.0-address")),
    ("Apache-2.0", ("apache-2.0-compliance", "apache-2.0-address")),
    ("Apache-2.0", ("apache-2.0-notice", "apache-2.0-compliance")),
    # The compliance sentence alone also opens the headers of other licences.
    ("Apache-2.0", ("apache-2.0-address",)),
    ("Apache-2.0", ("apache-2.0-notice",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("GPL-3.0", ("gpl-3-notice",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-notice",)),
    ("MPL-2.0", ("mpl-2.0-notice",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2.0-title",)),
    ("GPL-2.0", ("gpl-2-title",)),
    ("GPL-3.0", ("gpl-3-title",)),
    ("LGPL-2.1", ("lgpl-2.1-title",)),
    ("LGPL-3.0", ("lgpl-3-title",)),
    ("AGPL-3.0", ("agpl-3-title",)),
    ("MPL-2.0", ("mpl-2.0-title",)),
    ("EPL-2.0", ("epl-2.0-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense-release",)),
    ("Zlib", ("zlib-grant",)),
    ("All-Rights-Reserved", ("all-rights-reserved",)),
    *((name, (f"{name.lower()}-named",)) for name in NAMES),
    *((name, (f"{name.lower()}-grant",)) for name in _GRANTS),
    *((name, (f"{name.lower()}-tag",)) for name in (*NAMES, *_GRANTS)),
)
# A word of every known sentence: texts without one hold no licence.
HINT = r"(?i)licen[sc]|permission|redistribut|rights reserved|free software|copyright|public domain|cc0|(?:released|distributed|published|available|provided)[^a-z]+under"
_fragment = re.compile(r"[^\n]+?(?:[.;:!?](?=\s|$)|$)", re.MULTILINE)
_by_text = {text: name for name, text in SENTENCES.items()} | {text: name for name, text in VARIANTS}
_forms = [(name, re.compile(form)) for name, form in FORMS.items()]
_any_form = regex.compile("|".join(f"(?:{form})" for form in FORMS.values()))
_openings = {text[: m.start()] for text in _by_text for m in re.finditer(" ", text)}


def match_form(fragments: list[tuple[str, int, int]], at: int) -> tuple[str, int] | None:
    """Identifier of the longest sentence of a known form that starts at a fragment, and the fragment after it.

    Fragments are added for as long as they can still become such a sentence.
    """
    found, sentence = None, ""
    for upto in range(at, len(fragments)):
        sentence = f"{sentence} {fragments[upto][0]}".lstrip()
        met = _any_form.fullmatch(sentence, partial=True)
        if not met:
            break
        if not met.partial:
            found = (next(name for name, form in _forms if form.fullmatch(sentence)), upto + 1)
    return found


def licence_sentences(text: str) -> list[tuple[str, int, int]]:
    """Identifier, start and end of every known licence sentence in a text, in order."""
    fragments = []
    for found in _fragment.finditer(text):
        words = " ".join(re.findall(r"[^\W_]+", found[0].lower()))
        if words:
            fragments.append((words, found.start(), found.end()))
    named, at = [], 0
    while at < len(fragments):
        sentence, start, end = fragments[at]
        upto = at + 1
        while sentence not in _by_text and sentence in _openings and upto < len(fragments):
            sentence, end = f"{sentence} {fragments[upto][0]}", fragments[upto][2]
            upto += 1
        if sentence in _by_text:
            named.append((_by_text[sentence], start, end))
            at = upto
        elif form := match_form(fragments, at):
            named.append((form[0], start, fragments[form[1] - 1][2]))
            at = form[1]
        else:
            at += 1
    return named


def match_rules(names: list[str]) -> list[tuple[str, int, int]]:
    """Licence and range of sentences for every rule met, longer rules first at each place."""
    ordered = sorted(RULES, key=lambda rule: -len(rule[1]))
    found, at = [], 0
    while at < len(names):
        licence, size = next(((name, len(parts)) for name, parts in ordered if tuple(names[at : at + len(parts)]) == parts), (None, 1))
        if licence:
            found.append((licence, at, at + size))
        at += size
    return found


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, licences, sentences, matches``.

    ``licences`` are the distinct ones in order of appearance, ``sentences`` the
    identifiers found, and ``matches`` tells each licence's place by character.
    All are empty for null and empty texts; repeated rows give repeated results.
    """

    @F.pandas_udf("sentences array<string>, matches array<struct<licence:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            named = licence_sentences(text) if text else []
            places = [(licence, named[a][1], named[b - 1][2]) for licence, a, b in match_rules([name for name, _, _ in named])]
            rows.append(([name for name, _, _ in named], [{"licence": n, "start": a, "end": b} for n, a, b in places]))
        return pd.DataFrame(rows, columns=["sentences", "matches"])

    hinted = F.when(F.col("text").rlike(HINT), F.col("text")).otherwise("")
    found = docs.select("doc_id", scan(hinted).alias("found"))
    return found.select("doc_id", F.array_distinct("found.matches.licence").alias("licences"), "found.sentences", "found.matches")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document."""
    return scan_licences(read_table(spark, folder, "documents"))
