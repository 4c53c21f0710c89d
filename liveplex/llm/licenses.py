"""Finding licence notices in texts, with built-in functions only.

Most notices are short and name their licence, in ever new wordings. They are found
as a licence's name that follows words such as "licensed under", or that heads the
licence itself; a name that is merely mentioned is no notice.

Customary passages, most of which don't name their licence, are found by likeness.
Texts are read as overlapping windows of word shingles, as long as the passage
that is looked for. A window retrieves a passage if they share the smallest
shingle hash under one of ``BANDS`` hash functions. A window that lies over a
passage agrees with it in at least half of all shingles, so it is missed with
a probability of at most 2 ** -BANDS. Retrieved windows are then verified: the
share of the passage's shingles that occur in the window is counted exactly.
Passages of fewer words than a shingle are searched for word by word.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveplex.llm.common import let

SHINGLE = 5
CONTAINED = 0.8
BANDS = 16
WORD = r"[a-z0-9]+(?:\.[0-9]+)*+"
KIND = "array<struct<license:string,shingle:int,contained:double>>"

# Passages that stand in a licence's text or in the notice that it asks for.
NOTICES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior "
                     "written permission"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Apache-2.0": ["Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
                   "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
                   "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
                   "distribute the Work and such Derivative Works in Source or Object form"],
    "GPL-2.0": ["You may modify your copy or copies of the Program or any portion of it, thus forming a work based on "
                "the Program, and copy and distribute such modifications"],
    "GPL-3.0": ["Notwithstanding any other provision of this License, you have permission to link or combine any "
                "covered work with a work licensed under version 3 of the GNU Affero General Public License into a "
                "single combined work, and to convey the resulting work"],
    "AGPL-3.0": ["if you modify the Program, your modified version must prominently offer all users interacting with "
                 "it remotely through a computer network"],
    "LGPL-2.1": ["applies to some specially designated software packages--typically libraries--of the Free Software "
                 "Foundation and other authors who decide to use it"],
    "LGPL-3.0": ["This version of the GNU Lesser General Public License incorporates the terms and conditions of "
                 "version 3 of the GNU General Public License, supplemented by the additional permissions listed below"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "All-Rights-Reserved": ["All rights reserved."],
}


def _versions(name: str, words: str, versions: list[str]) -> dict[str, str]:
    """Patterns for a licence's versions, then for the licence without a version."""
    found = {}
    for version in versions:
        number = version.removesuffix(".0").replace(".", r"\.") + (r"(?:\.0)?" if version.endswith(".0") else "")
        found[f"{name}-{version}"] = (
            rf"version {number} of the (?:{words})|(?:{words})(?: licen[sc]e)?(?: [al]?gpl| mpl)?"
            rf"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?{number}")
    return found | {name: rf"(?:{words})(?: licen[sc]e)?"}


# "mit" is also a German word, so alone it has to follow one of a few words.
_MIT = r"(?:mit|expat) licen[sc]e|expat|(?<=^|identifier |licen[sc]e |licen[sc]ed |under |under the | or )mit"


def _names() -> dict[str, str]:
    """Patterns for the names of licences in lower-case words with single spaces; the first that fits counts."""
    public = "general public licen[sc]e"
    found = _versions("AGPL", f"(?:gnu )?affero {public}|(?:gnu )?agpl", ["3.0", "1.0"])
    found |= _versions("LGPL", f"(?:gnu )?(?:lesser|library) {public}|(?:gnu )?lgpl", ["3.0", "2.1", "2.0"])
    found |= _versions("GPL", f"(?:gnu )?{public}|(?:gnu )?gpl", ["3.0", "2.0", "1.0"])
    found |= _versions("MPL", "mozilla public licen[sc]e|mpl", ["2.0", "1.1", "1.0"])
    found |= _versions("Apache", "apache(?: software)?", ["2.0", "1.1", "1.0"])
    found |= {f"BSD-{n}-Clause": f"(?:{n}|{word}) clause bsd|bsd (?:{n}|{word}) clause|{also} bsd"
              for n, word, also in [(2, "two", "simplified"), (3, "three", "(?:new|modified|revised)")]}
    free, alike, same = "(?:nc|non ?commercial)", "(?:sa|share ?alike)", "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"
    for kind, words in {"BY-NC-SA": f" {free} {alike}", "BY-NC-ND": f" {free} {same}", "BY-NC": f" {free}",
                        "BY-SA": f" {alike}", "BY-ND": f" {same}", "BY": ""}.items():
        found |= _versions(f"CC-{kind}", f"(?:cc|creative commons) (?:by|attribution){words}", ["4.0", "3.0", "2.5", "2.0", "1.0"])
    return found | {"CC0-1.0": r"(?:cc0|creative commons zero)(?: 1\.0)?", "BSD": "bsd", "ISC": "isc", "Zlib": "zlib",
                    "Unlicense": "unlicen[sc]e", "BSL-1.0": r"boost software licen[sc]e|bsl 1\.0",
                    "EPL-2.0": r"eclipse public licen[sc]e(?: version| v)? 2\.0|epl 2\.0", "MIT": _MIT}


NAMES = _names()
# Every name begins like this; other words are passed over quickly.
BEGIN = ("gnu|general pub|affero|agpl|gpl|lesser gen|library gen|lgpl|version [123]|mozilla|mpl|apache|bsd|two cl|three cl|[23] cl"
         "|simplified bsd|new bsd|modified bsd|revised bsd|cc|creative|isc|zlib|unlicen|boost|bsl|eclipse|epl|mit(?![^ ])|expat")
# What stands before a name in a notice, and what follows a name that heads a licence or its notice.
LEAD = (r"(?<![^ ])(?:(?:under|licen[sc]ed|identifier|subject to) .{0,80}"
        r"|licen[sc]e |licen[sc]e is |licen[sc]e the |licen[sc]e is the )")
# The GPL's own text says so of a work that it is combined with.
OTHER = "with a work licensed under .{0,30}"
TAIL = (r"(?: licen[sc]e)?(?: the)? (?:copyright|licensed|1 definitions|(?:[0-9]{1,2} )?"
        r"(?:january|february|june|november) [0-9]{4})(?![^ ])")


def _hash(data: bytes, seed: int = 42) -> int:
    x = xxhash.xxh64_intdigest(data, seed)
    return x - (1 << 64) if x >> 63 else x


_SALTS = [_hash(b"band", i) for i in range(BANDS)]


def _templates(notices: dict[str, list[str]]) -> list[tuple[str, list[int]]]:
    """Name and shingle hashes of each passage that has any, by the rule that ``_hashes`` applies to texts."""
    found = []
    for name, texts in notices.items():
        for text in texts:
            words = re.findall(WORD, text.lower())
            grams = [" ".join(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]
            if not grams:
                continue
            found.append((name, list(dict.fromkeys(_hash(g.encode()) for g in grams))))
    return found


def _phrases(notices: dict[str, list[str]]) -> dict[str, str]:
    """Patterns for the passages that have fewer words than a shingle."""
    short = {name: [words for text in texts if 0 < len(words := re.findall(WORD, text.lower())) < SHINGLE]
             for name, texts in notices.items()}
    return {name: "|".join(re.escape(" ".join(words)) for words in found) for name, found in short.items() if found}


def _named(words: Column, names: dict[str, str], phrases: dict[str, str]) -> Column:
    """Notices that name their licence, and short passages, in words with single spaces."""
    whole = lambda patterns: "(?:" + "|".join(patterns) + ")(?![^ ])"
    parts = [whole(phrases.values())] if phrases else []
    if names:
        name = whole(names.values())
        parts.append(f"(?={BEGIN})(?<!{OTHER})(?:(?<={LEAD})|(?={name}{TAIL})){name}")
    if not parts:
        return F.array().cast(KIND)
    pattern = "(?<![^ ])(?:" + "|".join(parts) + ")"
    spaces = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    label = lambda x: F.coalesce(*(F.when(x.rlike(f"^(?:{p})$"), F.lit(n)) for n, p in [*phrases.items(), *names.items()]))

    def placed(found: Column) -> Column:
        def step(gaps: Column):
            def add(acc: Column, i: Column) -> Column:
                at = acc["at"] + spaces(F.get(gaps, i))
                notice = F.struct(label(F.get(found, i)).alias("license"), at.alias("shingle"), F.lit(1.0).alias("contained"))
                return F.struct((at + spaces(F.get(found, i))).alias("at"),
                                F.concat(acc["notices"], F.array(notice)).cast(KIND).alias("notices"))
            return add
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(KIND).alias("notices"))
        return F.when(F.size(found) > 0, let(F.split(words, pattern, -1), lambda gaps: F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1), zero, step(gaps), lambda acc: acc["notices"]))
        ).otherwise(F.array().cast(KIND))
    return let(F.regexp_extract_all(words, F.lit(pattern), F.lit(0)), placed)


def _hashes(w: Column) -> Column:
    """A hash for each run of ``SHINGLE`` of the words ``w``."""
    return F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE),
        lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(w, i + k) for k in range(SHINGLE)))))
    ).otherwise(F.array().cast("array<bigint>"))


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def notices_in(text: Column, notices: dict[str, list[str]] | None = None) -> Column:
    """Notices found in a text: structs of ``license``, ``shingle`` (the first one's place) and ``contained``.

    With ``notices``, only those passages are looked for, and no names.
    """
    names, notices = ({}, notices) if notices else (NAMES, NOTICES)
    templates = _templates(notices)
    lowest = {(i, b): min(h ^ salt for h in hashes)
              for i, (_, hashes) in enumerate(templates) for b, salt in enumerate(_SALTS)}

    def windows(h: Column, places: Column, number: int) -> Column:
        name, hashes = templates[number]
        step = max(1, len(hashes) // 4)
        size = len(hashes) + step - 1
        minima = F.array(*(F.struct(F.lit(salt).cast("long").alias("salt"), F.lit(lowest[number, b]).cast("long").alias("low"))
                           for b, salt in enumerate(_SALTS)))
        begins = F.array_distinct(F.flatten(F.transform(places, lambda p: F.transform(
            F.sequence(F.greatest(F.lit(0), F.ceil((p - size + 1) / step)).cast("int"), F.floor(p / step).cast("int")),
            lambda i: i * step))))

        def check(begin: Column) -> Column:
            part = F.slice(h, begin + 1, size)
            return let(part, lambda w: F.when(
                F.exists(minima, lambda m: F.array_min(F.transform(w, lambda x: x.bitwiseXOR(m["salt"]))) == m["low"]),
                F.struct(F.lit(name).alias("license"), begin.alias("shingle"),
                         (F.size(F.array_intersect(w, _longs(hashes))) / F.lit(float(len(hashes)))).alias("contained"))))
        return F.filter(F.transform(begins, check), lambda x: x["contained"] >= CONTAINED)

    # Only a window that holds one of the smallest hashes can agree in a band.
    telling = {low ^ _SALTS[b] for (_, b), low in lowest.items()}

    def search(h: Column) -> Column:
        at = F.filter(F.transform(h, lambda x, i: F.when(x.isin(*telling), i)), lambda i: i.isNotNull())
        return let(at, lambda places: F.when(F.size(places) > 0, F.concat(
            *(windows(h, places, n).cast(KIND) for n in range(len(templates))))).otherwise(F.array().cast(KIND)))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return let(words, lambda w: F.concat(
        let(F.array_join(w, " "), lambda x: _named(x, names, _phrases(notices))),
        let(_hashes(w), search) if templates else F.array().cast(KIND)))


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id``, ``licenses`` (sorted names) and ``notices`` (see ``notices_in``) of every row.

    A null text has no notices. Repeated rows are scanned one by one.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), notices_in(F.col(text), notices).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.transform("notices", lambda x: x["license"]))).alias("licenses"),
                        "notices")
