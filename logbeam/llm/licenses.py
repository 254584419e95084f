"""License notices found by ordered signature rules.

Texts are reduced to lower-case words.  Each rule is a regular expression over
such words with a keyword that a text must hold before the expression is tried.
Whatever the expression matches holds the keyword at the start of a word.  Licenses are
found by name, by identifier and by the words of their permission texts.
Where detections overlap, one that lies within a detection of the same or a
higher priority is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.quality import bind

#: Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, keyword and name of each license, as an expression over lower-case words.
NAMES = """
mit | mit | (?:the )?mit licen[sc]e
mit | expat | (?:the )?expat licen[sc]e
mit-0 | mit | mit (?:no attribution|0)(?: licen[sc]e)?
x11 | x11 | x11 licen[sc]e
apache-1.0 | apache | apache (?:software )?licen[sc]e(?: version)? 1 0
apache-1.1 | apache | apache (?:software )?licen[sc]e(?: version)? 1 1
apache-2 | apache | apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?
gpl-1 | general | (?:gnu )?general public licen[sc]e(?: gpl)? (?:version |v)1
gpl-2 | general | (?:gnu )?general public licen[sc]e(?: gpl)? (?:version |v)2
gpl-3 | general | (?:gnu )?general public licen[sc]e(?: gpl)? (?:version |v)3
gpl | general | gnu general public licen[sc]e
gpl-2 | gpl | (?:gnu )?gpl ?(?:version |v)?2(?: 0)?(?: only| or later)?
gpl-3 | gpl | (?:gnu )?gpl ?(?:version |v)?3(?: 0)?(?: only| or later)?
lgpl-2 | library | (?:gnu )?library general public licen[sc]e(?: (?:version |v)2)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[sc]e(?: lgpl)? (?:version |v)2 1
lgpl-3 | lesser | (?:gnu )?lesser general public licen[sc]e(?: lgpl)? (?:version |v)3
lgpl | lesser | gnu lesser general public licen[sc]e
lgpl | lgpl | (?:gnu )?lgpl(?: licen[sc]e)?
agpl-3 | affero | (?:gnu )?affero general public licen[sc]e(?: agpl)?(?: (?:version |v)3)?
agpl-3 | agpl | (?:gnu )?agpl ?(?:version |v)?3(?: 0)?
gfdl | documentation | gnu free documentation licen[sc]e(?: version 1 [0-3])?
bsd-2 | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[sc]e)?
bsd-2 | freebsd | (?:freebsd licen[sc]e|licen[sc]e freebsd|licen[sc]ed under (?:the )?freebsd)
bsd-3 | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[sc]e)?
bsd-4 | bsd | (?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?
bsd-0 | bsd | (?:zero clause bsd|0 clause bsd)(?: licen[sc]e)?
bsd-0 | 0bsd | 0bsd(?: licen[sc]e)?
bsd | bsd | bsd (?:style )?licen[sc]e
mpl-1.0 | mozilla | mozilla public licen[sc]e(?: version)? 1 0
mpl-1.1 | mozilla | mozilla public licen[sc]e(?: version)? 1 1
mpl-2 | mozilla | mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?
epl-1 | eclipse | eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?
epl-2 | eclipse | eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?
edl-1 | eclipse | eclipse distribution licen[sc]e(?: version| v)? ?1(?: 0)?
cddl-1.0 | common development | common development and distribution licen[sc]e(?: cddl)?(?: version)? 1 0
cddl-1.1 | common development | common development and distribution licen[sc]e(?: cddl)?(?: version)? 1 1
cpl-1 | common public | common public licen[sc]e(?: version)?(?: 1 0)?
ipl-1 | ibm | ibm public licen[sc]e(?: version)?(?: 1 0)?
eupl-1.1 | european | european union public licen[sc]e(?: version)? 1 1
eupl-1.2 | european | european union public licen[sc]e(?: version)? 1 2
isc | isc | isc licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
libpng | libpng | libpng licen[sc]e
boost-1 | boost | boost software licen[sc]e(?: version)?(?: 1 0)?
artistic-1 | artistic | artistic licen[sc]e(?: version)? 1 0
artistic-2 | artistic | artistic licen[sc]e(?: version)? 2 0
unlicense | unlicense | (?:the )?unlicense
wtfpl | public licen | do what the fuck you want to public licen[sc]e
psf-2 | python | python software foundation licen[sc]e(?: version)?(?: 2)?
psf-2 | psf | psf licen[sc]e(?: version)?(?: 2)?
php-3 | php | php licen[sc]e(?: version)?(?: 3 0[01]?)?
ruby | ruby | ruby licen[sc]e
openssl | openssl | openssl licen[sc]e
ofl-1.1 | open font | (?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?
odbl-1 | database | open (?:data commons open )?database licen[sc]e(?: odbl)?(?: v?1 0)?
odc-by-1 | data commons | open data commons attribution licen[sc]e(?: v?1 0)?
pddl-1 | data commons | open data commons public domain dedication(?: and licen[sc]e)?
ogl-3 | government | open government licen[sc]e(?: v?3 0)?
bsl-1.1 | business | business source licen[sc]e(?: 1 1)?
sspl-1 | server side | server side public licen[sc]e(?: version)?(?: 1)?
elastic-2 | elastic | elastic licen[sc]e(?: version)?(?: v?2 0)?
osl-3 | open software | open software licen[sc]e(?: version)?(?: 3 0)?
afl-3 | academic | academic free licen[sc]e(?: version)?(?: 3 0)?
ecl-2 | educational | educational community licen[sc]e(?: version)?(?: 2 0)?
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
upl-1 | universal | universal permissive licen[sc]e(?: v?1 0)?
postgresql | postgresql | postgresql licen[sc]e
cecill-2 | cecill | cecill(?: free software)? licen[sc]e(?: v?2 [01])?
mulan-2 | mulan | mulan (?:psl|permissive software licen[sc]e) ?v?2?
blueoak-1 | blue oak | blue oak model licen[sc]e(?: 1 0 0)?
bigscience-rail-1 | bigscience | bigscience open ?rail(?: m)?(?: licen[sc]e)?
bigscience-rail-1 | creativeml | creativeml open ?rail(?: m)?(?: licen[sc]e)?
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0 | creative | creative commons (?:zero|cc0|public domain dedication)
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc by | cc by nc(?: [1-4] [05])?
cc-by-nd | cc by | cc by nd(?: [1-4] [05])?
cc-by-sa | cc by | cc by sa(?: [1-4] [05])?
cc-by | cc by | cc by(?: [1-4] [05])?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | creative | creative commons attribution share ?alike
cc-by | creative | creative commons attribution
public-domain | public domain | (?:in|into|to) the public domain
proprietary | rights reserved | all rights reserved
"""

#: Label and short identifier of licenses, which count only where a notice says that they apply.
IDENTIFIERS = """
0bsd | 0bsd
afl-3 | afl 3 0
agpl-3 | agpl 3 0(?: only| or later)?
apache-1.1 | apache 1 1
apache-2 | apache (?:version )?2(?: 0)?
apache | apache licen[sc]e
artistic-2 | artistic 2 0
boost-1 | bsl 1 0
bsd-2 | bsd 2 clause
bsd-3 | bsd 3 clause
bsd-4 | bsd 4 clause
bsd | bsd
bsl-1.1 | busl 1 1
cc0 | cc0 1 0
cddl-1.0 | cddl 1 0
cddl-1.1 | cddl 1 1
ecl-2 | ecl 2 0
elastic-2 | elastic 2 0
epl-1 | epl 1 0
epl-2 | epl 2 0
eupl-1.2 | eupl 1 2
gfdl | gfdl 1 [1-3](?: only| or later)?
gpl-2 | gpl 2 0(?: only| or later)?
gpl-3 | gpl 3 0(?: only| or later)?
isc | isc
lgpl-2.1 | lgpl 2 1(?: only| or later)?
lgpl-3 | lgpl 3 0(?: only| or later)?
mit-0 | mit 0
mit | mit
mpl-1.1 | mpl 1 1
mpl-2 | mpl 2 0
ms-pl | ms pl
ncsa | ncsa
odbl-1 | odbl 1 0
ofl-1.1 | ofl 1 1
openssl | openssl
osl-3 | osl 3 0
pddl-1 | pddl 1 0
postgresql | postgresql
psf-2 | psf 2 0
sspl-1 | sspl 1 0
unlicense | unlicense
upl-1 | upl 1 0
wtfpl | wtfpl
zlib | zlib
"""
#: Keyword and start of notices that name an identifier.
APPLIES = (
    ("spdx licen", "spdx licen[sc]e identifier {0}"),
    ("licensed under", "licensed under (?:the )?(?:terms of )?(?:the )?{0}"),
    ("licenced under", "licenced under (?:the )?(?:terms of )?(?:the )?{0}"),
)
#: Label, keyword and characteristic words of licenses that are quoted rather than named.
PERMISSIONS = """
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc | hereby granted | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
bsd | redistributions | redistributions of source code must retain the above copyright notice
zlib | altered source | altered source versions must be plainly marked as such
boost-1 | hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense | unencumbered | this is free and unencumbered software released into the public domain
gpl | free software foundation | under the terms of the gnu general public licen[sc]e as published by the free software foundation
"""

#: What a notice says around a name: priority, share of certainty, and the expression with the name at {0}.
SETTINGS = (
    (4, 1.0, "(?:licen[sc]ed|released|distributed|published|available|provided|made available) (?:for use )?under (?:the )?(?:terms of )?(?:the )?{0}"),
    (3, 0.9, "(?:subject to|governed by|according to|terms of|terms and conditions of) (?:the )?{0}"),
    (3, 0.9, "spdx licen[sc]e identifier {0}"),
    (2, 0.8, "licen[sc]e (?:type |name )?(?:is )?(?:the )?{0}"),
    (1, 0.6, "{0}"),
)
#: Priority of the fixed phrases, which nothing suppresses.
FIXED = 9


@dataclass(frozen=True)
class Signature:
    """A license name, tried on texts that hold `keyword`.

    The settings, as (priority, certainty, pattern), are tried where the name itself matches.
    """

    label: str
    keyword: str
    name: str
    settings: tuple[tuple[int, float, str], ...]


def signatures() -> list[Signature]:
    """Fixed phrases, license names with their settings, identifiers where they apply, and permission texts."""
    rules = [Signature(label, phrase, phrase, ((FIXED, 1.0, phrase),)) for phrase, label in PHRASES.items()]
    for line in NAMES.strip().splitlines():
        label, keyword, name = (part.strip() for part in line.split(" | "))
        rules.append(Signature(label, keyword, name, tuple((p, sure, s.format(name)) for p, sure, s in SETTINGS)))
    for line in IDENTIFIERS.strip().splitlines():
        label, name = line.split(" | ")
        notices = [(keyword, notice.format(name)) for keyword, notice in APPLIES]
        rules += [Signature(label, keyword, notice, ((4, 1.0, notice),)) for keyword, notice in notices]
    for line in PERMISSIONS.strip().splitlines():
        label, keyword, words = line.split(" | ")
        rules.append(Signature(label, keyword, words, ((4, 1.0, words),)))
    return rules


def plain_words(text: Column) -> Column:
    """Lower-case words with one space before, between and after them.

    A-Z become lower case.  Words are runs of digits, a-z and all characters beyond ASCII.
    """
    text = F.coalesce(text, F.lit(""))
    # the only characters beyond ASCII whose lower case holds a letter of a-z
    unusual = F.contains(text, F.lit("\u0130")) | F.contains(text, F.lit("\u212a"))
    exact = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lower = F.when(unusual, exact).otherwise(F.lower(text))
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++", " ")


def spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" ")))


def places(words: Column, label: Column, rule: Column) -> Column:
    """Where a rule matches: (start, end) in words, with the rule's other fields."""
    between = F.transform(F.split(words, rule["pattern"], -1), spaces)
    inside = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), spaces)
    steps = F.arrays_zip(between.alias("gap"), inside.alias("width"))
    empty = F.array().cast("array<struct<start:int,end:int,priority:int,certainty:double,label:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["width"]
        hit = F.struct(
            start.alias("start"),
            end.alias("end"),
            rule["priority"].alias("priority"),
            rule["certainty"].alias("certainty"),
            label.alias("label"),
        )
        return F.when(x["width"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(hit)).alias("found"))
        )

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda state: state["found"])


def _as_column(signature: Signature) -> Column:
    def whole_words(pattern: str) -> Column:
        return F.lit(f" {pattern}(?= )")

    settings = [
        F.struct(F.lit(p).alias("priority"), F.lit(sure).alias("certainty"), whole_words(pattern).alias("pattern"))
        for p, sure, pattern in signature.settings
    ]
    return F.struct(
        F.lit(signature.label).alias("label"),
        F.lit(f" {signature.keyword}").alias("keyword"),
        whole_words(signature.name).alias("name"),
        F.array(*settings).alias("settings"),
    )


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All license notices of every text.

    Adds `n_words`, `phrases` (places of the fixed phrases) and `notices` (all
    places that remain after suppression) to the input's columns, replacing
    columns of those names.  A place has start and end in words from 0, priority,
    certainty and label.  A null or empty text has no words and no places.
    Whole texts are searched; equal texts give equal results.
    """
    added = ("n_words", "phrases", "notices")
    kept = [c for c in docs.columns if c.lower() not in added]
    rules = F.array(*[_as_column(signature) for signature in signatures()])
    keywords = sorted({r.keyword for r in signatures()}, key=len)
    shortest = [k for i, k in enumerate(keywords) if not any(k.startswith(s) for s in keywords[:i])]
    any_keyword = " (?:" + "|".join(shortest) + ")"

    def detect(words: Column) -> Column:
        named = F.filter(rules, lambda r: F.contains(words, r["keyword"]) & F.regexp(words, r["name"]))
        return F.flatten(
            F.transform(
                named, lambda r: F.flatten(F.transform(r["settings"], lambda setting: places(words, r["label"], setting)))
            )
        )

    def lasting(found: Column) -> Column:
        def hidden(x: Column) -> Column:
            return F.exists(
                found,
                lambda y: (y["start"] <= x["start"])
                & (y["end"] >= x["end"])
                & (y["priority"] >= x["priority"])
                & ((y["end"] - y["start"] > x["end"] - x["start"]) | (y["priority"] > x["priority"])),
            )

        return F.filter(found, lambda x: (x["priority"] == FIXED) | ~hidden(x))

    read = docs.select(*kept, plain_words(F.col(text_col)).alias("words__"))
    found = read.withColumn("found__", F.when(F.col("words__").rlike(any_keyword), detect(F.col("words__"))))
    none = F.array().cast("array<struct<start:int,end:int,priority:int,certainty:double,label:string>>")
    return found.select(
        *kept,
        F.greatest(spaces(F.col("words__")) - 1, F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.filter("found__", lambda x: x["priority"] == FIXED), none).alias("phrases"),
        F.coalesce(bind(F.col("found__"), lasting), none).alias("notices"),
    )


def label_list(found: Column) -> Column:
    """Distinct labels of places, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
