"""Licence statements in whole texts, found by ordered signature rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.session import ship_library

# Phrases that always count, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licence label | start of a word that every statement of it contains | its names, as a pattern
# over lower-case words.  More specific licences stand before those whose names they contain, and
# versions before the name without one.
LICENSES = """
agpl-3            | agpl      | (gnu )?agpl( version)? ?v?3( 0)?( only| or later)?
agpl-3            | affero    | gnu affero general public license( as published by the free software foundation)?( either)?( v| version)? ?3( 0)?
agpl              | affero    | (gnu )?affero general public license
agpl              | agpl      | (gnu )?agpl
lgpl-2.1          | lgpl      | (gnu )?lgpl( version)? ?v?2 1( only| or later)?
lgpl-2.1          | lesser    | gnu lesser general public license( v| version)? ?2 1
lgpl-3            | lgpl      | (gnu )?lgpl( version)? ?v?3( 0)?( only| or later)?
lgpl-3            | lesser    | gnu lesser general public license( v| version)? ?3( 0)?
lgpl              | lesser    | (gnu )?lesser general public license
lgpl              | lgpl      | (gnu )?lgpl
lgpl-2            | library   | gnu library general public license( v| version)? ?2( 0)?
lgpl              | library   | gnu library general public license
gpl-2             | gpl       | (gnu )?gpl( version)? ?v?2( 0)?( only| or later)?
gpl-2             | general   | gnu general public license( as published by the free software foundation)?( either)?( v| version)? ?2( 0)?
gpl-3             | gpl       | (gnu )?gpl( version)? ?v?3( 0)?( only| or later)?
gpl-3             | general   | gnu general public license( as published by the free software foundation)?( either)?( v| version)? ?3( 0)?
gpl               | general   | gnu general public license
gpl               | gpl       | (gnu )?gpl
gfdl              | free      | gnu free documentation license( version 1 [123])?
apache-2          | apache    | apache( software)? license( version| v)? ?2( 0)?
apache-2          | apache    | apache 2( 0)?
apache-1.1        | apache    | apache( software)? license( version| v)? ?1 1
apache-1.0        | apache    | apache( software)? license( version| v)? ?1 0
apache            | apache    | apache( software)? license
mit-0             | mit       | mit( no attribution| 0)
mit               | mit       | mit( expat)?
mit               | expat     | expat
x11               | x11       | x11
bsd-4-clause      | bsd       | (bsd 4 clause|4 clause bsd|original bsd)
bsd-3-clause      | bsd       | (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)
bsd-2-clause      | bsd       | (bsd 2 clause|2 clause bsd|simplified bsd)
0bsd              | 0bsd      | 0bsd
0bsd              | zero      | zero clause bsd
bsd               | bsd       | bsd( style)?
isc               | isc       | isc
zlib              | zlib      | (zlib|zlib libpng)
mpl-2             | mozilla   | mozilla public license( v| version)? ?2( 0)?
mpl-1.1           | mozilla   | mozilla public license( v| version)? ?1 1
mpl-2             | mpl       | mpl ?v?2( 0)?
mpl-1.1           | mpl       | mpl ?v?1 1
mpl               | mozilla   | mozilla public license
mpl               | mpl       | mpl
epl-2             | eclipse   | eclipse public license( v| version)? ?2( 0)?
epl-1             | eclipse   | eclipse public license( v| version)? ?1( 0)?
epl-2             | epl       | epl ?v?2( 0)?
epl-1             | epl       | epl ?v?1( 0)?
epl               | eclipse   | eclipse public license
epl               | epl       | epl
eupl-1.2          | european  | european union public licence( v| version)? ?1 2
eupl-1.2          | eupl      | eupl ?v?1 2
eupl              | european  | european union public licence
eupl              | eupl      | eupl
cddl-1.0          | distribution | common development and distribution license( version 1( 0)?)?
cddl-1.0          | cddl      | cddl( 1 0)?
cpl-1.0           | common    | common public license( version 1( 0)?)?
artistic-2        | artistic  | artistic license( version)? ?2( 0)?
artistic-1        | artistic  | artistic license( version)? ?1( 0)?
artistic          | artistic  | artistic license
boost-1.0         | boost     | boost software license( version 1( 0)?)?
boost-1.0         | bsl       | bsl 1 0
busl-1.1          | business  | business source license( 1 1)?
sspl-1            | server    | server side public license( v| version)? ?1?
elastic-2         | elastic   | elastic license( v| version)? ?2?( 0)?
unlicense         | unlicense | (the )?unlicense
wtfpl             | wtfpl     | wtfpl
ofl-1.1           | font      | sil open font license( version)?( 1 1)?
ofl-1.1           | ofl       | ofl 1 1
ofl               | ofl       | ofl
ms-pl             | microsoft | microsoft public license
ms-rl             | microsoft | microsoft reciprocal license
postgresql        | postgresql | postgresql
openssl           | openssl   | openssl
php-3.01          | php       | php license( version)?( 3 01)?
python-2          | psf       | psf license( version 2)?
python-2          | python    | python software foundation license( version 2)?
ruby              | ruby      | ruby
w3c               | w3c       | w3c( software notice and)?
ncsa              | ncsa      | (university of illinois )?ncsa( open source)?
upl-1.0           | universal | universal permissive license( v1 0)?
odbl-1.0          | database  | open database license( 1 0)?
odbl-1.0          | odbl      | odbl( 1 0)?
odc-by-1.0        | odc       | odc by( 1 0)?
cc0-1.0           | cc0       | (creative commons )?cc0( 1 0)?( universal)?
cc-by-nc-sa       | cc        | cc by nc sa( [1-4] [05])?
cc-by-nc-sa       | creative  | creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc-nd       | cc        | cc by nc nd( [1-4] [05])?
cc-by-nc-nd       | creative  | creative commons attribution non ?commercial no ?deriv(ative)?s( works)?( [1-4] [05])?
cc-by-nc          | cc        | cc by nc( [1-4] [05])?
cc-by-nc          | creative  | creative commons attribution non ?commercial( [1-4] [05])?
cc-by-sa          | cc        | cc by sa( [1-4] [05])?
cc-by-sa          | creative  | creative commons attribution share ?alike( [1-4] [05])?
cc-by-nd          | cc        | cc by nd( [1-4] [05])?
cc-by-nd          | creative  | creative commons attribution no ?deriv(ative)?s( works)?( [1-4] [05])?
cc-by             | cc        | cc by [1-4] [05]
cc-by             | cc        | cc by
cc-by             | creative  | creative commons attribution( [1-4] [05])?
"""

# Forms of a statement in order of priority: confidence | pattern around the licence's name.
_GRANTED = "(licen[cs]ed|released|distributed|published|available|provided|covered|governed)( to you)?"
_TERMS = "( the)?( terms( and conditions)? of)?( the)?"
FORMS = [
    (1.0, "spdx license identifier {name}"),
    (0.9, _GRANTED + " under" + _TERMS + " {name}( international)?( public)?( licen[cs]e)?"),
    (0.9, _GRANTED + " by" + _TERMS + " {name}( international)?( public)? licen[cs]e"),
    (0.7, "{name}( international)? licen[cs]e"),
    (0.6, "licen[cs]e {name}"),
    (0.6, "under( the)? (mit|bsd|isc|apache|gpl|lgpl|mpl)( licen[cs]e)?( version)?( [1-4])?( [0-5])? (or|and)( the)? {name}( licen[cs]e)?"),
    # For names that are nothing else: those with the word license in them, and the marked ones.
    (0.9, _GRANTED + " by" + _TERMS + " {name}"),
    (0.6, "{name}"),
]

ALONE_FORMS = [form for _, form in FORMS[-2:]]
# Names with a version or a condition that stand for a licence without any other word.
ALONE_NAMES = r"cc by (nc|sa|nd|\[)|creative commons|\(creative commons|\(gnu \)\?[al]?gpl\( version"

# Whole statements that name no licence: label | keyword | confidence | pattern.
STATEMENTS = """
all-rights-reserved | reserved   | 0.8 | all rights reserved
artistic            | artistic   | 0.6 | the artistic license
public-domain       | domain     | 0.8 | (released|dedicated|placed|is|are) (in|into|to) the public domain
proprietary         | proprietary | 0.7 | proprietary and confidential
mit                 | hereby     | 0.9 | permission is hereby granted free of charge to any person obtaining a copy
isc                 | hereby     | 0.8 | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd                 | redistribution | 0.8 | redistribution and use in source and binary forms with or without modification are permitted
zlib                | warranty   | 0.8 | this software is provided as is without any express or implied warranty
unlicense           | unencumbered | 0.9 | this is free and unencumbered software released into the public domain
"""

_WORD_BYTES = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256))


@dataclass(frozen=True)
class Rule:
    """A signature: its place in the list is its priority, the first being the strongest."""

    label: str
    keyword: bytes
    score: float
    pattern: re.Pattern


@lru_cache(maxsize=1)
def signature_rules() -> list[Rule]:
    """All rules by priority: every form of statement for every licence, then whole statements."""
    cells = [[c.strip() for c in line.split(" | ")] for line in LICENSES.strip().splitlines()]
    rules = [(label, keyword, score, form.format(name=f"({name})"))
             for score, form in FORMS for label, keyword, name in cells
             if form not in ALONE_FORMS or "license" in name and label != "artistic" or re.match(ALONE_NAMES, name)]
    for line in STATEMENTS.strip().splitlines():
        label, keyword, score, pattern = (c.strip() for c in line.split(" | "))
        rules.append((label, keyword, float(score), pattern))
    return [Rule(label, keyword.encode(), score, re.compile(b" " + pattern.encode() + b"(?= )"))
            for label, keyword, score, pattern in rules]


@lru_cache(maxsize=1)
def keywords() -> frozenset[bytes]:
    """Word starts one of which every rule needs; each base phrase has one too."""
    return frozenset(rule.keyword for rule in signature_rules())


@dataclass(frozen=True)
class Detection:
    """A statement from word ``start`` up to, not including, word ``end``."""

    start: int
    end: int
    label: str
    score: float
    rule: int


def unsuppressed(found: list[Detection]) -> list[Detection]:
    """Drops each detection that lies within one of a stronger rule, or of the same.

    Sweeps by start, the longest first, and keeps the furthest end that each rule reached.
    """
    kept, reached = [], {}
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.rule)):
        if not any(end >= d.end and rule <= d.rule for rule, end in reached.items()):
            kept.append(d)
        reached[d.rule] = max(d.end, reached.get(d.rule, 0))
    return kept


def scan_text(spaced: bytes) -> tuple[list[Detection], list[Detection]]:
    """Base phrases and kept rule detections in a text whose words stand between spaces."""
    present = {k for k in keywords() if b" " + k in spaced}
    if not present:
        return [], []
    words = b" " + b" ".join(spaced.split()) + b" "
    starts = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
    at = lambda byte: int(np.searchsorted(starts, byte))
    base = [Detection(at(m.start()), at(m.end()), label, 1.0, -1) for phrase, label in BASE_PHRASES.items()
            for m in re.finditer(b" " + phrase.encode() + b"(?= )", words)]
    found = []
    for k, rule in enumerate(signature_rules()):
        if rule.keyword in present:
            found += [Detection(at(m.start()), at(m.end()), rule.label, rule.score, k)
                      for m in rule.pattern.finditer(words)]
    return base, unsuppressed(found)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence statements; null is the empty text.

    Words are runs of digits, letters (A-Z in lower case) and non-ASCII characters.  Only
    rules whose keyword occurs in a text are tried on it.  ``base`` and ``found`` are arrays
    of (start, end, label, score) in words from 0: the places of the base phrases, and the
    detections of the rules that no stronger one contains.  No shuffle; repeated rows get a
    row each.
    """
    ship_library(docs.sparkSession)
    fields = [("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("score", pa.float64())]
    places = pa.list_(pa.struct(fields))
    as_rows = lambda found: [{name: getattr(d, name) for name, _ in fields} for d in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, found = [], [], []
            for text in batch.column("text"):
                spaced = b" " + text.as_buffer().to_pybytes().translate(_WORD_BYTES)
                blank = np.frombuffer(spaced, np.uint8) == 0x20
                counts.append(int(np.count_nonzero(blank[:-1] & ~blank[1:])))
                for out, places_found in zip((base, found), scan_text(spaced)):
                    out.append(as_rows(places_found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(base, places), pa.array(found, places)],
                ["id", "n_words", "base", "found"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = "array<struct<start:long,end:long,label:string,score:double>>"
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
                                f"base {kind}, found {kind}")
