"""Licence notices inside texts: standard headers and SPDX identifier lines, in DataFrame functions only.

A header names its licence after words such as "licensed under the terms of".
Headers are looked for in canonical text (lower case, single spaces, no
punctuation), so line breaks and comment marks within them don't matter.
Licences without a header of their own are known by their first sentence.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

# SPDX licence identifiers, one a line.
IDENTIFIERS = Path(__file__).parent / "spdx_identifiers.txt"

_FILLERS = r"(?:(?:either|both|of|the|an?|your choice|terms|and|conditions) )*"
# Words before a licence's name, or the start of a sentence that only one licence has. The group is what follows.
_NOTICE = (
    r"\b(?:(?:licensed|released|distributed|redistributed|published|available|provided|offered|covered|used|(?:modify|redistribute|copy)(?: it| this \w+)?"
    r"|licenses this \w+)(?: to you)? under |(?:is|are) (?:under|subject to|governed by|covered by) |(?:file|files|software|form) (?:are |is )?subject to "
    r"|(?=permission is hereby granted free |permission to use copy modify |free and unencumbered software |materials provided with the distribution "
    r"|to the extent possible under law ))(?=(.{1,300}))"
)
# A second licence offered with the first: "under the MIT License or the Apache License".
_SECOND = rf"^{_FILLERS}(?:apache|mit|bsd|isc|zlib|gnu|l?gpl|mpl|mozilla|eclipse|cc|creative|boost)\b.{{0,60}}? (?:or|and) (.+)"

_SPDX = r"(?i)SPDX-Licen[sc]e-Identifier:[ \t]*(\(*[ \t]*[\w.+:-]+[ \t)]*(?:\b(?:AND|OR|WITH)[ \t]+[ \t(]*[\w.+:-]+[ \t)]*)*)"


def _version(number: str) -> str:
    """Pattern of a version such as 2.0 or v2, not of 2.1."""
    major, minor = number.split(".")
    return rf"(?: license)?(?: version| v)? ?v?{major}" + (r"(?: 0)?\b(?! [1-9]\b)" if minor == "0" else rf" {minor}\b")


def _gnu() -> dict[str, str]:
    names = {
        "GPL": ("general public|gpl", "1.0 2.0 3.0"),
        "LGPL": ("(?:lesser|library) general public|lgpl", "2.0 2.1 3.0"),
        "AGPL": ("affero general public|agpl", "1.0 3.0"),
        "GFDL": ("free documentation|g?fdl", "1.1 1.2 1.3"),
    }
    later = r"(?: of the license)? (?:or|and)(?: at your option)?(?: any)? (?:later|newer|higher)\b"
    published = r"(?: license)?(?: [al]?gpl| g?fdl)?(?: as published by the free software foundation(?: inc)?)?(?: either)?"
    out = {}
    for family, (words, versions) in names.items():
        for number in versions.split():
            name = rf"(?:gnu )?(?:{words})"
            after, before = rf"{name}{published}{_version(number)}", _version(number).removeprefix("(?: license)?").replace("(?: version| v)?", "version", 1)
            out[f"{family}-{number}-or-later"] = rf"(?:{after}{later}|{before}{later}(?: version)? of the {name}\b)"
            out[f"{family}-{number}-only"] = rf"(?:{after}|{before}(?: only)? of the {name}\b)"
    return out


def _creative_commons() -> dict[str, str]:
    share, no = r" share ?alike", r" no ?deriv(?:ative)?s?(?: works)?"
    kinds = {"BY": "", "BY-NC": " noncommercial", "BY-SA": share, "BY-ND": no, "BY-NC-SA": f" noncommercial{share}", "BY-NC-ND": f" noncommercial{no}"}
    return {
        f"CC-{kind}-{number}": rf"(?:creative commons )?(?:cc {kind.lower().replace('-', ' ')}|attribution{words})(?: international| unported| generic)?{_version(number)}"
        for kind, words in kinds.items() for number in ("1.0", "2.0", "2.5", "3.0", "4.0")
    }


# Pattern of what follows the words before a notice, by SPDX identifier; the first that fits counts.
HEADERS = {
    "Apache-2.0": rf"(?:apache(?: software)?|asl){_version('2.0')}",
    "MIT": r"(?:(?:mit|expat)\b(?! style| like| press)|permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in )",
    **_gnu(),
    **_creative_commons(),
    "CC0-1.0": r"(?:(?:creative commons )?(?:cc0|cc zero|zero)\b|to the extent possible under law .{1,150}? waived all copyright and related )",
    "BSD-3-Clause": r"(?:(?:bsd 3|bsd three|3|three) clause\b|(?:new|modified|revised) bsd\b|materials provided with the distribution (?:3 )?neither the name)",
    "BSD-2-Clause": r"(?:(?:bsd 2|bsd two|2|two) clause\b|(?:simplified bsd|freebsd) |materials provided with the distribution this software is provided )",
    "0BSD": r"(?:0bsd|bsd zero clause|zero clause bsd|permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software )",
    "ISC": r"(?:isc\b(?! style)|permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that )",
    "Zlib": r"zlib\b(?! libpng)",
    "MPL-1.1": rf"(?:mozilla public|mpl){_version('1.1')}",
    "MPL-2.0": rf"(?:mozilla public|mpl){_version('2.0')}",
    "EPL-1.0": rf"(?:eclipse public|epl){_version('1.0')}",
    "EPL-2.0": rf"(?:eclipse public|epl){_version('2.0')}",
    "EUPL-1.2": rf"(?:european union public|eupl){_version('1.2')}",
    "CDDL-1.0": rf"(?:common development and distribution license(?: cddl)?|cddl){_version('1.0')}",
    "BSL-1.0": rf"boost software{_version('1.0')}",
    "OFL-1.1": rf"(?:sil )?open font{_version('1.1')}",
    "Artistic-2.0": rf"artistic{_version('2.0')}",
    "Unlicense": r"(?:unlicense\b|free and unencumbered software released into the public domain)",
}


def in_headers(canonical_text: Column) -> Column:
    """Licences named by standard headers in a canonical text; may repeat."""
    found = F.regexp_extract_all(canonical_text, F.lit(_NOTICE), F.lit(1))
    offered = F.concat(found, F.transform(found, lambda rest: F.regexp_extract(rest, _SECOND, 1)))
    named = F.transform(offered, lambda rest: F.coalesce(*(
        F.when(rest.rlike(f"^{_FILLERS}{pattern}"), F.lit(name)) for name, pattern in HEADERS.items())))
    return F.filter(named, lambda name: name.isNotNull())


def in_identifiers(text: Column) -> Column:
    """Licences named by SPDX-License-Identifier lines, in today's spelling; exceptions after WITH are left out."""
    names = {}
    for name in IDENTIFIERS.read_text("utf-8").split():
        gnu = re.fullmatch(r"(?:[AL]?GPL|GFDL)-[\d.]+", name)
        names[name.lower()] = f"{name}-only" if gnu else name
        names[f"{name.lower()}+"] = f"{name}-or-later" if gnu else name
    known = F.create_map(*(F.lit(x) for item in names.items() for x in item))
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SPDX), F.lit(1))
    words = F.flatten(F.transform(found, lambda line: F.split(F.regexp_replace(line, r"(?i)\bwith\s+\S+", " "), r"[\s()]+")))
    named = F.transform(words, lambda word: F.when(word.rlike("(?i)^(DocumentRef-.*:)?LicenseRef-"), word).otherwise(known[F.lower(word)]))
    return F.filter(named, lambda name: name.isNotNull())
