"""Finding licence statements by known sentences and ordered rules."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.shared import expand_texts

#: Known licence sentences: identifier and pattern of the whole normalised sentence.  A version that
#: the sentence states is appended to the identifier.
SENTENCES = (
    ("apache-grant", r"(?:\w+ )*licensed under (?:the )?apache licen[cs]e,? (?:version |v)?(?P<version>\d(?:\.\d)?)(?: \(the \W?licen[cs]e\W*)?"),
    ("apache-compliance", r"you may not use this file except in compliance with the licen[cs]e"),
    ("apache-copy", r"you may obtain a copy of the licen[cs]e at .*apache\.org.*"),
    ("mit-grant", r"(?:\w+ )*(?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit licen[cs]e"),
    ("mit-permission", r"permission is hereby granted,? free of charge,? to any person obtaining a copy of this software.*"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies.*"),
    ("as-is", r"(?:the|this) software is provided \W?as is\W?.*"),
    ("bsd-grant", r"(?:\w+ )*(?:released|licensed|distributed) under (?:the )?(?P<version>[234])?[- ]?(?:clause )?bsd licen[cs]e"),
    ("bsd-redistribution", r"redistribution and use in source and binary forms,? with or without modification,? are permitted.*"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-endorsement", r"neither the name of .* may be used to endorse or promote products.*"),
    ("gpl-grant", r"(?:\w+ )*licensed under (?:the )?(?:terms of the )?(?:gnu )?(?:general public licen[cs]e|gpl),? ?(?:version |v)?(?P<version>\d)(?:\.0)?"),
    ("gpl-notice", r".*you can redistribute it and/or modify it under the terms of the gnu general public licen[cs]e.* either version (?P<version>\d)(?:\.0)? of the licen[cs]e,? or .*any later version"),
    ("gpl-redistribute", r".*you can redistribute it and/or modify it under the terms of the gnu general public licen[cs]e.*"),
    ("gpl-later", r"either version (?P<version>\d)(?:\.0)? of the licen[cs]e,? or .*any later version"),
    ("lgpl-grant", r"(?:\w+ )*licensed under (?:the )?(?:gnu )?(?:lesser general public licen[cs]e|lgpl),? ?(?:version |v)?(?P<version>\d(?:\.\d)?)"),
    ("mpl-grant", r".*subject to the terms of the mozilla public licen[cs]e,? (?:version |v\. )?(?P<version>\d\.\d)"),
    ("cc-grant", r"(?:\w+ )*licensed under (?:a |the )?(?:creative commons|cc)[ -](?P<version>(?:by|zero|0)(?:-(?:nc|nd|sa))*(?: \d\.\d)?)(?: licen[cs]e)?"),
    ("spdx", r"\W*spdx-licen[cs]e-identifier: ?(?P<version>[\w.+-]+(?: (?:and|or|with) [\w.+-]+)*)\W*"),
    ("rights-reserved", r"(?:copyright .*)?all rights reserved"),
)

#: Ordered rules: sentence identifiers that must follow one another, and the licence they state.  The
#: first rule that fits at a place wins; {} stands for the version of the rule's first stated version.
RULES = (
    (("apache-grant", "apache-compliance", "apache-copy"), "Apache-{}"),
    (("apache-grant",), "Apache-{}"),
    (("mit-permission", "mit-notice", "as-is"), "MIT"),
    (("mit-permission", "mit-notice"), "MIT"),
    (("mit-grant",), "MIT"),
    (("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorsement"), "BSD-3-Clause"),
    (("bsd-redistribution", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("bsd-grant",), "BSD-{}-Clause"),
    (("gpl-notice",), "GPL-{}.0-or-later"),
    (("gpl-redistribute", "gpl-later"), "GPL-{}.0-or-later"),
    (("gpl-grant",), "GPL-{}.0"),
    (("lgpl-grant",), "LGPL-{}"),
    (("mpl-grant",), "MPL-{}"),
    (("cc-grant",), "CC-{}"),
    (("spdx",), "{}"),
    (("rights-reserved",), "all-rights-reserved"),
)

#: Every known sentence has one of these, so a text without them holds none.
CUES = re.compile(r"licen[cs]|permission|software|redistribution|neither the name|version|rights reserved", re.I)
_PATTERNS = tuple((name, re.compile(pattern)) for name, pattern in SENTENCES)
#: A sentence ends at an empty line, or at . ! ? ; before white space.  Other line breaks may end it too,
#: unless the next line continues it in lower case.
_END = re.compile(r"(?<=[.!?;])\s+|\n[ \t]*(?://+|[*#;%]+|--)?[ \t\r]*(?=\n)")
_LINE = re.compile(r"\n(?=[^a-z])")
#: Indentation and comment marks before a line.
_MARGIN = re.compile(r"^\s*(?:(?://+|/?\*+|[#;%]+|--|<!--)\s+)?")
#: Lines that a sentence is joined from at most.
SENTENCE_LINES = 12


def _identified(sentence: str) -> tuple[str, str]:
    """Identifier and stated version of a sentence, both empty if it is unknown."""
    if CUES.search(sentence):
        normal = " ".join(sentence.lower().split()).strip("*#/ ").rstrip(".,:;!? ")
        for name, pattern in _PATTERNS:
            if match := pattern.fullmatch(normal):
                return name, match.groupdict().get("version") or ""
    return "", ""


def sentence_ids(text: str) -> list[tuple[str, str]]:
    """Identifier and stated version of each known sentence in text order.

    Lines are joined while they are no known sentence by themselves.
    """
    found = []
    for block in _END.split(text):
        if not CUES.search(block):
            continue
        lines = [_MARGIN.sub("", line) for line in _LINE.split(block)]
        alone = [_identified(line) for line in lines]
        start = 0
        while start < len(lines):
            known, after = alone[start], start + 1
            for end in range(start + 2, min(start + SENTENCE_LINES, len(lines)) + 1):
                # The notice of the GPL may go on to state its version.
                if alone[end - 1][0] or known[0] not in ("", "gpl-redistribute"):
                    break
                joined = _identified(" ".join(lines[start:end]))
                if joined[0] and joined[0] != known[0]:
                    known, after = joined, end
            if known[0]:
                found.append(known)
            start = after
    return found


def licences_of(text: str | None) -> tuple[list[str], list[str]]:
    """Licences that a text states, each once in text order, and the known sentences it has."""
    if not text or not CUES.search(text):
        return [], []
    known = sentence_ids(text)
    names = [name for name, _ in known]
    licences, at = [], 0
    while at < len(known):
        for sequence, licence in RULES:
            if tuple(names[at : at + len(sequence)]) == sequence:
                version = next((v for _, v in known[at : at + len(sequence)] if v), "unversioned")
                version = version.upper().replace(" ", "-") if licence.startswith("CC") else version
                licences.append(licence.format(version))
                at += len(sequence)
                break
        else:
            at += 1
    return list(dict.fromkeys(licences)), names


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with licence sentences: the id, ``licences`` and ``sentences`` (arrays of text).

    A document whose known sentences fit no rule has an empty ``licences``.  Documents without a known
    sentence, empty ones and NULLs among them, are not returned.
    """

    def stated(text: str | None) -> list[tuple[list[str], list[str]]]:
        licences, sentences = licences_of(text)
        return [(licences, sentences)] if sentences else []

    rows = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    return expand_texts(rows, stated, "licences array<string>, sentences array<string>")
