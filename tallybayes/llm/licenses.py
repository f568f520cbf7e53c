"""Finding licences in texts by their sentences.

A text is cut into sentences, each is normalised (lower-case letters and
digits, single spaces) and looked up in a list of known licence sentences. The
identifiers found, in order, are then matched against licence rules, each a
sequence of identifiers; at every place the first rule that fits names the
licence. Identifiers that complete no rule are reported as unmatched.

Null and empty texts have no licences. A very long text is read whole, an
empty table gives an empty result. Repeated rows are scanned alike, one
result per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybayes.llm.texts import struct_array

#: Known sentences by identifier, cut as texts are: none goes on after a colon. Brackets in licences (names, years) are not part of them.
SENTENCES = {
    "mit-named": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-endorse": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ],
    "apache-2-named": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "gpl-3-named": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "gpl-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "gpl-2-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License, or (at your option) any later version."
    ],
    "lgpl-2.1-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ],
    "lgpl-3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "agpl-3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "mpl-2-source": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "unlicense-released": ["This is free and unencumbered software released into the public domain."],
    "cc0-dedicated": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide."
    ],
    "cc0-named": ["Licensed under CC0 1.0.", "This work is licensed under CC0 1.0."],
    "cc-by-4-named": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "cc-by-nc-4-named": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "cc-by-sa-4-named": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "all-rights": ["All rights reserved."],
}

#: Sentences that begin with a name: only their end is known, and "Neither the name of Someone Inc." may even be cut off.
NAMED = ("bsd-endorse", "gpl-terms", "gpl-2-terms", "lgpl-2.1-terms", "lgpl-3-terms", "agpl-3-terms")

#: Rules in order of precedence: a longer rule stands before those that it begins with.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-terms"]),
    ("GPL-3.0", ["gpl-3-named"]),
    ("GPL-2.0-or-later", ["gpl-2-terms"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-terms"]),
    ("LGPL-3.0-or-later", ["lgpl-3-terms"]),
    ("AGPL-3.0-or-later", ["agpl-3-terms"]),
    ("MPL-2.0", ["mpl-2-source"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-released"]),
    ("CC0-1.0", ["cc0-dedicated"]),
    ("CC0-1.0", ["cc0-named"]),
    ("Apache-2.0", ["apache-2-named"]),
    ("MIT", ["mit-named"]),
    ("CC-BY-4.0", ["cc-by-4-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-named"]),
    ("all rights reserved", ["all-rights"]),
]

#: Every known sentence holds one of these, so texts without any need not be cut into sentences. None has a space, which may be a line end in a text.
CLUES = ("licen", "reserved", "permi", "copyright", "redistribut", "unencumbered")

SENTENCE_END = re.compile(r"(?<=[.!?:])\s+|\n\s*\n")
SENTENCE_OR_LINE_END = re.compile(r"(?<=[.!?:])\s+|\n")
NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
ENUMERATION = re.compile(r"^(?:\d+|[a-z]) (?=redistributions)")
LAST_ALPHANUMERIC = re.compile(r"[^\W_][\W_]*\Z")


def normalised(sentence: str) -> str:
    """Lower-case words with single spaces, without the number of a list item."""
    return ENUMERATION.sub("", NOT_ALPHANUMERIC.sub(" ", sentence.lower()).strip())


KNOWN = {normalised(s): identifier for identifier, sentences in SENTENCES.items() for s in sentences}
KNOWN_ENDS = {s: identifier for s, identifier in KNOWN.items() if identifier in NAMED}


def identified(sentence: str) -> str | None:
    """The identifier of a known sentence."""
    words = normalised(sentence)
    return KNOWN.get(words) or next((i for end, i in KNOWN_ENDS.items() if words.endswith(" " + end)), None)


def _pieces(text: str, ends: re.Pattern) -> list[tuple[int, str]]:
    starts = [0] + [m.end() for m in ends.finditer(text)]
    return [(a, text[a:b]) for a, b in zip(starts, starts[1:] + [len(text)], strict=True)]


def sentence_identifiers(text: str | None) -> list[str]:
    """Identifiers of the known sentences in a text, in order. A sentence may be wrapped over lines or be a line of its own."""
    lower = (text or "").lower()
    if not any(map(lower.__contains__, CLUES)):
        return []
    found = {}
    for ends in (SENTENCE_END, SENTENCE_OR_LINE_END):
        for start, piece in _pieces(text, ends):
            identifier = identified(piece) if any(map(piece.lower().__contains__, CLUES)) else None
            if identifier:
                found[start + LAST_ALPHANUMERIC.search(piece).start()] = identifier  # both ways to cut a text agree on a sentence's end
    return [found[end] for end in sorted(found)]


def match_rules(identifiers: list[str]) -> tuple[list[str], list[str]]:
    """The licences named by an identifier sequence, each once, and the identifiers that belong to none."""
    licences, unmatched, at = [], [], 0
    while at < len(identifiers):
        name, length = next(((n, len(r)) for n, r in RULES if identifiers[at : at + len(r)] == r), (None, 1))
        if name is None:
            unmatched.append(identifiers[at])
        elif name not in licences:
            licences.append(name)
        at += length
    return licences, unmatched


def find_licenses() -> Callable[[str], Column]:
    """A function from a text column to a struct of its licences, the sentences found and those that completed no rule."""

    @F.arrow_udf("struct<licenses:array<string>,sentences:array<string>,unmatched:array<string>>")
    def found(texts: pa.Array) -> pa.Array:
        sentences = [sentence_identifiers(t) for t in texts.to_pylist()]
        matched = [match_rules(s) for s in sentences]
        strings = pa.list_(pa.string())
        return struct_array(
            licenses=pa.array([m[0] for m in matched], strings),
            sentences=pa.array(sentences, strings),
            unmatched=pa.array([m[1] for m in matched], strings),
        )

    return found
