"""Finding licences in texts, by name and by their wording.

Names ("mit license") are found wherever their words stand side by side. Wordings are
given as templates in a small markup: plain words are mandatory, ``[...]`` is optional,
``(...|...)`` is one of several wordings (both may be nested) and ``<n>`` stands for up to
n words of any kind, such as the name of an owner. A template becomes an automaton over words, and a passage is accepted when
all mandatory words match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_MIT_OPENING = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files [the software] to deal in the software without restriction including without limitation the rights to
    use copy modify merge publish distribute [sublicense] and or sell copies of the software"""
_ISC_OPENING = """permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby
    granted provided that the above copyright notice and this permission notice appear in all copies"""
_BSD_OPENING = """redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met"""
_BSD_CONDITIONS = """[1] [a] redistributions of source code must retain the above copyright notice this list of conditions and the
    following disclaimer [2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions
    and the following disclaimer in the documentation and or other materials provided with the distribution"""
_BSD_DISCLAIMER = """this software is provided by <12> as is and any express or implied warranties including but not limited to the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <12> be liable for
    any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
    substitute goods or services loss of use data or profits or business interruption however caused and on any theory of
    liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of
    this software even if advised of the possibility of such damage"""
_UNLICENSE_OPENING = "this is free and unencumbered software released into the public domain"

# Wordings of common licences and notices, by label. A "text" is the whole mandatory wording; where only its
# opening sentence matches, conditions may be missing, changed or added, and the label says "partial".
TEMPLATES = {
    "mit-text": f"""{_MIT_OPENING} and to permit persons to whom the software is furnished to do so subject to the following
        conditions the above copyright notice and this permission notice [including the next paragraph] shall be included in all
        copies or substantial portions of the software the software is provided as is without warranty of any kind express or
        implied including but not limited to the warranties of merchantability fitness for a particular purpose and [non]
        [noninfringement] [infringement] in no event shall the authors or copyright holders be liable for any claim damages or
        other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software
        or the use or other dealings in the software""",
    "isc-text": f"""{_ISC_OPENING} the software is provided as is and <8> disclaims all warranties with regard to this software
        including all implied warranties of merchantability and fitness in no event shall <8> be liable for any special direct
        indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an
        action of contract negligence or other tortious action arising out of or in connection with the use or performance of
        this software""",
    "bsd-2-text": f"{_BSD_OPENING} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-text": f"""{_BSD_OPENING} {_BSD_CONDITIONS} [and] [3] [c] neither the [name] [names] of <12> nor the names of [its] [the]
        [their] contributors may be used to endorse or promote products derived from this software without specific prior
        written permission {_BSD_DISCLAIMER}""",
    "unlicense-text": f"""{_UNLICENSE_OPENING} anyone is free to copy modify publish use compile sell or distribute this software
        either in source code form or as a compiled binary for any purpose commercial or (non commercial|noncommercial) and by any
        means in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright
        interest in the software to the public domain we make this dedication for the benefit of the public at large and to the
        detriment of our heirs and successors we intend this dedication to be an overt act of relinquishment in perpetuity of all
        present and future rights to this software under copyright law the software is provided as is without warranty of any kind
        express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and
        (non infringement|noninfringement) in no event shall the authors be liable for any claim damages or other liability
        whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or
        other dealings in the software""",
    "mit-partial": _MIT_OPENING,
    "isc-partial": _ISC_OPENING,
    "bsd-partial": _BSD_OPENING,
    "unlicense-partial": _UNLICENSE_OPENING,
    "apache-notice": """licensed under the apache license [version] <3> [the license] you may not use this <1> except in
        compliance with the license""",
    "gpl-notice": """<2> is free software you can redistribute it and or modify it under the terms of the gnu [<1>] general
        public license as published by the free software foundation""",
    "gpl-statement": "[is] licensed under the [gnu] [lesser] general public license [version <2>]",
    "mit-statement": "[is] licensed under the [terms of the] mit license",
    "apache-statement": "[is] licensed under the apache license [version <2>]",
    "agpl-statement": "[is] licensed under the [gnu] affero general public license [version <2>]",
    "bsd-statement": """[is] licensed under the [terms of the] [new] [modified] [revised] [simplified] [2 clause] [3 clause] bsd
        [2 clause] [3 clause] license""",
    "isc-statement": "[is] licensed under the [terms of the] isc license",
    "mpl-statement": "[is] licensed under the [terms of the] mozilla public license [version <2>]",
    "epl-statement": "[is] licensed under the [terms of the] eclipse public license [version <2>]",
}

_STATEMENT = "[is] licensed under [a|an|the] [terms of the]"

# Short names of licences in words, as notices for programs write them ("SPDX-License-Identifier: MPL-2.0").
SHORT_NAMES = {
    "mit": "mit", "isc": "isc", "zlib": "zlib", "unlicense": "unlicense", "0bsd": "0bsd", "bsl-1.0": "bsl 1 0",
    "bsd-2-clause": "bsd 2 clause", "bsd-3-clause": "bsd 3 clause", "apache-2.0": "apache 2 0", "artistic-2.0": "artistic 2 0",
    "mpl-2.0": "mpl 2 0", "epl-1.0": "epl 1 0", "epl-2.0": "epl 2 0", "gpl-2.0": "gpl 2 0", "gpl-3.0": "gpl 3 0",
    "lgpl-2.1": "lgpl 2 1", "lgpl-3.0": "lgpl 3 0", "agpl-3.0": "agpl 3 0",
}

# The conditions of the Creative Commons family, by short name and in full.
CREATIVE_COMMONS = {
    "by": ("by", "attribution"),
    "nc": ("nc", "(noncommercial|non commercial)"),
    "sa": ("sa", "(sharealike|share alike)"),
    "nd": ("nd", "(noderivatives|noderivs|no derivatives|no derivs)"),
}
CREATIVE_COMMONS_LICENSES = ("by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd")
CREATIVE_COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
_BEFORE_VERSION = "[international|unported|generic] [public] [license|licence] [version|v]"


def short_notices() -> Iterator[tuple[str, str]]:
    """Label and template of notices that give a licence by its short name or belong to a family of licences."""
    for label, name in SHORT_NAMES.items():
        # "Licensed under the MIT license" is a statement above; with a version, only the short name looks like this.
        before = f"(spdx license identifier|{_STATEMENT})" if name[-1].isdigit() else "spdx license identifier"
        yield label, f"{before} {name} [only|or later] [license]"
    versions = {"": "", **{f"-{v.replace(' ', '.')}": f"{_BEFORE_VERSION} ({v}|v{v})" for v in CREATIVE_COMMONS_VERSIONS}}
    for suffix, version in versions.items():
        for conditions in CREATIVE_COMMONS_LICENSES:
            short, full = (" ".join(CREATIVE_COMMONS[c][form] for c in conditions.split()) for form in (0, 1))
            label = f"cc-{conditions.replace(' ', '-')}{suffix}"
            # Without more, "cc by" may be about a copied letter.
            yield label, f"{_STATEMENT if conditions == 'by' and not version else f'[{_STATEMENT}]'} cc {short} {version}"
            yield label, f"[{_STATEMENT}] creative commons (attribution|by) {full.removeprefix('attribution')} {version}"
            yield label, f"[{_STATEMENT}] creativecommons org licenses {short} {version}"
        for name in ("cc0", "cc zero", "creative commons zero", "creativecommons org publicdomain zero"):
            yield f"cc0{suffix}", f"[{_STATEMENT}] {name} {version}"


# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_PLAIN).split()


class Template:
    """A word automaton. State ``i`` goes to ``i + 1`` on its word, or on any word where it is None.

    ``skips`` are steps without a word. The empty word, which no text has, stands between alternatives.
    """

    def __init__(self, markup: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, set[int]] = {}
        opened: list[tuple[int, list[int]]] = []
        for part in re.findall(r"[\[\]()|]|<\d+>|[^\s\[\]()|<>]+", markup):
            here = len(self.words)
            if part in "[(":
                opened.append((here, []))
            elif part == "|":
                start, ends = opened[-1]
                ends.append(here)
                self.words.append(b"")
                self.skips.setdefault(start, set()).add(here + 1)
            elif part in "])":
                start, ends = opened.pop()
                for end in [*ends, *[start] * (part == "]")]:
                    self.skips.setdefault(end, set()).add(here)
            elif part[0] == "<":
                count = int(part[1:-1])
                self.words += [None] * count
                for k in range(count):
                    self.skips.setdefault(here + k, set()).add(here + count)
            else:
                self.words += words_of(part)
        # The first run of mandatory words, by which passages are looked up (a template without any is
        # never looked up), and what may stand before it.
        optional = {i for a, ends in self.skips.items() for b in ends for i in range(a, b)}
        first = next((i for i in range(len(self.words)) if i not in optional), len(self.words))
        last = next((i for i in range(first, len(self.words)) if i in optional), len(self.words))
        self.anchor, self.lead = self.words[first:last], first

    def _open(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for there in self.skips.get(todo.pop(), ()):
                if there not in states:
                    states.add(there)
                    todo.append(there)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest accepted passage from ``start`` ends, or None."""
        states, end = self._open({0}), None
        for at in range(start, len(words) + 1):
            if len(self.words) in states:
                end = at
            if at == len(words) or not states:
                break
            following = {s + 1 for s in states if s < len(self.words) and self.words[s] in (None, words[at])}
            states = self._open(following)
        return end


def phrase_places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """The word numbers where ``phrase`` begins in ``joined``, words with a space on either side."""
    wanted, at, passed, number = b" " + phrase + b" ", joined.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        number += joined.count(b" ", passed, at)
        yield number
        passed, at = at, joined.find(wanted, at + 1)


@lru_cache(1)
def _compiled() -> dict[bytes, list[tuple[str, Template]]]:
    """All templates by the words that they are looked up by."""
    found: dict[bytes, list[tuple[str, Template]]] = {}
    for label, markup in [*TEMPLATES.items(), *short_notices()]:
        template = Template(markup)
        found.setdefault(b" ".join(template.anchor), []).append((label, template))
    return found


def _within(place: tuple[str, bool, int, int], other: tuple[str, bool, int, int]) -> bool:
    """Whether ``place`` is part of a longer wording, as a short statement is of a notice."""
    (_, _, first, words), (_, by_name, start, length) = place, other
    return not by_name and words < length and start <= first and first + words <= start + length


def find_licenses(text: str) -> tuple[int, list[tuple[str, bool, int, int]]]:
    """The number of words and all places as (label, by name, first word, words)."""
    words = words_of(text)
    joined, found = b" " + b" ".join(words) + b" ", []
    for name, label in NAMES.items():
        phrase = name.encode()
        found += [(label, True, at, phrase.count(b" ") + 1) for at in phrase_places(joined, phrase)]
    for phrase, templates in _compiled().items():
        for at in phrase_places(joined, phrase):
            for label, template in templates:
                for start in range(max(0, at - template.lead), at + 1):
                    end = template.match(words, start)
                    if end is not None and end > at:
                        found.append((label, False, start, end - start))
                        break
    found = [p for p in found if p[1] or not any(_within(p, q) for q in found)]
    return len(words), sorted(found, key=lambda p: (p[2], p[0]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, places, covered`` for every row of ``docs``.

    places lists what was found as (label, by_name, first_word, words), and covered is the
    number of words in any of them. A null text counts as empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    place = pa.struct([("label", pa.string()), ("by_name", pa.bool_()), ("first_word", pa.int64()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, covered = [], [], []
            for text in batch.column(1):
                n, found = find_licenses(text.as_py() or "")
                counts.append(n)
                places.append(found)
                covered.append(_covered(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(covered, pa.int64())],
                ["doc_id", "n_words", "places", "covered"],
            )

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, n_words long, places array<struct<label string, by_name boolean, first_word long, words long>>, covered long"
    )


def _covered(places: list[tuple[str, bool, int, int]]) -> int:
    total = reached = 0
    for _, _, first, words in places:
        total += max(0, first + words - max(first, reached))
        reached = max(reached, first + words)
    return total
