"""Licence scans, checked with a regular expression for names and made-up passages for wordings."""

import random
import re

from linetally.llm.licenses import NAMES, TEMPLATES, Template, find_licenses, scan_licenses, words_of


def test_names_stand_where_their_words_are_consecutive():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choices(["mit", "MIT ", "License", " license", "-", "apache ", "general public license", "é", "\n", "9"], k=25))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        assert [w.decode() for w in words_of(text)] == words
        expected = sorted((label, i) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + name.count(" ") + 1] == name.split())
        n, found = find_licenses(text)
        assert n == len(words) and sorted((label, at) for label, by_name, at, _ in found if by_name) == expected


def test_template_markup():
    template = Template("keep this [very [old]] notice by <2> here")
    for text, end in [("keep this notice by here", 5), ("keep this very notice by A B here", 8), ("keep this very old notice by X here", 8),
                      ("keep this old notice by here", None), ("keep this notice by a b c here", None), ("keep that notice by here", None)]:
        assert template.match(words_of(text), 0) == end, text


def expansions(markup):
    """Every word sequence that a template stands for; "x" is any word."""
    parts = re.findall(r"[\[\]()|]|<\d+>|\w+", markup)

    def sequence(at):
        found, choices = [()], []
        while at < len(parts) and parts[at] not in "])":
            part = parts[at]
            if part == "|":
                choices += found
                found = [()]
            elif part in "[(":
                inner, at = sequence(at + 1)
                found = [a + b for a in found for b in inner + [()] * (part == "[")]
            elif part[0] == "<":
                found = [a + ("x",) * n for a in found for n in range(int(part[1:-1]) + 1)]
            else:
                found = [(*a, part) for a in found]
            at += 1
        return choices + found, at

    return set(sequence(0)[0])


def test_automaton_agrees_with_all_expansions():
    rng = random.Random(11)
    for markup in ["a [b|c d] a", "(a|b [c]) d <2> a", "[a [b]] (c|d|a b) [c]", "b (a (b|c)|d) [<1> d]"]:
        template, known = Template(markup), expansions(markup)
        for _ in range(3000):
            text = rng.choices("abcd", k=rng.randrange(1, 8))
            ends = [len(e) for e in known if len(e) <= len(text) and all(a in ("x", b) for a, b in zip(e, text, strict=False))]
            assert template.match(words_of(" ".join(text)), 0) == max(ends, default=None), (markup, text)


def test_short_names_and_dedications():
    for text, places in [
        ("# SPDX-License-Identifier: Apache-2.0", [("apache-2.0", 0, 6)]),
        ("SPDX-License-Identifier: GPL-3.0-or-later\nimport os", [("gpl-3.0", 0, 8)]),
        ("It is licensed under the Apache-2.0 license.", [("apache-2.0", 1, 8)]),
        ("SPDX-License-Identifier: CC-BY-SA-4.0", [("cc-by-sa-4.0", 3, 5)]),
        ("an Apache 2.0 server", []),
    ]:
        assert [(label, at, n) for label, by_name, at, n in find_licenses(text)[1] if not by_name] == places, text
    unlicense = re.sub(r"\(([^|]*)\|[^)]*\)", r"\1", TEMPLATES["unlicense-text"])
    assert labels(f"{unlicense}. For more information, see the site.") == ["unlicense-text"]
    assert labels(unlicense[:200]) == ["unlicense-partial"]


def test_short_statements():
    for text, places in [
        ("Licensed under CC BY-NC 4.0.", [("cc-by-nc-4.0", 0, 7)]),
        ("x is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", [("cc-by-sa-3.0", 1, 10)]),
        ("see https://creativecommons.org/licenses/by-nc-nd/2.5/ or CC0", [("cc-by-nc-nd-2.5", 2, 8), ("cc0", 11, 1)]),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives International Public License, Version 4.0", [("cc-by-nc-nd-4.0", 0, 11)]),
        ("cc by mail, CC BY", []),
        ("Licensed under CC BY", [("cc-by", 0, 4)]),
        ("Licensed under the Apache License, Version 2.0.", [("apache-statement", 0, 8)]),
        ("Licensed under the BSD 3-Clause License", [("bsd-statement", 0, 7)]),
        ("It is licensed under the Mozilla Public License", [("mpl-statement", 1, 7)]),
    ]:
        assert [(label, at, n) for label, by_name, at, n in find_licenses(text)[1] if not by_name] == places, text
    notice = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    assert [p[0] for p in find_licenses(notice)[1]] == ["apache-notice", "apache"]


def labels(text):
    return [label for label, by_name, _, _ in find_licenses(text)[1] if not by_name]


def test_whole_texts_and_changed_ones():
    for label in ("mit-text", "isc-text", "bsd-2-text", "bsd-3-text"):
        text = re.sub(r"<\d+>", "the owners", re.sub(r"\[[^]]*\]", "", TEMPLATES[label]))
        partial = [label.split("-")[0] + "-partial"]
        assert labels(f"Copyright X. {text}. More") == [label]
        assert labels(text.replace(" as is ", " as it is ")) == partial
        assert labels(text[: len(text) // 2]) == partial
    mit = re.sub(r"\[|\]", "", TEMPLATES["mit-text"])
    assert labels(mit.replace("the software is provided", "the software shall be used for good not evil the software is provided")) == ["mit-partial"]
    bsd = re.sub(r"\[[^]]*\]", "", TEMPLATES["bsd-2-text"])
    assert labels(bsd.replace("this software is provided by", "no commercial use this software is provided by")) == ["bsd-partial"]


def test_wordings_and_odd_rows(spark):
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    free = "X. Frob is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    rows = [(1, "This work is licensed under the GNU General Public License, version 3."), (2, f"x {grant}"), (3, grant.replace("binary", "source")),
            (4, None), (5, ""), (None, "MIT License"), (1, free), (6, "word " * 100_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, places int")
    got = scan_licenses(docs).collect()
    assert [sorted({p.label for p in r.places}) for r in got] == [["gpl", "gpl-statement"], ["bsd-partial"], [], [], [], ["mit"], ["gpl", "gpl-notice"], []]
    assert (got[0].n_words, got[0].covered, got[1].covered) == (12, 10, len(words_of(grant)))
    assert scan_licenses(docs.where("false")).count() == 0
