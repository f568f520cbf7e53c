"""Operators on single texts: language, quality, toxicity, licences and URLs. All texts are made up for the tests."""

import gc
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybayes.llm import language, licenses, quality, toxicity, url_filter
from tallybayes.llm.texts import distinct_words

SYLLABLES = {"xa": "ka lo mi ren tu sha".split(), "xb": "bri ge wou dex fli pon".split()}


def sentences(lang, n, seed):
    """Invented prose of one language."""
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(n))


def outcome(spark, function, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", function("text").alias("r"))
    return [r["r"] for r in sorted(rows.collect(), key=lambda r: r["i"])]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(sentences(lang, 60, i), lang) for lang in SYLLABLES for i in range(30)] + [(None, "xa"), ("", "xb"), ("kalo", None)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_words_are_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        words, places, lengths = distinct_words([["a", "b", "a"], [], ["b"]])
        assert gc.collect() == 0
    finally:
        gc.enable()
    assert (words, places.tolist(), lengths.tolist()) == (["a", "b"], [0, 1, 0, 1], [3, 0, 1])


def test_language_of_mixed_empty_and_long_texts(spark, labelled):
    identify = language.identify(language.fit(labelled))
    mixed = sentences("xa", 40, "m") + " " + sentences("xb", 20, "m")
    texts = [sentences("xa", 30, "t"), sentences("xb", 30, "t"), mixed, None, "", "12 %% 3 ½ ²", sentences("xb", 30_000, "long")]
    found = outcome(spark, identify, texts)
    assert [r["lang"] for r in found] == ["xa", "xb", "xa", "und", "und", "und", "xb"]
    assert [(s["lang"], s["words"]) for s in found[2]["spans"]] == [("xa", 40), ("xb", 20)]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_viterbi_paths_equal_brute_force():
    r = np.random.default_rng(3)
    lengths = np.array([3, 0, 5, 1])
    scores = r.normal(size=(9, 3)).astype(np.float32) * 3
    found = language.best_paths(scores, lengths, 2.0)
    start = 0
    for n in lengths:
        part = scores[start : start + n]
        value = lambda p: sum(part[i, s] for i, s in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        best = max((value(p) for p in np.ndindex(*[3] * n)), default=0)
        assert value(found[start : start + n]) == pytest.approx(best, abs=1e-4)
        start += n


def test_language_model_of_an_empty_table(spark, labelled):
    identify = language.identify(language.fit(labelled.limit(0)))
    assert outcome(spark, identify, ["kalo mi"])[0]["lang"] == "und"


def repeated_by_definition(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})


def test_repeated_words_equal_the_definition():
    r = random.Random(1)
    for n in (0, 4, 5, 6, 40, 200):
        words = r.choices("ab", k=n)
        assert quality.repeated_words(words) == repeated_by_definition(words)


def test_quality_counts_and_verdicts(spark, labelled):
    judge = quality.judge(quality.learn_references(labelled))
    junk = " ".join(f"#{i}*$" for i in range(300))
    texts = ["a b\na b\n\n\n# c d", None, "", sentences("xa", 3000, "q"), junk]
    counted, null, empty, clean, symbols = outcome(spark, judge, texts)
    assert (counted["n_words"], counted["word_chars"], counted["n_symbols"], counted["n_dup_lines"]) == (6, 8, 1, 1)
    assert null == empty and null["n_words"] == 0 and null["base_failed"] and not null["kept"]
    assert not symbols["base_failed"] and not symbols["kept"]
    assert clean["word_distance"] < quality.Limits.word_distance < symbols["word_distance"]
    assert clean["class_distance"] < quality.Limits.class_distance < symbols["class_distance"]


def test_jensen_shannon_distance():
    a, b = np.array([[2.0, 2.0, 0.0]]), np.array([[0.0, 0.0, 1.0]])
    assert quality.nearest_distance(a, b)[0] == pytest.approx(1.0)
    assert quality.nearest_distance(a, np.vstack([b, a / 4]))[0] == pytest.approx(0.0, abs=1e-6)


def test_toxic_words_are_found_with_inserted_characters(spark):
    insult = "blorkano"  # made up for the test
    clean = [(sentences("xa", 50, i) + ".", 0) for i in range(80)]
    toxic = [(f"{sentences('xa', 20, -i)}. {sentences('xa', 3, i)} {insult}. {sentences('xa', 20, i)}", 1) for i in range(1, 21)]
    model = toxicity.fit(spark.createDataFrame(clean + toxic + [(None, 1), ("kalo", None)], "text string, toxic int"))
    texts = [f"kalo mi {insult} ren.", "kalo blor-kano ren.", "kalo b l o r k a n o ren.", "blorkxano", sentences("xa", 60, "new"), None, ""]
    scores = [r["score"] for r in outcome(spark, toxicity.score(model), texts)]
    assert min(scores[:4]) >= 0.5 > max(scores[4:]) and scores[5] == scores[6]


def test_toxicity_depends_on_the_text_alone(spark):
    insult = "blorkano"  # made up for the test
    landmarks = toxicity.Landmarks([insult])
    model = toxicity.ToxicityModel(landmarks, np.array([2.0]), -1.0)
    texts = ["kalo " + " ".join(insult), "kalo" * 30 + insult + "mitu" * 30, "mi " * 5000 + insult, "kalo mi", "m i t u", "k a l o"]
    alone = [outcome(spark, toxicity.score(model), [t])[0]["score"] for t in texts]
    assert [s >= 0.5 for s in alone] == [True, True, True, False, False, False]
    for neighbour in ("I am", "a b c", "", None):
        found = outcome(spark, toxicity.score(model), [x for t in texts for x in (t, neighbour)])
        assert [r["score"] for r in found[::2]] == alone


def test_toxicity_without_both_labels(spark):
    for rows in ([], [("kalo mi", 0)]):
        model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
        assert outcome(spark, toxicity.score(model), ["kalo"])[0]["score"] < 0.5


def test_screening_keeps_every_similar_word():
    landmarks = toxicity.Landmarks(["blorkano", "shamitu"])
    words = ["blorkano", "blorrkano", "blor", "shamituka", "kalo", "", "z" * 500]
    close, similar = landmarks.compare(words)
    expected = [[toxicity.similarity(toxicity.subsequences(w), toxicity.subsequences(z)) for z in landmarks.words] for w in words]
    assert close.tolist() == [i for i, e in enumerate(expected) if max(e) >= toxicity.FLOOR]
    assert similar.max(1) == pytest.approx([max(expected[i]) for i in close], abs=1e-5)


def test_licences(spark):
    mit = " ".join(licenses.SENTENCES["mit-grant"] + licenses.SENTENCES["mit-notice"]).replace("without", "without\n  ")
    texts = [f"Copyright (c) 2020 Someone.\n{mit}", "kalo\nReleased under the MIT License.\nAll rights reserved.", licenses.SENTENCES["bsd-source"][0], None, "no licence"]
    found = outcome(spark, licenses.find_licenses(), texts)
    assert [r["licenses"] for r in found] == [["MIT"], ["MIT", "all rights reserved"], [], [], []]
    assert found[2]["unmatched"] == ["bsd-source"]
    assert all(any(clue in s for clue in licenses.CLUES) for s in licenses.KNOWN)


#: The wording of the usual notices, with made-up names.
NOTICES = {
    "MIT": """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software.""",
}


def test_every_licence_rule_fires_on_its_text():
    found = lambda text: licenses.match_rules(licenses.sentence_identifiers(text))
    for name, text in NOTICES.items():
        assert found(text) == ([name], []), name
    assert found(NOTICES["GPL-3.0-or-later"].replace("software:", "software;")) == (["GPL-3.0-or-later"], [])
    for holder in ("the copyright holder", "Example University", "Example Inc."):
        for gap in (" ", "\n"):
            endorse = f"3. Neither the name of {holder}{gap}nor the names of its contributors may be used to endorse or promote products derived from this software{{}}without specific prior written permission."
            for wrap in (" ", "\n   "):
                for head in ("", "Copyright (c) 2020, Someone\nAll rights reserved.\n\n"):
                    assert found(head + NOTICES["BSD-2-Clause"] + endorse.format(wrap)) == (["BSD-3-Clause"], []), (holder, gap, wrap, head)
    for name, rule in licenses.RULES:
        assert found("\n".join(licenses.SENTENCES[i][-1] for i in rule)) == ([name], []), name


def test_licence_sentences_with_any_white_space():
    for gap in ("  ", "\n", "\t"):
        for sentence, identifier in licenses.KNOWN.items():
            assert licenses.sentence_identifiers(sentence.replace(" ", gap) + ".") == [identifier]


def test_urls(spark):
    urls = {
        "https://WWW.Example.ORG/es/1?x=/en/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.com/de/#x": ("notexample.com", "/de/", "com/de/", "block"),
        "http://casino.net": ("casino.net", "", None, "block"),
        "http://casinos.net/free": ("casinos.net", "/free", None, "allow"),
        "http://free-bets.net/": ("free-bets.net", "/", None, "block"),
        "http://free-free.net/": ("free-free.net", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    found = outcome(spark, url_filter.judge_url(), list(urls))
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == list(urls.values())


def test_url_terms_equal_a_plain_search():
    """Made-up addresses of terms, parts of terms and other words, searched term by term."""
    r, every = random.Random(8), [*url_filter.STRICT_TERMS, *url_filter.SOFT_TERMS]
    assert len(set(every)) == len(every)
    for _ in range(2000):
        parts = [r.choice([r.choice(every).upper(), r.choice(every), r.choice(every)[:-1], "kalo", "é", "7"]) for _ in range(r.randint(0, 6))]
        url = "".join(p + r.choice(["", "-", "/", ".", "_"]) for p in parts)
        expected = {t for t in every if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", url.lower())}
        strict, soft = url_filter.suspicious_terms(url, url_filter.STRICT_TERMS, url_filter.SOFT_TERMS)
        assert strict | soft == expected and strict <= set(url_filter.STRICT_TERMS), url


def test_extra_columns_do_not_clash(spark):
    rows = spark.createDataFrame([("kalo", 1, 2)], "text string, r int, lang int")
    assert rows.where(licenses.find_licenses()("text")["licenses"].isNotNull()).columns == ["text", "r", "lang"]
    assert rows.select(F.col("r"), url_filter.judge_url()("text").alias("x")).count() == 1
