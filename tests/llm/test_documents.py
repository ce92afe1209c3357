"""Operators on texts, compared with plain Python versions on rows made up for these tests."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations
from random import Random

import pytest

from sylvan.llm.jaccard_join import near_duplicates
from sylvan.llm.language_id import identify_language, learn_languages
from sylvan.llm.licenses import HINTS, RULES, SENTENCES, find_licenses
from sylvan.llm.quality import quality_rules
from sylvan.llm.substring_dedup import without_repeats

SCHEMA = "doc_id long, text string, lang string, quality string, repeats string, component_id long"


def table(spark, texts, first=0):
    """Documents with clashing extra columns, dealt over several partitions."""
    rows = [(first + k, text, "en", "x", "y", 7) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, ties, and odd ones."""
    draw = Random(5)
    vocabulary = [f"w{k}é" if k % 9 == 0 else f"W{k}" for k in range(400)]
    fresh = lambda n: " ".join(draw.choices(vocabulary, k=n))
    base, passage = fresh(120), fresh(60)
    out = [None, "", " \n\t ", "one", "One", "two words", "a b c", "A B  c", "a b c d", base, base, base.upper()]
    for _ in range(40):  # near copies of one text, some linked only through others
        changed = base.split()
        for _ in range(draw.randint(1, 4)):
            changed[draw.randrange(120)] = draw.choice(vocabulary)
        out.append(" ".join(changed))
    out += [f"{fresh(20)}\n{passage}\n{fresh(draw.randint(0, 30))}" for _ in range(12)]
    out += [fresh(300), "z " * 500, "x" * 200_000, fresh(9000), "line\nline\nline", "# * | <b>"]
    return out


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        own = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = words(own)
        sets.append(set(zip(*[own[k:] for k in range(4)], strict=False)) if len(own) >= 4 else {tuple(own)} - {()})
    root, links = list(range(len(sets))), Counter()

    def top(x):
        return x if root[x] == x else top(root[x])

    for x, y in combinations(range(len(sets)), 2):
        if sets[x] and 100 * len(sets[x] & sets[y]) >= 85 * len(sets[x] | sets[y]):
            links[x] += 1
            links[y] += 1
            x, y = sorted((top(x), top(y)))
            root[y] = x
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {k: (len(s), top(k), links[k]) for k, s in enumerate(sets)}


def test_near_duplicates_in_a_group_of_several_blocks(spark):
    draw = Random(2)
    base = [f"k{k}" for k in range(60)]
    texts = [" ".join([*base[:k], f"n{draw.random()}", *base[k + 1 :]]) for k in (draw.choice((0, 59)) for _ in range(250))]
    groups = near_duplicates(table(spark, texts)).groupBy("component_id").count().collect()
    assert sum(r["count"] for r in groups) == 250
    assert [(r.component_id, r["count"]) for r in groups] == [(0, 250)]


def test_rows_that_repeat_an_id_are_one_document(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(1, 2, 1), (2, 2, 1)]


def test_quality_measures_match_plain_counts(spark, texts):
    found = {r.doc_id: r.quality for r in quality_rules(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        own, text = words(text), text or ""
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        again = {j for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if words(x)]
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        q = found[k]
        assert (q.n_words, q.word_chars, q.n_symbols) == (len(own), sum(map(len, own)), symbols)
        assert (q.n_dup_lines, q.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert q.base_failed == (len(own) < 50 or len(again) * 2 > len(own))
    assert found[9].kept and not found[0].kept and not found[texts.index("z " * 500)].kept


def test_repeated_runs_of_words_fail_the_rules(spark):
    fresh = [f"a{k}" for k in range(100)]
    loop = " ".join(fresh[:40] + [w for k in range(6) for w in (*fresh[40:50], f"b{k}")])
    kept = {r.doc_id: r.quality.kept for r in quality_rules(table(spark, [" ".join(fresh), loop])).collect()}
    assert kept == {0: True, 1: False}


def test_a_quarter_in_repeats_fails_and_a_repeated_short_line_stays(spark):
    fresh = [f"a{k}" for k in range(400)]
    quarter = " ".join(fresh[:300] + fresh[100:200])
    short_line = "\n".join(" ".join(fresh[k : k + 40]) + "\nread more" for k in range(0, 400, 40))
    found = {r.doc_id: r.quality for r in quality_rules(table(spark, [" ".join(fresh), quarter, short_line])).collect()}
    assert [found[k].kept for k in range(3)] == [True, False, True]
    assert not found[1].base_failed and 20 < found[1].repeated_percent < 30


def expected_cuts(texts, window=50):
    """Per text, which words lie in a window that starts in an earlier text too."""
    seen, out = {}, []
    for k, text in enumerate(texts):
        own, gone = words(text), set()
        starts = [tuple(own[i : i + window]) for i in range(len(own) - window + 1)]
        for i, run in enumerate(starts):
            if seen.setdefault(run, k) < k:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        out.append((len(own), len(gone), sha256(kept.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("partitions", [8, 400])
def test_repeated_passages_match_all_windows(spark, texts, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # many: frequent passages are dealt out singly
    try:
        docs = table(spark, texts)
        found = {r.doc_id: r for r in without_repeats(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for k, expected in enumerate(expected_cuts(texts)):
        assert tuple(found[k].repeats) == expected
        assert sha256(" ".join(words(found[k].text)).encode()).hexdigest() == expected[2]
        if not expected[1]:
            assert found[k].text == texts[k]


def test_language_on_held_out_texts(spark):
    draw = Random(3)
    syllables = {"aa": ["ka", "to", "mi", "ré"], "bb": ["sch", "ung", "er", "ä"]}  # two invented languages
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(8))
    rows = [(k, text(lang), lang) for k in range(200) for lang in syllables]
    learnt = spark.createDataFrame(rows[:200], "doc_id long, text string, lang string")
    model = learn_languages(learnt)
    judged = identify_language(spark.createDataFrame(rows[200:], learnt.schema), model)
    assert judged.where("language.lang_pred = lang AND language.score BETWEEN 0.5 AND 1").count() >= 196
    odd = spark.createDataFrame([(0, None, None), (1, "", None), (2, "12 ?!", None), (3, "日本", None), (4, "x" * 300_000, None)], learnt.schema)
    found = {r.doc_id: r.language for r in identify_language(odd, model).collect()}
    assert [found[k].lang_pred for k in range(3)] == ["und"] * 3 and {found[3].lang_pred, found[4].lang_pred} <= {"aa", "bb"}
    assert identify_language(odd, learn_languages(learnt.limit(0))).where("language.lang_pred <> 'und'").count() == 0


def test_close_languages_among_many_scripts(spark):
    draw = Random(4)
    # invented languages: the first two have the same pairs of letters and differ in longer strings only
    words_of = {"aa": ["abc", "dbe"], "bb": ["abe", "dbc"]}
    for k in range(6):
        words_of[f"other{k}"] = ["".join(map(chr, draw.choices([*range(97, 123), *range(0xC0, 0x7B0), *range(0x4E00, 0x9FA0)], k=4))) for _ in range(300)]
    rows = [(" ".join(draw.choices(own, k=12)), lang) for lang, own in words_of.items() for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert identify_language(docs, learn_languages(docs)).where("language.lang_pred <> lang").count() == 0


def test_licenses_by_their_sentences(spark):
    bsd = [SENTENCES[k] for k in ("bsd_grant", "bsd_source", "bsd_binary")]
    texts = [
        None, "", "Nothing here.", "Some words.\nReleased under the MIT license.\nMore words",
        " ".join(bsd), "\n".join([*bsd, SENTENCES["bsd_names"]]).replace("source and", "source\nand"),
        " ".join(bsd[::-1]), f"{SENTENCES['gpl_3_named']} {SENTENCES['cc_by_nc_named']}",
    ]
    found = {r.doc_id: r.licenses for r in find_licenses(table(spark, texts)).collect()}
    assert [found[k] for k in range(8)] == [[], [], [], ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], [], ["GPL-3.0", "CC-BY-NC-4.0"]]


#: Licence texts in their usual layouts; names and years are made up for the tests.
BSD_FILE = """\
Copyright (c) 2020, Example University
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

(2) Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the Example University nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_NOTICE = """\
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
MIT_FILE = """\
Copyright (c) 2020 Example Author
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "dnl ", "    ", "> "])
def test_licenses_in_their_usual_layouts(spark, mark):
    texts = [BSD_FILE, BSD_FILE + BSD_NAMES, GPL_NOTICE, MIT_FILE, "A tool\nReleased under the MIT License\nMore", "It is not released under the MIT License."]
    laid_out = [re.sub("^", lambda _: mark, text, flags=re.M) for text in texts]
    found = {r.doc_id: r.licenses for r in find_licenses(table(spark, laid_out + [x.replace("\n", "\r\n") for x in laid_out])).collect()}
    assert [found[k] for k in range(12)] == [["BSD-2-Clause"], ["BSD-3-Clause"], ["GPL-3.0-or-later"], ["MIT"], ["MIT"], []] * 2


def test_licenses_by_notices(spark):
    cases = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["MIT", "Apache-2.0"]),
        ("// SPDX-License-Identifier: (MIT OR Apache-2.0)", ["MIT", "Apache-2.0"]),
        ("# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: LGPL-2.1+", ["LGPL-2.1-or-later"]),
        ("/* SPDX-License-Identifier: GPL-3.0-or-later */", ["GPL-3.0-or-later"]),
        ("## License\n\nBSD 3-Clause", ["BSD-3-Clause"]),
        ('{"name": "tool",\n "license": "ISC"}', ["ISC"]),
        ("It is released under the GNU GPLv3.", ["GPL-3.0"]),
        ("Distributed under the terms of the GNU Affero General Public License v3.0.", ["AGPL-3.0"]),
        (GPL_NOTICE.replace("version 3", "version 2"), ["GPL-2.0-or-later"]),
        (GPL_NOTICE.replace("General", "Lesser General").replace("version 3", "version 2.1"), ["LGPL-2.1-or-later"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy", ["MPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("To the extent possible under law, Example Author has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
        ("This article is distributed under the terms of the Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike License 3.0.", ["CC-BY-SA-3.0"]),
        ("Copyright (C) <year> <name of author>\n\n" + GPL_NOTICE, []),
        ("Sold under licence. Drivers need a license. It is not licensed under the MIT License.", []),
    ]
    found = {r.doc_id: r.licenses for r in find_licenses(table(spark, [text for text, _ in cases])).collect()}
    assert [(text, found[k]) for k, (text, _) in enumerate(cases)] == cases


def test_licenses_in_random_mixtures_of_sentences(spark):
    draw = Random(6)
    plain = {k: re.sub("[<>]", "", v) for k, v in SENTENCES.items() if k.startswith(("bsd_", "mit_")) and not k.endswith("_named")}
    mixtures = [draw.choices([*plain, None], k=draw.randint(1, 12)) for _ in range(150)]
    mixtures += [draw.choice(RULES[:5])[1] * draw.randint(1, 3) + draw.choice(RULES[:5])[1] for _ in range(50)]
    rules = [(name, ids) for name, ids in RULES if set(ids) <= set(plain)]
    expected = []
    for ids in mixtures:
        found, at = [], 0
        while at < len(ids):
            name, size = max(((n, len(r)) for n, r in rules if ids[at : at + len(r)] == r), key=lambda x: x[1], default=(None, 1))
            found += [name] if name and name not in found else []
            at += size
        expected.append(found)
    texts = ["\n".join(plain.get(k, "Some other words stand here.") for k in ids) for ids in mixtures]
    found = {r.doc_id: r.licenses for r in find_licenses(table(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == expected


def test_every_rule_has_a_word_that_texts_are_searched_for():
    for _, ids in RULES:
        assert any(hint in " ".join(SENTENCES[k] for k in ids).lower() for hint in HINTS)


def test_licenses_in_long_texts_and_long_notices(spark):
    texts = [
        "Distributed under the terms and conditions of the MIT.", "word " * 200_000 + "\n" + MIT_FILE, "License: " + "the " * 50_000 + "MIT",
        "licensed under " * 50_000 + "ISC", BSD_FILE + BSD_NAMES.replace("Example University", "Example University and others " * 50), MIT_FILE * 300,
    ]
    found = {r.doc_id: r.licenses for r in find_licenses(table(spark, texts)).collect()}
    assert [found[k] for k in range(6)] == [["MIT"], ["MIT"], ["MIT"], ["ISC"], ["BSD-3-Clause"], ["MIT"]]


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    for result in (near_duplicates(none), quality_rules(none), without_repeats(none), find_licenses(none)):
        assert result.count() == 0
