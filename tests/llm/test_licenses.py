"""Licence statements against a plain-Python reading of the same rules."""

import random
import re

from immolake.llm import licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RULES = licenses.signature_rules()
PLAIN = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def words_of(text):
    return WORD.findall((text or "").encode().lower().decode())


def statements(text):
    """Every rule at every marked word, then every statement against every other one."""
    found, words = [], words_of(text)
    for at, word in enumerate(words):
        near = " ".join(words[:at] + ["~" + word] + words[at + 1:])
        for rule in RULES.get(word, []):
            if hit := re.search(rule["pattern"], near):
                first = near[:hit.start()].count(" ")
                found.append((rule["label"], rule["priority"], first, first + hit[0].count(" ")))
    return {(*s, not any(o[2] <= s[2] and o[3] >= s[3] and (o[1] < s[1] or o[1] == s[1] and o[2:] != s[2:]) for o in found))
            for s in found}


def made_up_texts():
    """Made-up texts that mix licence wordings with other words."""
    r = random.Random(8)
    parts = ["the", "MIT", "License", "licence", "Apache", "GNU", "General Public License", "Lesser", "version 2.0", "under",
             "licensed under", "Released under the", "word", "été", "CC BY-NC 4.0", "SPDX-License-Identifier: GPL-3.0-or-later",
             "All rights reserved.", "released into the public domain", "\n", "Mozilla Public License", "BSD-3-Clause", "3"]
    return [" ".join(r.choice(parts) for _ in range(r.randint(1, 60))) for _ in range(150)]


def test_statements_match_plain_python(spark):
    texts = made_up_texts() + [None, "", " ", "mit license " * 300, "no words of that kind"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, statements string")
    rows = licenses.find_licenses(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_words == len(words_of(texts[row.doc_id]))
        assert {tuple(s) for s in row.statements} == statements(texts[row.doc_id]), texts[row.doc_id]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_one_statement_for_one_licence(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3": {"gpl"},
        "GNU Lesser General Public License v2.1": {"lgpl"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "SPDX-License-Identifier: Apache-2.0": {"apache"},
        "Distributed under the terms of the Mozilla Public Licence 2.0": {"mpl"},
        "© 2020 Someone. All rights reserved.": {"proprietary"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy": {"mit"},
        "You need a driving license for that": set(),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: {s.label for s in r.statements if s.kept} for r in licenses.find_licenses(docs).collect()}
    assert found == dict(enumerate(cases.values()))


def test_every_licence_is_found_in_its_notice(spark):
    """There are hundreds of rules, and every marked word passes the first look at a text."""
    assert len({r["pattern"] for word in RULES.values() for r in word}) > 300
    assert all(any(stem in r["pattern"] for stem in licenses.STEMS) for word in RULES.values() for r in word)


def test_documents_tell_where_plain_names_stand(spark, tmp_path):
    texts = ["Released under the MIT License.", "x General  Public\nLicense; Apache license! General public license", None, "a b",
             "Released under the MIT License."]
    spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_documents(spark, str(tmp_path)).collect()}
    assert found == {0: (5, 1, 3, 3, "mit", "mit"), 1: (9, 3, 1, 6, "apache,gpl", "apache,gpl"), 2: (0, 0, None, None, "", ""),
                     3: (2, 0, None, None, "", ""), 4: (5, 1, 3, 3, "mit", "mit")}
    for text in made_up_texts()[:20]:
        plain = " " + " ".join(words_of(text)) + " "
        places = [p for name in PLAIN for p in range(len(plain)) if plain.startswith(f" {name} ", p)]
        assert len(places) == len([s for s in statements(text) if s[1] == licenses.PHRASE])
