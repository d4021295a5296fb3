"""Licence statements in texts, found by ordered signature rules.

A rule is a regular expression over the words of a text, a label and a priority.
One word of each expression is marked with ``~``: rules are only tried where that
word stands, and only if a second word that they need stands near it.  Statements
inside a statement of the same or a higher priority are set aside, so that
"GNU Lesser General Public License" counts as one licence and not as two.  All
steps are column expressions on the row of the text; nothing is shuffled.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import read_table
from immolake.llm.decontaminate import words

# Label, name before the word "license", and short identifier; each starts with a fixed word.
LICENSES = [
    ("mit", "mit", "mit"),
    ("mit-0", "mit no attribution", "mit 0"),
    ("apache", "apache(?: software)?", "apache(?: [12] [01])?"),
    ("gpl", "general public", "gpl(?: ?v?[123])?(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser general public", "lgpl(?: ?v?[23])?(?: [01])?(?: only| or later)?"),
    ("lgpl", "library general public", "lgpl 2 0"),
    ("agpl", "affero general public", "agpl(?: ?v?[13])?(?: 0)?(?: only| or later)?"),
    ("gfdl", "free documentation", "gfdl(?: 1 [123])?"),
    ("bsd", "bsd(?: style)?", "bsd"),
    ("bsd-2-clause", "(?:simplified|2 clause) bsd", "bsd 2 clause"),
    ("bsd-3-clause", "(?:new|revised|modified|3 clause) bsd", "bsd 3 clause"),
    ("bsd-4-clause", "(?:original|4 clause) bsd", "bsd 4 clause"),
    ("0bsd", "zero clause bsd", "0bsd"),
    ("isc", "isc", "isc"),
    ("mpl", "mozilla public", "mpl(?: [12] [01])?"),
    ("epl", "eclipse public", "epl(?: [12] 0)?"),
    ("edl", "eclipse distribution", "edl(?: 1 0)?"),
    ("eupl", "european union public", "eupl(?: 1 [012])?"),
    ("cddl", "common development and distribution", "cddl(?: 1 [01])?"),
    ("cpl", "common public", "cpl(?: 1 0)?"),
    ("cpal", "common public attribution", "cpal(?: 1 0)?"),
    ("artistic", "artistic", "artistic(?: [12] 0)?"),
    ("boost", "boost software", "bsl 1 0"),
    ("busl", "business source", "busl 1 1"),
    ("sspl", "server side public", "sspl(?: 1 0)?"),
    ("elastic", "elastic", "elastic 2 0"),
    ("zlib", "zlib(?: libpng)?", "zlib"),
    ("libpng", "png reference library", "libpng(?: 2 0)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("python", "python software foundation", "psf(?: 2 0)?"),
    ("php", "php", "php(?: 3 0[01]?)?"),
    ("ruby", "ruby", "ruby"),
    ("w3c", "w3c software(?: and document)?", "w3c"),
    ("ncsa", "university of illinois ncsa open source", "ncsa"),
    ("openssl", "openssl", "openssl"),
    ("unicode", "unicode", "unicode(?: 3 0)?"),
    ("wtfpl", "do what the fuck you want to public", "wtfpl"),
    ("ofl", "open font", "ofl(?: 1 [01])?"),
    ("ofl", "sil open font", "sil ofl"),
    ("osl", "open software", "osl(?: [123] [01])?"),
    ("afl", "academic free", "afl(?: [123] [012])?"),
    ("odbl", "open database", "odbl(?: 1 0)?"),
    ("odc-by", "open data commons attribution", "odc by"),
    ("pddl", "public domain dedication and", "pddl"),
    ("mulan", "mulan permissive software", "mulanpsl 2 0"),
    ("ms-pl", "microsoft public", "ms pl"),
    ("ms-rl", "microsoft reciprocal", "ms rl"),
    ("cecill", "cecill(?: free software)?", "cecill(?: [12] [01])?"),
    ("openrail", "responsible ai", "openrail(?: m)?"),
    ("llama", "llama(?: \\d)?(?: community)?", "llama(?: ?\\d)?"),
    ("cc0", "creative commons zero", "cc0(?: 1 0)?"),
    ("cc-by", "creative commons attribution", "cc by(?: \\d \\d)?"),
    ("cc-by-sa", "creative commons attribution share ?alike", "cc by sa(?: \\d \\d)?"),
    ("cc-by-nc", "creative commons attribution non ?commercial", "cc by nc(?: \\d \\d)?"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s", "cc by nd(?: \\d \\d)?"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", "cc by nc sa(?: \\d \\d)?"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd(?: \\d \\d)?"),
]
NOTICE, NAME, PHRASE = 1, 2, 3
# Priority and form of the statements that can be made about each licence.
VERSION = r"(?: (?:version |v)?\d+(?: \d+)?)?"
FORMS = [
    (NOTICE, "~licensed under (?:a |an |the )?(?:terms of )?(?:the )?(?:gnu )?{name} license" + VERSION),
    (NOTICE, "~licensed under (?:the )?(?:gnu )?{id}"),
    (NOTICE, "(?:released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?{name} ~license" + VERSION),
    (NOTICE, "spdx ~license identifier {id}"),
    (NAME, "(?:the )?(?:gnu )?{name} ~license" + VERSION),
    (NAME, "~license (?:is )?(?:the )?(?:gnu )?{id}"),
]
# Statements with wordings of their own: priority, label, expression, a word that it needs.
WORDINGS = [
    (PHRASE, "mit", "mit ~license", "mit"),
    (PHRASE, "apache", "apache ~license", "apache"),
    (PHRASE, "gpl", "general public ~license", "general"),
    (NOTICE, "mit", "permission is hereby ~granted free of charge to any person obtaining a copy", "charge"),
    (NOTICE, "isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                    "hereby ~granted", "fee"),
    (NOTICE, "bsd", "redistribution and use in source and ~binary forms with or without modification are permitted", "forms"),
    (NOTICE, "gpl", "redistribute it and or modify it under the terms of the gnu general public ~license", "redistribute"),
    (NOTICE, "public-domain", "(?:released|dedicated|placed) (?:in|into|to) the public ~domain", "public"),
    (NAME, "public-domain", "(?:in|into) the public ~domain", "public"),
    (NAME, "proprietary", "all rights ~reserved", "rights"),
    (NAME, "unlicense", "(?:the )?~unlicense", "unlicense"),
    (NAME, "copyleft", "~copyleft", "copyleft"),
]
# A text without any of these holds no marked word in its place.
STEMS = ["licen", "hereby", "binary", "domain", "reserved", "copyleft"]
SPELLINGS = {"license": "licence", "licensed": "licenced"}
# Words kept before and after a marked word; no statement reaches further.
BEFORE, AFTER = 24, 16
# How far a statement of each priority settles that the text has a licence.
WEIGHTS = {NOTICE: 0.9, NAME: 0.7, PHRASE: 0.5}
RULE = "struct<label:string,priority:int,needs:string,pattern:string>"


def signature_rules() -> dict[str, list[dict]]:
    """The rules by their marked word, in order of priority."""
    rules = list(WORDINGS)
    for label, name, short in LICENSES:
        for priority, form in FORMS:
            fixed = re.search(r"[a-z0-9]+", name if "{name}" in form else short)[0]
            if name.startswith("(?:") and "{name}" in form:
                fixed = name.rpartition(" ")[2]
            rules.append((priority, label, form.replace("{name}", name).replace("{id}", short), fixed))
    by_word: dict[str, list[dict]] = {}
    for priority, label, pattern, needs in sorted(rules, key=lambda r: r[0]):
        marked = re.search("~([a-z]+)", pattern)[1]
        spellings = [marked]
        if marked in SPELLINGS and priority != PHRASE:
            spellings.append(SPELLINGS[marked])
            pattern = re.sub(r"\blicens(?=ed?\b)", "licen[sc]", pattern)
        for word in spellings:
            by_word.setdefault(word, []).append(
                {"label": label, "priority": priority, "needs": needs, "pattern": f"(?<![^ ]){pattern}(?![^ ])"})
    return by_word


def _at_place(all_words: Column, place: Column, rules: Column) -> Column:
    """The statements around the marked word at ``place``: their label, priority, first and last word."""
    first = F.greatest(place - BEFORE, F.lit(0))
    near = F.concat_ws(" ", F.slice(all_words, first + 1, place - first), F.concat(F.lit("~"), F.get(all_words, place)),
                       F.slice(all_words, place + 2, F.lit(AFTER)))

    def tried(text: Column) -> Column:
        hits = F.transform(F.filter(F.element_at(rules, F.get(all_words, place)), lambda r: F.contains(text, r["needs"])),
                           lambda r: F.struct(r["label"].alias("label"), r["priority"].alias("priority"),
                                              F.regexp_substr(text, r["pattern"]).alias("hit")))
        return F.transform(F.filter(hits, lambda h: h["hit"].isNotNull()), lambda h: F.struct(
            h["label"].alias("label"), h["priority"].alias("priority"),
            (place + 1 - F.size(F.split(F.substring_index(h["hit"], "~", 1), " "))).alias("first"),
            (place - F.size(F.split(F.substring_index(h["hit"], "~", 1), " ")) + F.size(F.split(h["hit"], " "))).alias("last")))

    return F.flatten(F.transform(F.array(near), tried))


def _settle(places: Column) -> Column:
    """All statements of ``places`` (one array for each marked word, in order), with ``kept`` for those that count.

    A statement that holds another reaches over the marked words of both, so only
    places within the reach of a statement are looked at.
    """
    reach = BEFORE + AFTER

    def outdone(one: Column, other: Column) -> Column:
        inside = (other["first"] <= one["first"]) & (other["last"] >= one["last"])
        longer = (other["first"] < one["first"]) | (other["last"] > one["last"])
        return inside & ((other["priority"] < one["priority"]) | ((other["priority"] == one["priority"]) & longer))

    def at(here: Column, i: Column) -> Column:
        around = F.flatten(F.slice(places, F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)))
        return F.flatten(F.transform(F.array(around), lambda near: F.transform(here, lambda one: F.struct(
            one["label"].alias("label"), one["priority"].alias("priority"), one["first"].alias("first"),
            one["last"].alias("last"), (~F.exists(near, lambda other: outdone(one, other))).alias("kept")))))

    return F.flatten(F.transform(places, at))


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, statements) for every row of ``docs``.

    ``statements`` lists each licence statement of the text: label, priority, its
    first and last word (from 0), and whether it is ``kept`` or lies inside another
    one of the same or a higher priority.  Null and empty texts have no words and no
    statements.  Repeated rows get the same answer; rows without a doc_id are
    answered too.  Other columns are ignored.
    """
    by_word = signature_rules()
    rules = F.from_json(F.lit(json.dumps(by_word)), f"map<string,array<{RULE}>>")
    small = F.lower("text")
    might = small.contains(STEMS[0])
    for stem in STEMS[1:]:
        might = might | small.contains(stem)
    none = F.array().cast("array<struct<label:string,priority:int,first:int,last:int,kept:boolean>>")

    def found(all_words: Column) -> Column:
        marked = F.filter(F.transform(all_words, lambda w, i: F.when(w.isin(list(by_word)), i)), lambda i: i.isNotNull())
        hits = F.filter(F.transform(marked, lambda i: _at_place(all_words, i, rules)), lambda h: F.size(h) > 0)
        return F.flatten(F.transform(F.array(hits), _settle))

    both = F.transform(F.array(words(F.col("text"))), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.when(might, found(w)).otherwise(none).alias("statements")))[0]
    return docs.select("doc_id", both.alias("s")).select("doc_id", "s.n_words", "s.statements")


def certainty(statements: Column) -> Column:
    """How far the kept statements settle that the text has a licence, from 0 to 1."""
    kept = F.filter(statements, lambda s: s["kept"])
    doubt = F.aggregate(kept, F.lit(1.0), lambda left, s: left * F.when(s["priority"] == NOTICE, 1 - WEIGHTS[NOTICE]).when(
        s["priority"] == NAME, 1 - WEIGHTS[NAME]).otherwise(1 - WEIGHTS[PHRASE]))
    return 1 - doubt


def _labels(statements: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(statements, lambda s: s["label"]))), ",")


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in each document, and where the plain names of the three commonest ones stand."""
    found = find_licenses(read_table(spark, sf_dir, "documents"))
    plain = F.filter("statements", lambda s: s["priority"] == PHRASE)
    starts = F.transform(plain, lambda s: s["first"])
    return found.select(
        "doc_id", "n_words", F.size(plain).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), _labels(plain).alias("base_labels"),
        _labels(F.filter("statements", lambda s: s["kept"] | (s["priority"] == PHRASE))).alias("labels"),
        certainty(F.col("statements")).alias("score"))
