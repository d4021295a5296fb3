"""Spelling variants against a brute-force comparison of all words."""

import random
from collections import Counter

from immolake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return out


def made_up_words(letters="abé", n=500):
    """Made-up words over few letters, so that many are one edit apart, with ties in their counts."""
    r = random.Random(2)
    words = {"".join(r.choice(letters) for _ in range(r.randint(5, 9))) for _ in range(n)}
    words |= {"x" * 3000, "x" * 3001, "x" * 2999 + "y", "abcde", "bcde"}
    return {w: r.choice([3, 3, 4, 8, 20, 50, 200]) for w in words}


def test_variants_match_brute_force(spark):
    counts = made_up_words()
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    found = [tuple(r) for r in spelling.group_variants(frame).collect()]
    assert len(found) == len(counts) and set(found) == brute_force(counts)


def test_large_halves_are_compared_in_blocks(spark):
    """Made-up words that share their first half, more than one block holds."""
    r = random.Random(4)
    words = {"sameb" + "".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(1500)}
    counts = {w: r.randint(3, 90) for w in words}
    found = {tuple(x) for x in spelling.group_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == brute_force(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Hello HELLO hello été Ünder", "hello, world's worlds", None, "", "ÀBCDE àbcde x " * 3, "漢字 hello1hello"]
    found = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    assert {(r.word, r.n) for r in found} == {("hello", 6), ("Àbcde", 3), ("àbcde", 3)}
    assert spelling.group_variants(spelling.count_words(
        spark.createDataFrame([(None,)], "text string"))).collect() == []


def test_chains_lead_to_their_last_form(spark):
    """Made-up words, each one edit from the next and half as common."""
    words = ["aaaaa" + "b" * k for k in range(9)]
    counts = Counter({w: 3 * 2 ** k for k, w in enumerate(words)})
    found = {r.word: r.root for r in spelling.group_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == dict.fromkeys(words, words[-1])
