"""Near-duplicate documents, vectors and lines, and benchmark passages, against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from immolake.llm import decontaminate, line_dedup, similar_documents, similar_vectors
from immolake.llm.common import Scratch, connected_components


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def made_up_texts(n=60, words=80):
    """Made-up documents: random word rows and copies of them with a few words changed."""
    r = random.Random(7)
    texts = []
    for k in range(n):
        row = r.choice(texts).split() if texts and k % 3 else [f"w{r.randrange(4000)}" for _ in range(words)]
        for _ in range(r.choice([0, 0, 1, 2, 6])):
            row[r.randrange(len(row))] = f"w{r.randrange(4000)}"
        texts.append(" ".join(row))
    return texts + ["", " ", "two words", "Two  WORDS"]


def test_components_of_chains_and_hubs(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = connected_components(Scratch(spark, "t"), spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (0, texts[0], "x")],
                                 "doc_id long, text string, component_id string")
    sets = {}
    for i, t in enumerate(texts):
        w = t.lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    want = components(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * max(1, len(sets[a] | sets[b])))
    found = similar_documents.near_duplicates(docs, words=3, percent=85).collect()
    assert len(found) == len(texts) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), want[i]) for i in sets} | {900: (0, 900)}


def test_vectors_match_all_pairs(spark):
    r = np.random.default_rng(3)
    rows = r.normal(size=(80, 16))
    rows[40:] = rows[:40] + r.normal(size=(40, 16)) * 0.25
    rows[5] = rows[6] = rows[7] * 3
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.9
    np.fill_diagonal(alike, False)
    want = components(range(80), lambda a, b: alike[a, b])
    odd = [(100, None), (101, [0.0] * 16), (102, [None] * 16), (103, [float("nan")] * 16), (104, [])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    found = {x.vec_id: (x.n_links, x.component_id) for x in similar_vectors.similar_vectors(frame).collect()}
    assert found == {i: (int(alike[i].sum()), want[i]) for i in range(80)} | {i: (0, i) for i, _ in odd}


def test_quantised_products_lose_no_pair():
    r = np.random.default_rng(1)
    a = r.normal(size=(300, 24))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    cosine = a @ a.T
    for threshold in (0.3, 0.6, float(np.sort(cosine, axis=None)[-400])):
        i, j = similar_vectors.linked_pairs(a, a, threshold)
        assert {*zip(i.tolist(), j.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(
            np.einsum("ik,jk->ij", a, a) >= threshold)))} or abs(cosine - threshold).min() < 1e-15


def test_passages_cover_their_words(spark):
    items = spark.createDataFrame([(1, "the quick fox"), (2, "fox"), (3, "a b c d e f g h i j k"), (4, None), (5, ""),
                                   (6, "A-b c")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "The QUICK fox jumps fox"), (2, "x a b c d e f g h i j"), (3, None), (4, ""),
                                  (5, "a b c"), (5, "a b c")], "doc_id long, text string")
    found = decontaminate.find_passages(docs, items).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r.item_ids))) for r in found) == [
        (1, 5, 4, (1, 2)), (2, 11, 10, (3, 6)), (3, 0, 0, ()), (4, 0, 0, ()), (5, 3, 3, (6,)), (5, 3, 3, (6,))]
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0


def test_alike_lines_keep_the_first(spark):
    line = "a quick brown fox jumps over the lazy dog every single day of the long warm summer week"
    docs = spark.createDataFrame([(1, f"{line}\nhello", 0), (2, f"hello\n{line.upper()}!", 0), (3, None, 0), (4, "", 0),
                                  (None, line, 0)], "doc_id long, text string, n_lines int")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (f"{line}\nhello", 2, 0), 2: ("hello", 2, 1), 3: (None, 0, 0), 4: ("", 1, 0), None: (line, 1, 0)}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_alike_lines_match_all_pairs(spark):
    """Made-up lines: families of copies with a word changed, one of them larger than a small band."""
    r = random.Random(5)
    lines = []
    for size in [40] + [r.choice([1, 2, 3, 5]) for _ in range(40)]:
        row = [f"word{r.randrange(5000)}" for _ in range(40)]
        for _ in range(size):
            copy = list(row)
            copy[r.randrange(40)] = f"word{r.randrange(5000)}"
            lines.append(" ".join(copy))

    def shingles(line):
        starts = [k for k in range(len(line)) if k == 0 or line[k - 1] == " "]
        return {line[k:k + line_dedup.SHINGLE] for k in starts}

    sets = [shingles(x) for x in lines]
    want = components(range(len(lines)), lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {x.doc_id: x.n_dropped for x in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {k: int(want[k] != k) for k in want}


def test_vectors_meet_in_many_blocks_without_copies(spark, monkeypatch):
    """Made-up vectors around a few centres, some of them with fewer components; blocks aren't shuffled to meet."""
    monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(similar_vectors, "HELD_ROWS", 10)
    plans, pair = [], similar_vectors.block_pairs

    def pairs(packed):
        out = pair(packed)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(similar_vectors, "block_pairs", pairs)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[k % 12] + rng.normal(size=8) * 0.25)[:8 if k % 5 else 6] for k in range(200)]
    units = [v / np.linalg.norm(v) for v in vectors]

    def linked(a, b):
        return a != b and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.9

    want = components(range(200), linked)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = {x.vec_id: (x.n_links, x.component_id) for x in similar_vectors.similar_vectors(frame).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {k: (sum(linked(k, o) for o in range(200)), want[k]) for k in range(200)}
    assert "CartesianProduct" in plans[0] and "Exchange" not in plans[0]


def test_parities_rule_out_no_alike_lines(spark):
    """Made-up sets of hashes, each beside one with a few elements exchanged."""
    r = random.Random(8)
    rows = []
    for _ in range(500):
        one = [r.randrange(-2**31, 2**31) for _ in range(r.randint(1, 120))]
        kept = one[r.randint(0, len(one) // 5):]
        rows.append((one, kept + [r.randrange(-2**31, 2**31) for _ in range(r.randint(0, len(one) // 5))]))
    rows += [(rows[k][0], rows[k + 1][0]) for k in range(400)]
    sets = spark.createDataFrame(rows, "a array<int>, b array<int>")
    a, b = F.col("a"), F.col("b")
    seen = sets.select(line_dedup.alike(a, b).alias("alike"), line_dedup.may_be_alike(
        line_dedup.parities(a), line_dedup.parities(b), F.size(a), F.size(b)).alias("may")).collect()
    assert sum(x.alike for x in seen) > 100 and all(x.may for x in seen if x.alike)
    assert sum(x.may for x in seen[500:]) < 20


def test_pairs_that_share_a_passage_are_all_found(spark):
    """Made-up lines: a long passage common to all, own words, and one near copy of each."""
    r = random.Random(11)
    passage = [f"common{k}" for k in range(50)]
    lines = []
    for _ in range(400):
        own = [f"own{r.randrange(10**6)}" for _ in range(20)]
        lines += [" ".join(passage + own), " ".join(passage + own[:-1] + ["other"])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {x.doc_id: x.n_dropped for x in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {k: k % 2 for k in range(len(lines))}


def test_large_groups_are_joined_through_any_line(spark):
    """Made-up lines: each drifts from the one before, so that only neighbours are alike, and all share rare words."""
    row = [f"start{k}" for k in range(30)]
    lines = []
    for k in range(60):
        row[k % 24] = f"step{k // 24}x{k % 24}"
        lines.append(" ".join(row))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert sum(x.n_dropped for x in line_dedup.drop_repeated_lines(docs).collect()) == len(lines) - 1


def test_each_line_of_a_large_group_gives_one_row(spark):
    """Made-up sets: forty alike ones, none of them joined yet, in a group whose first set is unlike them."""
    sets = [(0, list(range(1000, 1020)))] + [(k, [*range(20), 100 + k]) for k in range(1, 41)]
    full = spark.createDataFrame(sets, "set_id long, hashes array<int>")
    keyed = full.select("set_id", F.lit(7).alias("rare"))
    none = spark.createDataFrame([], "node long, component long")
    found = line_dedup._open_links(Scratch(spark, "t"), keyed, full, none, None).collect()
    assert sorted((r.a, r.low, r.high, r.more) for r in found) == [
        (k, 2 if k == 1 else 1, 39 if k == 40 else 40, True) for k in range(1, 41)]
    waiting = spark.createDataFrame([(5,)], "set_id long")
    found = line_dedup._open_links(Scratch(spark, "t"), keyed, full, none, waiting).collect()
    assert [(r.a, r.low, r.high) for r in found] == [(5, 1, 40)]


def test_lines_without_spaces_are_compared(spark):
    """Made-up lines in Chinese, Japanese and Thai, a near copy, a short notice and blank lines."""
    r = random.Random(3)
    long = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(200))
    lines = [long, "この記事は昨日の夕方に書かれたものです。", "ขอบคุณที่อ่านบทความนี้จนจบ", "版权所有，保留所有权利", "All rights reserved."]
    other = long[:100] + "一" + long[101:]
    blank = ["\t" * 20, " " * 20, "\u3000" * 20, "", "Menu"]
    docs = spark.createDataFrame([(1, "\n".join(lines + blank)), (2, "\n".join([other] + lines[1:] + blank)),
                                  (3, long[:50] + long[150:])], "doc_id long, text string")
    found = {x.doc_id: (x.n_dropped, x.text) for x in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (0, "\n".join(lines + blank)), 2: (5, "\n".join(blank)), 3: (0, long[:50] + long[150:])}
