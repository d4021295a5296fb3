"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
from pyspark.sql import functions as F

from immolake.llm import hard_negatives


def brute_force(rows, every):
    known = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows}
    out = set()
    for a, (va, la) in known.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(va, v)) for i, (v, _) in known.items()}
        order = sorted((i for i in known if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if known[i][1] == la][:5]:
            fit = [i for i in order if known[i][1] != la and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out |= {(a, p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(fit)}
    return out


def made_up_vectors(n=900, size=6):
    """Made-up vectors around a few centres, with copies and coarse components, so that many scores tie."""
    r = np.random.default_rng(6)
    centres = r.normal(size=(9, size))
    rows = np.round(centres[r.integers(0, 9, n)] + r.normal(size=(n, size)) * 0.3, 1)
    rows[50:80] = rows[20]
    return [(i, v.tolist(), int(r.integers(0, 4))) for i, v in enumerate(rows)]


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "FIT_ROWS", 500)
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 150)
    rows = made_up_vectors()
    odd = [(1000, None, 1), (1007, [1.0] * 6, None), (1020, [None] * 6, 1), (1040, [float("inf")] * 6, 1), rows[20]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, rank string")
    found = [tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % 20 == 0).collect()]
    want = brute_force(rows, 20)
    assert len(want) > 300 and len(found) == len(want) and set(found) == want
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).collect() == []


def test_tree_leaves_out_only_what_misses_the_window():
    rows = np.floor(np.array([v for _, v, _ in made_up_vectors(3000)]) * 256)
    tree = hard_negatives.grow(rows[:1000], 40_000)
    leaf = hard_negatives.descend(tree, rows, measure=True)
    scores = rows[:60] @ rows.T
    for low, high in ((np.quantile(scores, q), np.quantile(scores, p)) for q, p in ((0.99, 1), (0.5, 0.51), (0, 0.01))):
        reached = hard_negatives.reachable(tree, rows[:60], np.full(60, low), np.full(60, high))
        anchor, row = np.nonzero((scores >= low) & (scores <= high))
        assert reached[anchor, leaf[row]].all() and not reached.all()
