"""Hard negatives against a comparison of all pairs, on made-up vectors with ties and odd rows."""

import math

import numpy as np
import pytest

from petroframe.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, size string, block string"


def expected(rows, every, n_positive, n_negative):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)}

    def best(anchor, fits):
        own = usable[anchor][1]
        scored = [(sum(a * b for a, b in zip(own, v)), i) for i, (label, v) in usable.items() if i != anchor and len(v) == len(own) and fits(label)]
        return sorted(scored, key=lambda s: (-s[0], s[1]))

    out = []
    for anchor in (i for i in usable if i % every == 0):
        label = usable[anchor][0]
        others = best(anchor, lambda x: x != label)
        for positive_score, positive in best(anchor, lambda x: x == label)[:n_positive]:
            hard = [s for s in others if 30 * positive_score <= 100 * s[0] <= 90 * positive_score][:n_negative]
            out += [(anchor, positive, rank, i, positive_score, score) for rank, (score, i) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "anchor_block", "read"), [(8192, 4096, 32), (40, 7, 2)])
def test_hard_negatives(spark, monkeypatch, block, anchor_block, read):
    for name, value in (("BLOCK", block), ("ANCHOR_BLOCK", anchor_block), ("FIRST_READ", read)):
        monkeypatch.setattr(negatives, name, value)
    pick = np.random.default_rng(5)
    centres = pick.standard_normal((6, 8))
    x = (centres[pick.integers(0, 6, 260)] + 0.6 * pick.standard_normal((260, 8))).round(1).astype(np.float32)
    x[50:60], x[100] = x[7], 0  # copies and a vector of zeros
    labels = pick.integers(0, 4, 260).tolist()
    rows = [(k, v, label) for k, (v, label) in enumerate(zip(x.tolist(), labels, strict=True))]
    rows += [(300, None, 1), (310, [1.0] * 8, None), (320, [float("nan")] * 8, 1), (330, [None] * 8, 2), (340, [], 1), (350, [1.0, 2.0], 1),
             (351, [1.0, 1.5], 1), (352, [0.5, 1.0], 2), (None, [1.0] * 8, 1), rows[20], (-10, x[3].tolist(), 0)]
    table = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)
    found = negatives.hard_negatives(table.repartition(3), 10, 4, 6)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 4, 6)


def test_reading_stops_early():
    pick = np.random.default_rng(2)
    x = np.floor(pick.standard_normal((5000, 4)) * 256)
    lists = negatives.SortedLists(x)
    rows, scores = lists.scores(x[3], lambda rows, scores, bound: bound < np.partition(scores, -10)[-10])
    assert len(rows) < 4000
    assert sorted(scores)[-10:] == sorted(x @ x[3])[-10:]


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
