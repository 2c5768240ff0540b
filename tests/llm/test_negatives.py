"""Mined hard negatives against a search of all pairs."""

import numpy as np
import pytest

from tidyframe.llm import negatives

ROW = "vec_id long, embedding array<float>, label int"


def _all_pairs(rows, every, positives, most):
    usable = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in usable)
    values = np.array([[*np.floor(256 * np.float32(r[1]).astype(float)), *[0] * (width - len(r[1]))] for r in usable]).astype(np.int64)
    found = []
    for at, (anchor, _, label) in enumerate(usable):
        if anchor % every:
            continue
        scores = values @ values[at]
        order = sorted((k for k in range(len(usable)) if k != at), key=lambda k: (-scores[k], usable[k][0]))
        for positive in [k for k in order if usable[k][2] == label][:positives]:
            own = int(scores[positive])
            fits = [k for k in order if usable[k][2] != label and 30 * own <= 100 * scores[k] <= 90 * own]
            found += [(anchor, usable[positive][0], rank, usable[k][0], own, int(scores[k])) for rank, k in enumerate(fits[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [(1 << 21, 4096), (300, 7)])
def test_negatives_equal_all_pairs(spark, scratch, monkeypatch, size):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", size[0])
    monkeypatch.setattr(negatives, "BUCKET", size[1])
    pick = np.random.default_rng(4)
    lengths = pick.choice([0, 0.1, 1, 40], 400)
    rows = [(k, (pick.normal(size=6) * lengths[k]).tolist(), int(pick.integers(4))) for k in range(400)]
    rows += [(500 + k, rows[40][1], k % 3) for k in range(60)]  # one very common vector
    rows += [(1000, None, 1), (1001, [1.0] * 6, None), (1010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1020, [float("nan")] * 6, 1), (1030, [float("inf")] * 6, 1)]
    rows += [(1040, [1.0, 2.0], 2), (1050, [], 2)]
    table = spark.createDataFrame(rows, ROW).selectExpr("*", "'clash' AS anchor", "0 AS score").repartition(3)
    found = negatives.hard_negatives(table, scratch + "/steps", every=10, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == _all_pairs(rows, 10, 3, 4)


def test_few_and_repeated_vectors(spark, scratch):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (3, [0.5, 0.5], 2)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, ROW), scratch + "/few").collect()
    assert sorted(map(tuple, found)) == [(0, 0, 1, 3, 65536, 32768)] * 2
    assert negatives.hard_negatives(spark.createDataFrame(rows[2:], ROW), scratch + "/one").count() == 0
    assert negatives.hard_negatives(spark.createDataFrame([], ROW), scratch + "/none").count() == 0


def test_narrow_ranges_leave_few_candidates():
    pick = np.random.default_rng(5)
    values = np.floor(256 * pick.normal(size=(4000, 8)))
    block = negatives.buckets(values, np.arange(4000), np.zeros(4000, np.int64), np.arange(4000))[0]
    unit = values[7] / np.linalg.norm(values[7])
    near = block.feasible(unit, np.argsort(-np.abs(unit))[:3], 0.95)
    cosines = (values @ unit) / np.linalg.norm(values, axis=1)
    assert set(block.ids[near]) >= set(np.flatnonzero(cosines >= 0.95)) and len(near) < 400
