import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridiron.llm import hard_negatives as mining


def brute_force(rows, every, positives=5, negatives=10):
    """All pairs, in Python integers."""
    own = {}
    for vec_id, label, vector in sorted((r for r in rows if None not in r), key=lambda r: r[:2]):
        if all(x is not None and math.isfinite(x) for x in vector):
            own.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    found = []
    for anchor in (i for i in own if i % every == 0):
        label, vector = own[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, theirs)
                        for i, (theirs, other) in own.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fitting = [(i, -s) for s, i, theirs in ranked if theirs != label and 30 * -score <= 100 * -s <= 90 * -score]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("anchors", [2048, 3])
def test_equals_all_pairs(spark, monkeypatch, anchors):
    monkeypatch.setattr(mining, "ANCHORS", anchors)
    monkeypatch.setattr(mining, "BLOCK_ROWS", 16)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(i, int(random.integers(4)), [float(x) for x in centres[i % 6] + random.normal(size=8) / 4]) for i in range(300)]
    rows += [(300 + i, i % 4, [0.5] * 8) for i in range(60)]  # ties
    rows += [(400, 1, [0.0] * 8), (401, None, [1.0] * 8), (402, 1, None), (403, 1, [math.nan] * 8), (405, 2, [math.inf] * 8),
             (410, 2, [None] + [1.0] * 7), (None, 1, [1.0] * 8), rows[20], (420, 3, [3e9] * 8), (421, 3, [2e-3] * 8)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    got = mining.hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 20)


def test_bounds_hold_and_skip_far_blocks():
    random = np.random.default_rng(1)
    rows = np.floor(256 * np.concatenate([random.normal(size=(40, 16)) / 20 + np.eye(16)[k] for k in range(8)]))
    directions = mining.spread_directions(rows, 8)
    whole = mining.Rows(np.arange(320), np.zeros(320), rows, mining.angles_to(rows, directions))
    skipped = 0
    for at in range(0, 320, 40):
        block = mining.Rows(*(x[at:at + 40] for x in (whole.ids, whole.labels, whole.vectors, whole.angles)))
        below, above = mining.score_bounds(whole, block)
        scores = mining.exact_scores(whole.vectors, block.vectors)
        assert (below <= scores.min(1)).all() and (scores.max(1) <= above).all()
        skipped += (above < 256 ** 2 / 2).sum()
    assert skipped > 1000


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    assert mining.hard_negatives(none, F.lit(True)).isEmpty()
