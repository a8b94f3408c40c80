"""Hard negatives against scores of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fibrelake.llm import hard_negatives


def expected(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    rows = [r for r in rows if None not in r]
    out = set()
    for a, label, x in rows:
        if a not in anchors:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a)
        for s, positive, _ in [r for r in scores if r[2] == label][:5]:
            near = [(t, i) for t, i, other in scores if other != label and -80 * s <= -100 * t <= -100 * s][:5]
            out |= {(a, positive, rank + 1, i, -s, -t) for rank, (t, i) in enumerate(near)}
    return out


@pytest.mark.parametrize("spread", [3, 60])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "SCORED_TOGETHER", 16)
    draw = np.random.default_rng(spread)
    centres = draw.integers(-60, 60, (12, 7))
    points = centres[draw.integers(0, 12, 600)] + draw.integers(-spread, spread, (600, 7))
    rows = [(i, int(draw.integers(0, 3)), p.tolist()) for i, p in enumerate(points)]
    rows += [(600 + i, *rows[i][1:]) for i in range(40)] + [(700, None, [1] * 7), (701, 1, None), (702, 9, [0] * 7), (703, 9, [0] * 7)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, label int, vector array<int>, score string")
    found = hard_negatives.hard_negatives(docs, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 702)).collect()
    want = expected(rows, {*range(0, 700, 20), 700, 702})
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 300


def test_bounds_leave_far_cells_unvisited(monkeypatch):
    monkeypatch.setattr(hard_negatives, "SCORED_TOGETHER", 1)
    draw = np.random.default_rng(2)
    points = (np.repeat(np.eye(8) * 100, 50, axis=0) + draw.integers(-3, 3, (400, 8))).astype(float)
    codes = hard_negatives.codebook(points[:, :4], 5), hard_negatives.codebook(points[:, 4:], 5)
    index = hard_negatives.MultiIndex(np.arange(400), np.zeros(400, dtype=int), points, codes)
    cells = index._cells
    visited = []
    monkeypatch.setattr(index, "_cells", lambda v: (visited.append(c) or c for c in cells(v)))
    index.search(points[0], 0, 0, True, [(-1e9, 1e9)], 5)
    assert 0 < len(visited) < 15


def test_no_rows_and_lone_rows(spark):
    docs = spark.createDataFrame([(0, 1, [1, 2]), (0, 1, [1, 2])], "vec_id long, label int, vector array<int>")
    assert hard_negatives.hard_negatives(docs, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(docs.where("vec_id > 5"), F.lit(True)).count() == 0
