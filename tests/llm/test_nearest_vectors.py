"""Nearest vectors against a search of all of them."""

import numpy as np

from tidewater.llm.nearest_vectors import Grid, nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def exact(rows, wanted=20):
    """The nearest of all vectors for each query, by the largest product, then the smallest id."""
    known = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    width = max(map(len, known.values()), default=0)
    known = {i: np.pad(v, (0, width - len(v))) for i, v in known.items()}
    return {q: sorted(((-float((x * v).sum()), i) for i, v in known.items() if i != q))[:wanted]
            for q, x in known.items() if q % 20 == 0}


def found(spark, rows, **options):
    out = {}
    for r in sorted(nearest_vectors(spark.createDataFrame(rows, SCHEMA), **options).collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    return out


def test_clustered_vectors_are_found_with_high_recall(spark):
    random = np.random.default_rng(1)
    middles = random.standard_normal((40, 24)) * 3
    rows = [(i, (middles[i % 40 if i % 3 else 0] + random.standard_normal(24)).astype(np.float32).tolist(), 0) for i in range(6000)]
    want, got = exact(rows), found(spark, rows)
    assert {q: len(v) for q, v in got.items()} == {q: 20 for q in want}
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert hits / (20 * len(want)) >= 0.9


def test_small_and_odd_tables(spark):
    assert found(spark, []) == {}
    assert found(spark, [(0, [1.0, 2.0], 0)]) == {}
    odd = [(0, [1.0, 0.0], 0), (20, [3.0, 1.0], 0), (1, None, 0), (2, [0.0, 0.0], 0), (3, [float("nan"), 1.0], 0),
           (4, [None, 1.0], 0), (5, [], 0), (None, [9.0, 9.0], 0), (7, [2.0], 0), (6, [2.0, 0.0], 0), (6, [2.0, 0.0], 0)]
    assert found(spark, odd) == exact(odd)
    equal = [(i, [0.5, 0.5, 0.5], 0) for i in range(50)]  # all as near: the smallest ids count
    assert found(spark, equal, wanted=3) == {0: [(-0.75, i) for i in (1, 2, 3)], 20: [(-0.75, i) for i in (0, 1, 2)],
                                             40: [(-0.75, i) for i in (0, 1, 2)]}


def test_cells_are_visited_once_and_by_likelihood():
    grid = Grid(8, 3)
    point = np.eye(9)[0]
    cells = grid.visited(point, 0, 0.9, 0.99)
    assert len(cells) == len(set(cells)) and cells[0] == tuple(grid.cells(0.9 * point[None], 0)[0])
    assert cells[:len(grid.visited(point, 0, 0.9, 0.5))] == grid.visited(point, 0, 0.9, 0.5)
