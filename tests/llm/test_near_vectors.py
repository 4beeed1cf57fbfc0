"""Near-duplicate vectors against the comparison of all pairs."""

from __future__ import annotations

import numpy as np

from floeflow.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, home int, id string"


def brute_force(rows):
    """n_links and component_id of every vector, from all pairs."""
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= near_vectors.SIMILARITY
    group = np.array(ids)
    while True:
        new = np.where(near, group[None], group.max()).min(axis=1)
        if (new == group).all():
            return {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
        group = new


def made_up(n, groups, copies, seed):
    """``n`` single vectors, groups of near copies with cosines around the limit, and equal ones."""
    draw = np.random.default_rng(seed)
    rows = list(draw.normal(size=(n, 16)))
    for _ in range(groups):
        centre = draw.normal(size=16)
        rows += [centre + draw.normal(size=16) * draw.choice([0.02, 0.15]) for _ in range(copies)]
    rows += [rows[0]] * 5 + [rows[-1] * 1.0] * 3
    return [(int(i), [float(c) for c in v], 1, "x") for i, v in zip(draw.permutation(len(rows)) * 3, rows)]


def test_links_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    rows = made_up(800, 12, 40, 5)
    want = brute_force(rows)
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert all(r["n_links"] <= want[r["vec_id"]][0] for r in found)
    links = sum(w[0] for w in want.values())
    assert sum(r["n_links"] for r in found) >= 0.98 * links > 10_000
    assert np.mean([r["component_id"] == want[r["vec_id"]][1] for r in found]) >= 0.98


def test_odd_vectors(spark):
    far = [1.0, 0.0, 0.0]
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 0.0]), (5, [float("nan"), 1.0, 1.0]),
        (6, [float("inf"), 1.0, 1.0]), (7, [1.0, 0.0]), (8, far), (9, far), (9, far), (10, [1e-30, 1e-31, 0.0]),
        (11, [0.0, 1.0, 0.0]), (12, [-1.0, 0.0, 0.0]), (None, far),
    ]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = sorted(tuple(r)[:3] for r in near_vectors.near_duplicates(df).collect())
    alone = [(i, 0, i) for i in (1, 2, 3, 4, 5, 6, 7, 11, 12)]
    assert found == sorted(alone + [(8, 3, 8), (9, 3, 8), (9, 3, 8), (10, 3, 8)])
    assert near_vectors.near_duplicates(df.limit(0)).count() == 0
    assert near_vectors.near_duplicates(df.filter("vec_id < 7")).count() == 6
