"""Vector operations against all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm.nearest import nearest_neighbours
from dimforge.llm.similar_vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16))
    x[100:220] = x[0] + rng.normal(size=(120, 16)) * 0.12  # a cloud around the threshold
    x[300:330] = x[1]                                      # copies
    rows = [(i, v.astype(np.float32).tolist(), i % 2 if i > 330 else 0) for i, v in enumerate(x)]
    return rows + [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] + [1.0] * 15, 0), (1003, [], 0),
                   (1004, rows[0][1], None), (1005, [None] + [1.0] * 15, 0), (1006, [1.0, 2.0], 0)]


def _good(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


@pytest.mark.parametrize("leaf", [1000, 40])
def test_links_match_all_pairs(spark, vectors, leaf):
    used = [r for r in vectors if _good(r[1]) and r[2] is not None and len(r[1]) == 16]
    x = np.array([r[1] for r in used], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in used])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = {r[0]: int(n) for r, n in zip(used, near.sum(1))}
    group = np.arange(len(used))
    for _ in used:
        group = np.minimum(group, np.where(near, group, len(used)).min(1))
    frame = spark.createDataFrame(vectors, SCHEMA).withColumn("node", F.lit("clash"))
    got = similar_vectors(frame, leaf=leaf).collect()
    component = {r[0]: used[g][0] for r, g in zip(used, group)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        r[0]: (links.get(r[0], 0), component.get(r[0], r[0])) for r in vectors}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(vectors)


def test_nearest_neighbours_have_high_recall_and_exact_scores(spark, vectors):
    frame = spark.createDataFrame(vectors, SCHEMA).withColumn("code", F.lit("clash"))
    got = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10).collect()
    used = [r for r in vectors if _good(r[1]) and len(r[1]) == 16]
    ids, x = np.array([r[0] for r in used]), np.array([r[1] for r in used], float)
    found = total = 0
    for q in ids[ids % 20 == 0]:
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        score = x @ x[ids == q][0]
        assert [r.rank for r in own] == list(range(1, 11)) and q not in {r.vec_id for r in own}
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        assert np.allclose([r.score for r in own], [score[ids == r.vec_id][0] for r in own], rtol=1e-12)
        best = sorted((-s, i) for s, i in zip(score, ids) if i != q)[:10]
        found += len({i for _, i in best} & {r.vec_id for r in own})
        total += 10
    assert found >= 0.9 * total


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (20, [0.5, 0.0], 1), (3, [0.5, 0.0], 1)], SCHEMA)
    got = nearest_neighbours(few, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == [
        (0, 1, 3, 0.5), (0, 2, 20, 0.5), (20, 1, 0, 0.5), (20, 2, 3, 0.25)]
    assert nearest_neighbours(few.limit(0), F.lit(True)).collect() == []
    assert similar_vectors(few.limit(0)).collect() == []
