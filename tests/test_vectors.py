"""Vector jobs checked against direct numpy computations over the same tables."""

import numpy as np
import pandas as pd
import pytest

from curio.operators import vectors
from curio.plans import harvest_jobs as H


def _load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(sf01):
    return sf01


def test_nearest_records_match_brute_force(spark, folder):
    refs = _load(folder, "reference_texts")
    refs = refs[refs.label == "positive"]
    recs = _load(folder, "record_vectors")
    recs = recs[recs.embedding.notna()]
    mat = np.stack(recs.embedding.map(lambda e: np.asarray(e, dtype=np.float64)))
    vids = recs.vector_id.to_numpy()
    want = {}
    for tid, emb in zip(refs.text_id, refs.embedding):
        sims = mat @ np.asarray(emb, dtype=np.float64)
        order = np.lexsort((vids, -sims))[:10]
        want[int(tid)] = [int(v) for v in vids[order]]
    got = {}
    for r in H.nearest_records_to_references(spark, folder).orderBy("text_id", "rank").collect():
        got.setdefault(r["text_id"], []).append(r["vector_id"])
    assert got == want


def test_a_vector_of_another_length_is_not_passed_over(spark):
    references = spark.createDataFrame([(1, [1.0, 0.0])], "text_id int, embedding array<float>")
    records = spark.createDataFrame([(1, [1.0, 0.0]), (2, None)], "vector_id long, embedding array<float>")
    assert [r.vector_id for r in vectors.nearest_records(records, references).collect()] == [1]
    longer = records.union(spark.createDataFrame([(3, [1.0, 0.0, 0.0])], records.schema))
    with pytest.raises(Exception, match="vector of record 3"):
        vectors.nearest_records(longer, references).collect()


def test_classifier_reaches_the_penalised_optimum(spark, folder):
    ref = _load(folder, "reference_texts")
    x = np.stack(ref.embedding.map(lambda e: np.asarray(e, dtype=np.float64)))
    y = (ref.label == "positive").to_numpy(dtype=float)
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    pen = np.full(d + 1, 2 * 0.005)
    pen[-1] = 0.0
    for _ in range(100):  # Newton's method on a strictly convex objective
        p = 1 / (1 + np.exp(-xb @ theta))
        grad = xb.T @ (p - y) / n + pen * theta
        hess = (xb * (p * (1 - p))[:, None]).T @ xb / n + np.diag(pen)
        theta -= np.linalg.solve(hess, grad)
    recs = _load(folder, "record_vectors")
    recs = recs[recs.embedding.notna()]
    m = np.stack(recs.embedding.map(lambda e: np.asarray(e, dtype=np.float64)))
    want = dict(zip(recs.vector_id, 1 / (1 + np.exp(-(m @ theta[:-1] + theta[-1])))))
    got = {r["vector_id"]: r["probability"] for r in H.relevance_classifier(spark, folder).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in got) < 1e-6


def test_kmeans_matches_lloyd(spark, folder):
    recs = _load(folder, "record_vectors")
    recs = recs[recs.embedding.notna()].sort_values("vector_id")
    x = np.stack(recs.embedding.map(lambda e: np.asarray(e, dtype=np.float64)))
    centres = x[:3].copy()
    prev = None
    for _ in range(50):
        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d2.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        for j in range(3):
            if (assign == j).any():
                centres[j] = x[assign == j].mean(axis=0)
        prev = assign
    want = dict(zip(recs.vector_id, assign))
    got = {r["vector_id"]: r["cluster"] for r in H.record_vector_clusters(spark, folder).collect()}
    assert got == want


def test_kmeans_of_few_and_repeated_points(spark):
    def clusters(rows):
        points = spark.createDataFrame(rows, "vector_id long, embedding array<float>")
        return sorted(map(tuple, vectors.kmeans(points, k=2).collect()))

    assert clusters([(1, None)]) == []
    assert clusters([(5, [1.0, 2.0])]) == [(5, 0, 0.0)]
    same = [(n, [1.0, 0.0]) for n in range(4)]
    assert clusters(same) == [(n, 0, 0.0) for n in range(4)]
    assert clusters([(0, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [5.0, 0.0]), (3, None)]) == [(0, 0, 0.25), (1, 0, 0.25), (2, 1, 0.0)]
    with pytest.raises(Exception, match="vector of record 9"):
        clusters([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (9, [1.0])])
