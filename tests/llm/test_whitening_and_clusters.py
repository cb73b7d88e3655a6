"""Whitened components and bit-plane clusters against plain versions, on small made-up vectors."""

import hashlib

import numpy as np
import pytest

from eventlens.llm import bitplanes, eigen, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<double>, distance string, whitened int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "clashing name", 7) for i, v in rows], SCHEMA)


def odd_rows(width):
    return [(9000, None), (9001, [1.0] * (width - 1) + [None]), (9002, [NAN] * width), (9003, [INF] + [0.0] * (width - 1)),
            (9004, [-INF] * width), (9005, [None] * width)]


def test_whitened_components_equal_dense_eigenvectors(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(300, 9)) * np.arange(1, 10)).round(3)
    matrix[5], matrix[7] = matrix[6], -matrix[8]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    rows += [(None, rows[0][1]), (3, rows[3][1])]
    table = frame(spark, rows + odd_rows(9))
    model = whitening.fit(table)
    got = whitening.whiten(table, model).toPandas()
    whole = np.floor(256 * matrix).astype(int)
    fitted = np.unique(whole, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (whole - fitted.mean(0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    away = ((len(fitted) * whole - fitted.sum(0)) ** 2).sum(1)
    assert len(got) == 4 * len(rows) and set(got.n) == {299} and set(got.component) == {1, 2, 3, 4}
    signs = {}
    for row in got.itertuples():
        at = 0 if np.isnan(row.vec_id) else int(row.vec_id)
        value = expected[at, row.component - 1]
        assert row.deviation == away[at] and abs(row.whitened) == pytest.approx(abs(value), abs=1e-9)
        if abs(value) > 1e-6:
            signs.setdefault(row.component, set()).add(row.whitened * value > 0)
        assert row.explained == pytest.approx(values[-row.component] / values.sum()) and row.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_equal_and_missing_variances(spark):
    # The corners of a cross: two directions with equal variance and one without any.
    corners = [(i, [float(x), float(y), 5.0]) for i, (x, y) in enumerate([(1, 0), (-1, 0), (0, 1), (0, -1)])]
    got = whitening.whiten(frame(spark, corners), whitening.fit(frame(spark, corners))).toPandas()
    assert set(got.component) == {1, 2} and got.identity_error.max() < 1e-9
    made = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert made.T @ made / 4 == pytest.approx(np.eye(2))
    # Shorter vectors end in zeros; without two distinct vectors nothing varies.
    short = frame(spark, [(1, [1.0]), (2, []), (3, [1.0, 2.0])])
    assert whitening.whiten(short, whitening.fit(short)).count() == 6
    for few in (corners[:1] * 3, []):
        assert whitening.whiten(frame(spark, few), whitening.fit(frame(spark, few))).count() == 0
    huge = frame(spark, [(1, [1e12, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.5])])
    made = whitening.whiten(huge, whitening.fit(huge)).toPandas()
    assert made.deviation.isna().all() and made.identity_error.max() < 1e-4


def test_polynomials_and_roots_of_known_matrices(spark):
    rng = np.random.default_rng(2)
    turned = np.zeros((7, 7), object)
    for value in (9, 9, 4, 1):  # sums of outer products, so no negative eigenvalues
        vector = rng.integers(-5, 6, 7).astype(object)
        turned += value * np.outer(vector, vector)
    got = eigen.characteristic_polynomial(spark, turned)
    assert np.allclose(np.array(got[::-1], float), np.poly(turned.astype(float)), rtol=1e-6, atol=1e3)
    assert got[:3] == [0, 0, 0] and got[7] == 1
    # (x - 2)^2 (x - 5) (x - 1000000007)
    known = [1]
    for root in (2, 2, 5, 1000000007):
        known = [a - root * b for a, b in zip([0, *known], [*known, 0])]
    assert [eigen.largest_root(known, k, 1 << 40) for k in range(1, 6)] == [1000000007, 5, 2, 2, 0]
    assert [eigen.roots_above(known, x) for x in (0, 2, 4, 5, 1 << 40)] == [4, 2, 2, 1, 0]


def plain_clusters(ids, whole, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = whole[order[:clusters]].copy()
    for step in range(rounds + 1):
        away = ((whole[:, None] - centroids) ** 2).sum(2)
        nearest = away.argmin(1)
        if step < rounds:
            for c in set(nearest):
                members = whole[nearest == c]
                centroids[c] = members.sum(0) // len(members)
    return nearest, away.min(1), centroids


@pytest.mark.parametrize("spread", [0.2, 900.0])
def test_clusters_equal_plain_distances(spark, spread):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(400, 64)) * spread
    matrix[10:40] = matrix[9]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    table = frame(spark, [*rows, *odd_rows(64), (9010, [1.0] * 63), (9011, [])]).repartition(5)
    got = bitplanes.cluster(table).toPandas().sort_values("vec_id")
    nearest, away, centroids = plain_clusters(range(400), np.floor(64 * matrix).astype(int), 16, 3)
    assert got.vec_id.tolist() == list(range(400))
    assert got.cluster.tolist() == nearest.tolist() and got.distance.tolist() == away.tolist()
    assert set(got.inertia) == {away.sum()}
    for row in got.itertuples():
        assert row.cluster_inertia == away[nearest == row.cluster].sum()
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_few_vectors_each_start_a_cluster(spark):
    rows = [(1, [0.5] * 64), (2, [-0.5] * 64), (None, [9.0] * 64)]
    got = bitplanes.cluster(frame(spark, rows)).collect()
    assert len({r.cluster for r in got}) == 3 and {r.inertia for r in got} == {0}
    assert bitplanes.cluster(frame(spark, [])).count() == bitplanes.cluster(frame(spark, odd_rows(64))).count() == 0
    with pytest.raises(ValueError, match="too large"):
        bitplanes.cluster(frame(spark, [(1, [1e9] * 64)]))
