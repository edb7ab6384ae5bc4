"""Links between embeddings against all pairs."""

import numpy as np

from ledgerlens.llm.cross_polytope import (_links_in_bucket, fit_tables, hadamard, merge,
                                            near_vectors)


def _expected(rows, threshold=0.93):
    """(links, component) of each row by comparing all pairs."""
    def unit(v):
        x = np.array(v if v else [np.nan], float)
        return x / np.linalg.norm(x) if np.isfinite(x).all() and x.any() else None

    units = [None if label is None else unit(v) for _, v, label in rows]
    links, root = np.zeros(len(rows), int), np.arange(len(rows))
    for i, a in enumerate(units):
        for j in range(i):
            b = units[j]
            if (a is not None and b is not None and rows[i][2] == rows[j][2]
                    and len(a) == len(b) and a @ b >= threshold):
                links[[i, j]] += 1
                merge(root, np.array([i]), np.array([j]))
    least = [min((rows[j][0] for j in np.flatnonzero(root == r) if rows[j][0] is not None),
                 default=None) for r in root]
    return sorted(((r[0], int(n), c) for r, n, c in zip(rows, links, least)), key=repr)


def _found(frame):
    return sorted(((r["vec_id"], r["n_links"], r["component_id"])
                   for r in near_vectors(frame).collect()), key=repr)


SCHEMA = "vec_id bigint, embedding array<float>, label int, node string"  # a clashing name


def test_links_equal_all_pairs(spark):
    """Made-up vectors around a few centres, at all distances about the threshold."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 48))
    rows = []
    for i in range(700):
        noise = draw.normal(size=48) * draw.choice([0.05, 0.2, 0.27, 0.4])
        rows.append((i * 3 % 700, (centres[i % 12] + noise).astype("f4").tolist(), i % 12 % 2))
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert _found(frame) == _expected(rows)


def test_odd_vectors(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(1, one, 1), (2, one, 1), (2, one, 1), (3, one, 2), (4, one, None), (5, None, 1),
            (6, [0.0, 0.0, 0.0], 1), (7, [1.0, None, 3.0], 1), (8, [float("inf"), 1.0, 1.0], 1),
            (9, [], 1), (10, [1.0, 2.0], 1), (11, [2.0, 4.0], 1), (12, [10.0, 20.0, 30.1], 1),
            (None, one, 2), (13, [5.0], 1), (14, [-5.0], 1), (15, [1e-30, 2e-30], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert _found(frame) == _expected(rows)
    kept = near_vectors(frame).filter("kept").count()
    assert kept == len({(c, i if n == 0 else None) for i, n, c in _expected(rows)})
    assert near_vectors(frame.limit(0)).count() == 0
    assert near_vectors(frame.filter("vec_id = 5")).first()["kept"]


def test_large_bucket_is_compared_in_tiles(spark, monkeypatch):
    from ledgerlens.llm import cross_polytope

    monkeypatch.setattr(cross_polytope, "TILE", 50)
    draw = np.random.default_rng(2)
    rows = [(i, (1 + draw.normal(size=16) * 0.05).tolist(), 0) for i in range(230)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert _found(frame) == [(i, 229, 0) for i in sorted(range(230), key=lambda i: repr((i, 229, 0)))]


def test_hadamard_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(5, 64))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(hadamard(hadamard(x)), x)


def test_more_vectors_need_more_hashes():
    few, many = (fit_tables(n, 64, 0.93, 0.999) for n in (10_000, 10_000_000))
    assert few.hashes == 1 and many.hashes == 2 and many.tables > few.tables


def test_links_in_bucket():
    """Links count copies, and only in the first bucket that two vectors share."""
    unit = [np.array(v, float).tobytes() for v in ([1, 0], [1, 0.01], [0, 1], [1, 0.02])]
    codes = np.empty(4, object)
    codes[:] = [np.array(c) for c in ([5, 9], [5, 8], [5, 9], [3, 5])]
    group = {"node": np.array([2, 4, 6, 8]), "copies": np.array([1, 3, 1, 1]),
             "unit": np.array(unit, object), "codes": codes, "code": np.full(4, 5),
             "tile": np.zeros(4, int), "alone": np.ones(4, bool)}
    links, root = _links_in_bucket(group, 0.93)
    assert links.tolist() == [4, 2, 0, 4] and root.tolist() == [2, 2, 6, 2]
    links, _ = _links_in_bucket(group | {"code": np.full(4, 9)}, 0.93)
    assert links.tolist() == [0, 0, 0, 0]


def test_hadamard_is_the_matrix_product():
    for rows, width in [(1, 2), (3, 8), (5, 64)]:
        matrix = np.ones((1, 1))
        while len(matrix) < width:
            matrix = np.block([[matrix, matrix], [matrix, -matrix]])
        x = np.random.default_rng(rows).normal(size=(rows, width))
        assert np.allclose(hadamard(x), x @ matrix / np.sqrt(width))
