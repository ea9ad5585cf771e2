import numpy as np

from dispatchlake.llm.vector_join import nearest_cells, similar_vectors


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    first, second = rng.random(6), rng.random(5)
    cells = nearest_cells(first, second, 30)
    assert sorted(cells) == list(range(30))
    assert (np.diff((first[:, None] + second).ravel()[cells]) >= 0).all()


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 16))
    near = base[:120] + 0.12 * rng.normal(size=(120, 16))
    hot = base[0] + 0.05 * rng.normal(size=(1500, 16))
    vectors = np.concatenate([base, near, hot, base[:5] * 3])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    rows = [(i, v, 0) for i, v in enumerate([*vectors.tolist(), *odd])]
    df = spark.createDataFrame([*rows, (None, [1.0] * 16, 0)], "vec_id long, embedding array<double>, n long")
    found = similar_vectors(df).collect()
    assert len(found) == len(rows) + 1
    found = {r.vec_id: r for r in found}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    recall = sum(found[i].n_links for i in range(len(vectors))) / linked.sum()
    assert 0.97 <= recall <= 1
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(vectors)))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(len(vectors), len(rows)))


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
