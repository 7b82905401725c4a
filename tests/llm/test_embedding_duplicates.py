import numpy as np

from txnrisk.llm import embedding_duplicates

VECTORS = "vec_id long, embedding array<float>, label int, unit string"


def test_links_equal_all_cosines(table, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 20)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(60, 32))
    vectors = np.concatenate([base, base[:20] + draw.normal(size=(20, 32)) * 0.3, np.repeat(base[:1], 40, axis=0) * 2,
                              base[1] + draw.normal(size=(50, 32)) * 0.25]).astype(np.float32)
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(1000 + i, v, None, "") for i, v in enumerate(odd)]
    wide = vectors.astype(float)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    alike = wide @ wide.T >= 0.9
    got = {r["vec_id"]: r for r in embedding_duplicates.similar_vectors(table(rows, VECTORS)).collect()}
    assert len(got) == len(rows)
    assert [got[i]["n_links"] for i in range(len(vectors))] == (alike.sum(axis=1) - 1).tolist()
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))
    for i in range(len(vectors)):
        reached = {i}
        while (more := set(np.flatnonzero(alike[list(reached)].any(axis=0)))) != reached:
            reached = more
        assert got[i]["component_id"] == min(reached) and got[i]["kept"] == (i == min(reached))


def test_window_collisions_are_counted_around_each_vector():
    draw = np.random.default_rng(2)
    left, right = draw.normal(size=(30, 9)), draw.normal(size=(40, 9))
    plain = (np.abs(left[:, None] - right[None]) <= 0.4).sum(axis=2)
    assert (embedding_duplicates.count_collisions(left, right, 0.4) == plain).all()


def test_empty_table(table):
    assert embedding_duplicates.similar_vectors(table([], VECTORS, 1)).collect() == []
