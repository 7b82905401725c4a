import hashlib

import numpy as np
import pytest

from txnrisk.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    """The same by comparing every part with every entry in each round."""
    rows = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    ids = np.array([r[0] for r in rows])
    points = np.floor(np.array([np.float32(r[1]) for r in rows]).astype(np.float64) * 1024).astype(np.int64)
    order = np.argsort(ids, kind="stable")[:entries]
    codes, error, books = [], 0, []
    for own in np.array_split(points, parts, axis=1):
        book = own[order].copy()
        for turn in range(rounds + 1):
            squared = ((own[:, None] - book[None])**2).sum(2)
            nearest = squared.argmin(1)
            if turn < rounds:
                for k in np.unique(nearest):
                    book[k] = own[nearest == k].sum(0) // (nearest == k).sum()
        codes.append(nearest)
        error = error + squared.min(1)
        books.append(book)
    return {i: (tuple(c), e) for i, c, e in zip(ids.tolist(), np.array(codes).T.tolist(), error.tolist())}, books


@pytest.mark.parametrize("n, length, entries, spread", [(900, 12, 40, 0.02), (900, 12, 40, 1.0), (300, 10, 256, 0.3), (5, 8, 256, 0.3)])
def test_codes_equal_plain_k_means(table, n, length, entries, spread):
    draw = np.random.default_rng(n + entries)
    centres = draw.normal(size=(8, length))
    rows = [(i, (centres[i % 8] + spread * draw.normal(size=length)).astype(np.float32).tolist(), i % 3) for i in range(n)]
    rows += [(n + i, rows[i % 3][1], None) for i in range(40)]  # equal vectors
    rows += [(-1, None, 0), (-2, [float("nan")] * length, 0), (-3, [None] + [0.0] * (length - 1), 0), (-4, [], 0),
             (-5, [float("-inf")] * length, 0)]
    found, books = vector_codes.learn_codes(table(rows, SCHEMA), entries=entries)
    expected, plain_books = plain_codes(rows, 4, entries, 4)
    assert {r["vec_id"]: (tuple(r["codes"]), r["error"]) for r in found.collect()} == expected
    assert all(np.array_equal(a, b) for a, b in zip(books, plain_books))


def test_bounds_save_comparisons():
    """When entries hardly move, no part needs another comparison, and assignments stay right."""
    draw = np.random.default_rng(1)
    entries = draw.integers(-1000, 1000, (50, 4)).astype(np.float64)
    points = entries[draw.integers(0, 50, 2000)] + draw.integers(-20, 20, (2000, 4))
    nearest = vector_codes.Nearest.search(points, entries, 8)
    new = entries + draw.integers(-3, 3, entries.shape)
    moved = np.ceil(np.sqrt(((new - entries)**2).sum(1))).astype(np.int64)
    needed = nearest.update(points, new, moved, 4)
    assert (needed == 0).mean() > 0.9
    assert np.array_equal(nearest.assigned, vector_codes.squared_distances(points, new).argmin(1))


def test_odd_tables(table, spark, tmp_path):
    found, books = vector_codes.learn_codes(table([(1, None, 1)], SCHEMA))
    assert found.count() == 0 and books == []
    rows = [(None, [1.0, 2.0, 3.0, 4.0], None), (3, [1.0, 2.0, 3.0, 4.0], None), (3, [1.0, 2.0, 3.0, 4.0], 1), (4, [1.0], 1),
            (5, [1e30, 2.0, 3.0, 4.0], 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert len(codes) == 4 and {r["vec_id"] for r in codes} == {None, 3, 5}
    text = vector_codes.codebook_text(vector_codes.learn_codes(spark.read.parquet(str(tmp_path / "embeddings.parquet")))[1])
    assert codes[0]["codebooks_sha256"] == hashlib.sha256(text.encode()).hexdigest()
