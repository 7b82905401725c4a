import numpy as np
from pyspark.sql import functions as F

from txnrisk.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain_negatives(rows):
    """The same by scoring every row with every anchor."""
    rows = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    points = np.floor(np.array([np.float32(r[1]) for r in rows]).astype(np.float64) * 256).astype(np.int64)
    scores, found = points @ points.T, []
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % 50:
            continue
        order = sorted((b for b in range(len(rows)) if b != a), key=lambda b: (-scores[a, b], rows[b][0]))
        for p in [b for b in order if rows[b][2] == label][:5]:
            fits = [b for b in order if rows[b][2] != label and 50 * scores[a, p] <= 100 * scores[a, b] <= 95 * scores[a, p]]
            found += [(anchor, rows[p][0], rank, rows[n][0], scores[a, p], scores[a, n]) for rank, n in enumerate(fits[:3], 1)]
    return sorted(found)


def mined(vectors, **options):
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, **options)
    return sorted(tuple(r[c] for c in COLUMNS) for r in found.collect())


def test_negatives_equal_a_full_comparison(table, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 6))
    lengths = draw.choice([0.1, 1.0, 1.0, 2.0], size=1500)
    rows = [(i, (lengths[i] * (centres[i % 12] + 0.4 * draw.normal(size=6))).astype(np.float32).tolist(), int(i * 7 % 5))
            for i in range(1500)]
    rows += [(1500 + i, rows[50][1], i % 5) for i in range(30)]  # equal scores
    rows += [(2000, None, 1), (2050, rows[0][1], None), (2100, [float("nan")] * 6, 1), (2150, [0.0] * 6, 1), (2200, rows[0][1], 99)]
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 400)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 15)
    assert mined(table(rows, SCHEMA)) == plain_negatives(rows)


def test_candidates_are_few_and_complete():
    draw = np.random.default_rng(4)
    points = draw.normal(size=(1000, 5)) + 3 * np.eye(5)[draw.integers(0, 5, 1000)]
    lengths = np.sqrt((points**2).sum(1))
    found = hard_negatives.Bucket(np.arange(1000), points, lengths).candidates(
        points[:100], lengths[:100], least := 0.9 * lengths[:100] * lengths.max())
    assert not (~found & (points[:100] @ points.T >= least[:, None])).any()
    assert found.mean() < 0.2


def test_odd_tables(table):
    assert mined(table([], SCHEMA)) == []
    assert mined(table([(0, [1.0, 0.0], 1)], SCHEMA)) == []
    # Repeated rows count on their own; a vector of another length takes no part.
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.75, 1.0], 2), (1, [0.75, 1.0], 2), (None, [0.5, 0.0], 2), (3, [1.0], 2)]
    assert [r[3] for r in mined(table(rows[:4], SCHEMA))] == [1] * 4
    assert len(hard_negatives.mine_hard_negatives(table(rows, SCHEMA), F.col("vec_id") == 0).collect()) == 6
