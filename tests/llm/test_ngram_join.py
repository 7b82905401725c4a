import random

import numpy as np

from txnrisk.llm import links, ngram_join

DOCS = "doc_id long, text string, size string, family string"


def _plain_links(texts, threshold=0.8):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets))
            if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])}


def test_links_equal_a_plain_comparison(table, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)  # several blocks, also for these few rows
    draw = random.Random(3)
    texts = [None, "", "one", "One", "one two three", "\n \t"]
    for _ in range(12):
        base = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice((8, 60, 300)))]
        for edits in (0, 0, 1, 2, 4, 8, 15):
            copy = list(base)
            for _ in range(edits * len(base) // 300):
                copy[draw.randrange(len(copy))] = f"e{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = [(1000 - i, t, "", "") for i, t in enumerate(texts)]
    expected = _plain_links(texts)
    root, counts = list(range(len(texts))), [0] * len(texts)
    for i, j in sorted(expected):
        counts[i] += 1
        counts[j] += 1
        old, new = root[i], root[j]
        root = [new if r == old else r for r in root]
    got = {r["doc_id"]: r for r in ngram_join.similar_documents(table(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    for i in range(len(texts)):
        smallest = min(1000 - j for j in range(len(texts)) if root[j] == root[i])
        row = got[1000 - i]
        assert (row["n_links"], row["component_id"], row["kept"]) == (counts[i], smallest, smallest == 1000 - i), texts[i]


def test_missing_ids_and_empty_tables(table):
    text = " ".join(f"w{i}" for i in range(50))
    kept = ngram_join.drop_similar(table([(None, text, "", ""), (7, text, "", ""), (7, text, "", ""), (None, "other", "", "")], DOCS))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 7]
    assert kept.columns == ["doc_id", "text", "size", "family"]
    assert ngram_join.similar_documents(table([], DOCS, 1)).collect() == []


def test_pruning_keeps_pairs_at_the_threshold():
    draw = np.random.default_rng(1)
    for compared in (24, 72, 120):
        matches = draw.binomial(compared, 0.8, 20_000)
        assert (matches < ngram_join.least_matches(compared, 0.8, 1e-4)).mean() < 1e-3
        assert ngram_join.least_matches(compared, 0.8, 1e-4) > 0.4 * compared


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    random.Random(1).shuffle(chain)
    got = dict(links.connect(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
