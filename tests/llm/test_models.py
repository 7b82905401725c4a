import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import language_model, quality, toxicity
from txnrisk.llm.pieces import tokenizer_path
from txnrisk.llm.stored import ROW

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string, score string"
LABELS = "doc_id long, quality int, toxic int"


def _documents(n=900):
    """Made-up texts for the test: some hold one of three marked words, some are all capitals."""
    draw = random.Random(11)
    rows, labels = [], []
    for i in range(n):
        words = [f"w{int(draw.paretovariate(0.6)) % 3000}" for _ in range(draw.randrange(20, 80))]
        toxic, good = int(draw.random() < 0.25), int(draw.random() < 0.8)
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["grumblex", "Snarkle!", "vexor,"])
        text = " ".join(words)
        rows.append((i, text if good else text.upper() + " !!! ###", "en", f"s{i % 3}", len(text), "", ""))
        labels.append((i, good, toxic))
    return rows, labels


def test_toxicity_on_held_out_documents(table):
    rows, labels = _documents()
    rows += [(5000, None, None, None, None, None, None), (5001, "", "", "", 0, "", ""), (None, "vexor", "", "", 5, "", "")]
    documents, held = table(rows, DOCS), toxicity.held_out("doc_id", 3)
    model = toxicity.train_toxicity(documents, table(labels + [(None, 1, 1), (3, None, None)], LABELS), ~held)
    got = toxicity.score_toxicity(documents, model).select("doc_id", "score", held.alias("held")).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    truth = {i: t for i, _, t in labels}
    unseen = [(r["score"] >= toxicity.THRESHOLD, truth[r["doc_id"]]) for r in got if r["held"] and r["doc_id"] in truth]
    assert all(r["held"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in got if r["doc_id"] is not None)
    assert np.mean([p == t for p, t in unseen]) > 0.95
    assert not any(p for p, t in unseen if not t)
    assert len(model.weights) < 2000
    kept = toxicity.drop_toxic(documents, model)
    assert kept.columns == documents.columns and kept.where("doc_id IN (5000, 5001)").count() == 2


def test_quality_on_held_out_documents(table):
    rows, labels = _documents()
    documents, held = table(rows + [(None, None, None, None, None, None, None)], DOCS), toxicity.held_out("doc_id", 3)
    model = quality.train_quality(documents, table(labels[: len(labels) // 2], LABELS), ~held)
    got = quality.score_quality(documents, model).collect()
    assert len(got) == len(rows) + 1
    truth = {i: g for i, g, _ in labels}
    assert np.mean([(r["score"] >= 0.5) == truth[r["doc_id"]] for r in got if r["doc_id"] in truth]) > 0.98


def test_models_without_labels_or_documents(table):
    empty, none = table([], DOCS, 1), table([], LABELS, 1)
    some = table([(1, "a b", "en", "s", 3, "", "")], DOCS, 1)
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(empty, none)).collect() == []
    assert toxicity.score_toxicity(some, toxicity.train_toxicity(some, none)).count() == 1
    assert quality.score_quality(empty, quality.train_quality(empty, none)).collect() == []
    assert quality.score_quality(some, quality.train_quality(some, none)).count() == 1


def test_spelling_sums_over_all_segmentations():
    texts = ["▁a", "a", "b", "ab", "▁ab", "ba", "aba", "▁"]
    hashes = np.array([language_model._hash(t) for t in texts], np.uint64)
    weights = np.log(np.arange(1, len(texts) + 2) / 100)
    by_text = dict(zip(texts, weights))
    order = np.argsort(hashes)
    pieces = language_model.Pieces(hashes[order], np.append(weights[:-1][order], weights[-1]), 3)
    for word in ("a", "ab", "abab", "babaab", "", "aé"):
        text, total = "▁" + word, 0.0
        for cuts in itertools.product((0, 1), repeat=len(text) - 1):
            at = [0, *[k + 1 for k, c in enumerate(cuts) if c], len(text)]
            chance = 1.0
            for a, b in zip(at, at[1:]):
                part = text[a:b]
                other = math.exp(weights[-1]) * 256.0 ** -len(part.encode()) if len(part) == 1 else 0.0
                chance *= math.exp(by_text[part]) if part in by_text else other
            total += chance
        expected = np.zeros(len(pieces.weights))
        assert language_model.spelling_log_likelihoods([word], pieces, expected)[0] == pytest.approx(math.log(total))
        assert expected.sum() >= 1 - 1e-9


def test_text_probabilities(table):
    rows, _ = _documents(400)
    rows += [(5000, None, None, None, None, None, None), (None, "W1 w1\tx\x0by", "fr", "", 1, "", ""), (5001, "", "", "", 0, "", "")]
    training = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(False))
    documents = table(rows, DOCS)
    got = language_model.score_texts(documents, training, tokenizer_path("piece_bpe_32k.model")).collect()
    words = [([*(r[1] or "").lower().replace("\x0b", " ").split(), None], r[0] is not None and r[0] % 5 != 1) for r in rows]
    counts = Counter(w for text, learnt in words if learnt for w in text)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((len(t), sum(counts[w] > 0 for w in t), round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t), 6)) for t, _ in words)
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == expected
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in got)
    assert len({r[ROW] for r in got}) == len(rows)


def test_long_unseen_words_keep_their_probability(table):
    rows = _documents(50)[0] + [(999, "", "en", "", 0, "", "")] + [(1000 + n, "漢" * n, "zh", "", n, "", "") for n in (200, 2000)]
    documents, model_file = table(rows, DOCS, 1), tokenizer_path("piece_bpe_32k.model")
    for training in (F.col("doc_id") < 1000, F.col("text") == ""):
        got = language_model.score_texts(documents, training, model_file).orderBy("score").limit(2).collect()
        assert 9 < got[0]["score"] / got[1]["score"] < 11 and math.isfinite(got[0]["score"])


def test_text_probabilities_without_training_texts(table):
    rows = [(1, "a b", "en", "s", 3, "", "")]
    got = language_model.score_texts(table(rows, DOCS, 1), F.lit(False), tokenizer_path("piece_bpe_32k.model")).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got] == [(3, 0, 0)] and math.isfinite(got[0]["score"])
    assert language_model.score_texts(table([], DOCS, 1), F.lit(True), tokenizer_path("piece_bpe_32k.model")).collect() == []
