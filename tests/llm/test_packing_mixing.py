import random
from collections import defaultdict

import numpy as np

import corpus_pipeline
from txnrisk.llm import mixing, packing

DOCS = "doc_id long, text string, lang string, source string, weight string, tokens string"


def test_packing_places_every_token_once(table):
    draw = np.random.default_rng(4)
    lengths = [0, 1, 8192, 8193, 30_000, None, *draw.integers(1, 6000, 400).tolist()]
    rows = [(i, i if i % 50 else None, n or 0) for i, n in enumerate(lengths)]
    got = packing.pack_documents(table(rows, "__row long, doc_id long, n_tokens long"), shard_pieces=150).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for r in got:
        sequences[r["sequence"]].append(r)
        documents[r["doc_id"]] += r["length"]
    expected = defaultdict(int)
    for _, doc_id, n in rows:
        expected[doc_id] += n
    assert documents == expected
    for parts in sequences.values():
        end = 0
        for r in sorted(parts, key=lambda r: (r["position"], r["length"])):
            assert r["position"] == end
            end += r["length"]
        # The shortest permitted length that holds the contents.
        assert parts[0]["capacity"] == min(c for c in packing.CAPACITIES if c >= end)
    used = sum(expected.values())
    assert used / sum(p[0]["capacity"] for p in sequences.values()) > 0.97


def test_packing_an_empty_table(table):
    assert packing.pack_documents(table([], "__row long, doc_id long, n_tokens long", 1)).collect() == []


def _rows():
    draw = random.Random(2)
    rows = []
    for i in range(4000):
        text = " ".join(["word"] * draw.randrange(5, 40)) + draw.choice(["", "", "", " a | b", " see http://x.org"])
        rows.append((i, text, draw.choice(["en", "en", "en", "fr", None]), "hot" if i % 3 else f"s{i % 7}", "", ""))
    return rows


def test_mixture_meets_its_targets(table):
    got = mixing.mix(table(_rows(), DOCS)).toPandas()
    assert len(got) == 4000 and got["probability"].between(0, 1).all() and got["probability"].max() == 1
    expected, sampled = got["tokens"] * got["probability"], got["tokens"] * got["kept"]
    for dimension in mixing.DIMENSIONS:
        target = got.groupby(dimension)["tokens"].sum() ** mixing.TEMPERING
        target /= target.sum()
        assert np.allclose(expected.groupby(got[dimension]).sum() / expected.sum(), target, atol=0.002)
        assert np.allclose(sampled.groupby(got[dimension]).sum() / sampled.sum(), target, atol=0.03)


def test_one_rare_document_hardly_changes_how_many_others_are_kept(table):
    rows = _rows()
    before = mixing.mix(table(rows, DOCS)).toPandas()
    got = mixing.mix(table(rows + [(9000, "one two | three", "xx", "new", "", "")], DOCS)).toPandas()
    others = got[got["doc_id"] != 9000]
    assert len(got) == len(rows) + 1 and set(got["source"]) - set(before["source"]) == {"new"}
    assert abs(others["probability"].mean() / before["probability"].mean() - 1) < 0.01


def test_rare_values_share_a_target(table):
    cells = "source string, tokens long"
    big = [("a", 6000), ("b", 3000)]
    few = mixing.target_groups(table([*big, ("r", 10), ("s", 20)], cells), "source").collect()
    assert dict(map(tuple, few)) == {"a": "a", "b": "b", "r": "b", "s": "b"}
    many = mixing.target_groups(table([*big, *[(f"r{i}", 50) for i in range(10)]], cells), "source").collect()
    assert dict(map(tuple, many)) == {"a": "a", "b": "b", **{f"r{i}": "r0" for i in range(10)}}


def test_mixture_of_odd_rows(table):
    rows = [(None, None, None, None, None, None), (1, "", "en", "a", "", ""), (1, "x y", None, "a", "", ""), (1, "x y", None, "a", "", "")]
    documents = table(rows, DOCS)
    got = mixing.mix(documents).collect()
    assert len(got) == 4 and all(r["kept"] for r in got)
    assert mixing.sample_mixture(documents).columns == documents.columns
    assert mixing.mix(table([], DOCS, 1)).collect() == []


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    """Made-up texts for the test: every fourth one holds a marked word; copies and near copies follow."""
    draw = random.Random(8)
    texts = {i: [f"w{draw.randrange(5000)}" for _ in range(60)] for i in range(200)}
    for i in range(0, 200, 4):
        texts[i][10] = "grumblex"
    texts[300], texts[301] = list(texts[1]), [*texts[2][:-1], "changed"]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, " ".join(t), "en", f"s{i % 2}", 1) for i, t in texts.items()], schema) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{k}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{k}"))
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert k == 4 or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {i for i in texts if i % 4 or i >= 300}
    assert left["toxicity"] == clean
    assert left["exact duplicates"] == clean - {1}
    assert left["near duplicates"] == clean - {1, 301}
    assert left["packing"] == left["mixture"] <= left["near duplicates"]
