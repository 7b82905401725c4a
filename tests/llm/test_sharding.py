import random

from pyspark.sql import functions as F

from txnrisk.llm import sharding


def shards_of(documents, shards, **options):
    return sharding.shard_texts(documents, shards, **options).toPandas()


def check_shards(found, shards):
    """Slots have no gaps, and no shard is further from its share than the largest row (and 1 %)."""
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = found.groupby("shard")["size"].sum().reindex(range(shards), fill_value=0)
    share = found["size"].sum() / shards
    assert (sizes - share).abs().max() <= found["size"].max() + 0.01 * share


def test_shards_are_equal_despite_a_large_group_of_copies(table):
    draw = random.Random(5)
    texts = ["copy " * 20] * 700 + [f"text {i} " * draw.randint(1, 60) for i in range(1300)] + ["é" * 30_000, "", None]
    draw.shuffle(texts)
    documents = table(list(enumerate(texts)), "doc_id long, text string")
    found = shards_of(documents, 7, part_bytes=20_000)
    assert sorted(found["doc_id"]) == list(range(len(texts)))
    assert all(size == len((texts[i] or "").encode()) + 16 for i, size in zip(found["doc_id"], found["size"]))
    check_shards(found, 7)


def test_equal_texts_stay_together(table):
    documents = table([(i, f"text {i % 500} and more") for i in range(4000)], "doc_id long, text string")
    found = shards_of(documents, 3, tolerance=0.02)
    assert found.groupby("text")["shard"].nunique().max() == 1
    check_shards(found, 3)


def test_odd_tables(table):
    schema = "doc_id long, text string, shard string, size string"
    assert shards_of(table([], schema), 4).empty
    same = shards_of(table([(1, "one", "x", "y")] * 40 + [(None, None, None, None)], schema), 4)
    check_shards(same, 4)
    assert len(same) == 41 and set(same["shard"]) == {0, 1, 2, 3}
    assert shards_of(table([(1, "one", "x", "y")], schema), 4)["slot"].tolist() == [0]


def test_texts_move_once(table):
    documents = table([(i, str(i)) for i in range(100)], "doc_id long, text string")
    plan = sharding.shard_texts(documents, 4).select("text", F.col("slot"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
