import hashlib

from txnrisk.llm import exact_duplicates
from txnrisk.llm.stored import ROW

# "n" clashes with a working name of the operator.
DOCS = "doc_id long, text string, n string, name string"


def _groups(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return groups


def test_groups_equal_a_plain_comparison(table):
    long = "abcdé " * 500
    rows = [(1, "a", "x", None), (2, "a", None, "y"), (3, None, "", ""), (4, "", "", ""), (5, long, "", ""), (6, long + "!", "", ""),
            (7, long, "", ""), (8, "!" + long, "", ""), (9, "a ", "", ""), (10, "x" * 64, "", ""), (11, "x" * 128, "", ""), (12, "A", "", "")]
    groups = _groups(rows)
    for size in (7, 64, 4096):
        got = {r["doc_id"]: r for r in exact_duplicates.exact_groups(table(rows, DOCS), block_chars=size).collect()}
        assert len(got) == len(rows)
        for doc_id, text, *_ in rows:
            members = groups[text or ""]
            assert (got[doc_id]["keep_id"], got[doc_id]["group_size"]) == (max(members), len(members))
            assert got[doc_id]["kept"] == (doc_id == max(members))
            assert got[doc_id]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_repeated_and_missing_ids_keep_one_row(table):
    rows = [(None, "a", "", ""), (None, "a", "", ""), (5, "b", "", ""), (5, "b", "", ""), (5, "c", "", ""), (None, "b", "", "")]
    kept = exact_duplicates.drop_exact_duplicates(table(rows, DOCS))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "a"), (5, "b"), (5, "c")]
    assert kept.columns == ["doc_id", "text", "n", "name"]


def test_colliding_addresses_are_made_anew(table, monkeypatch):
    from pyspark.sql import functions as F

    real = exact_duplicates.block_address

    def weak(block, seed):
        same = F.struct(F.lit(1).cast("long").alias("a"), F.lit(1).cast("long").alias("b"))
        return same if seed == 0 else real(block, seed)

    monkeypatch.setattr(exact_duplicates, "block_address", weak)
    got = exact_duplicates.exact_groups(table([(1, "a", "", ""), (2, "b", "", ""), (3, "a", "", "")], DOCS)).collect()
    assert {r["doc_id"]: r["keep_id"] for r in got} == {1: 3, 2: 2, 3: 3}


def test_empty_table(table):
    assert exact_duplicates.exact_groups(table([], DOCS, 1)).drop(ROW).collect() == []
