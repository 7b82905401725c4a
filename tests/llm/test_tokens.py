import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from txnrisk.llm import text_ids, token_counts, token_files
from txnrisk.llm.pieces import ENTRY_BYTES, common_from, count_pieces, tokenizer_path
from txnrisk.sources.workspace import scratch_path

DOCS = "doc_id long, text string, ids string, start string"
TEXTS = ["", None, " ", "Hello, world!", "a  b\n\n c \t d", "é ça va x ́y", "it's <|endoftext|> here<|endoftext|>",
         " lead", "trail ", "x\x0b\x0c\x1cy", "1234 5,678.90", "字 漢字かな 🙂🙂", "word " * 3000, "Z" * 5000, "a \n b", "​ ​"]


def _ids(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("table_bytes", [0, 3 * ENTRY_BYTES, 1 << 20])  # no, some and all words are common
def test_counts_equal_the_library(table, table_bytes):
    rows = [(i, t, "", "") for i, t in enumerate(TEXTS)] + [(None, "two words", "", ""), (3, "again", "", "")]
    counted = token_counts.count_tokens(table(rows, DOCS), tokenizer_path("word_bpe_49k.json"), table_bytes=table_bytes)
    got = sorted(tuple(r) for r in counted
                 .fillna(-1, ["doc_id"]).collect())
    assert got == sorted((-1 if i is None else i, len((t or "").encode()), len(_ids("word_bpe_49k.json", t))) for i, t, *_ in rows)


def test_files_round_trip(spark, table, monkeypatch):
    monkeypatch.setattr(token_files, "LEARN_ROWS", 4)
    rows = [(100 - i, t, "", "") for i, t in enumerate(TEXTS)] + [(None, "no id", "", ""), (100, "same id", "", "")]
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(rows, DOCS), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text, *_) in zip(got, expected, strict=True):
        ids = np.array(_ids("byte_bpe_50k.json", text) + [2], "<u4").tobytes()
        assert (row["doc_id"], row["start"], bytes(row["ids"])) == (doc_id, start, ids)
        assert zlib.crc32(bytes(row["ids"])) == zlib.crc32(ids)
        start += len(ids) // 4


def test_texts_encoded_together_equal_the_library(monkeypatch):
    monkeypatch.setattr(text_ids, "HELD_PIECES", 8)
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    # Made-up texts: kinds of white space at their ends, beside each other and before visible characters.
    texts = ["", *[a + b + c for a in ("x", " ", "  ") for b in ("", "  ", " \u3000", "\n ", "\xa0") for c in ("y", "é", ".", "\u2003z", "  ")],
             "end.", "it's, he'll. x-'s", "a\n\n b", "<|endoftext|>.", "b.<|endoftext|>\n", ""]
    column = pa.array(["left out", *texts])[1:]
    for _ in range(2):  # encoded first, then partly looked up
        assert [ids.tolist() for ids in text_ids.encode_texts(tokenizer, column)] == [_ids("byte_bpe_50k.json", t) for t in texts]


def test_each_distinct_piece_is_encoded_once(monkeypatch):
    encoded, encode = [], text_ids.encode_pieces
    monkeypatch.setattr(text_ids, "encode_pieces", lambda tokenizer, pieces: encoded.extend(pieces) or encode(tokenizer, pieces))
    text_ids._known_pieces.cache_clear()
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    for _ in range(2):
        text_ids.encode_texts(tokenizer, pa.array(["one two two", "one three, two."]))
    assert sorted(encoded) == [b" three", b" two", b",", b".", b"one"]


def test_empty_table(spark, table):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table([], DOCS, 1), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, path).collect() == []
    assert token_counts.count_tokens(table([], DOCS, 1), tokenizer_path("word_bpe_49k.json")).collect() == []


def test_readers_decompress_only_what_they_need(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 100)
    stream, draw = io.BytesIO(), np.random.default_rng(1)
    writer = token_files.FrameWriter(stream)
    docs = [draw.integers(0, 50_000, n, dtype=np.uint32).tobytes() for n in (0, 30, 99, 1, 1050, 0, 60, 60, 100, 5)]
    for k, ids in enumerate(docs):
        writer.add(k, ids)
    writer.close()
    reader = token_files.FrameReader(stream)
    assert [d[2] for d in reader.documents()] == docs
    read, frame = [], reader.frame
    monkeypatch.setattr(reader, "frame", lambda k: read.append(k) or frame(k))
    assert [d[2] for d in reader.documents([9, 1])] == [docs[9], docs[1]]
    assert len(read) == 2 < len(reader.entries) - 1
    data = bytearray(stream.getvalue())
    data[12] ^= 1
    with pytest.raises(Exception):
        list(token_files.FrameReader(io.BytesIO(bytes(data))).documents([1]))


def test_common_pieces_fit_their_memory(spark):
    texts = ["a " * 9 + "b " * 4 + "c " * 5 + "d e", "Z" * 5000, "d f"]
    pieces = count_pieces(spark.createDataFrame([(t,) for t in texts], "text string"), str.split)
    assert {tuple(r) for r in pieces.collect()} == {("a", 9), ("b", 4), ("c", 5), ("d", 2), ("e", 1), ("f", 1)}
    room = ENTRY_BYTES + 1
    assert [common_from(pieces, k * room) for k in (0, 1, 2, 3, 4, 5, 6)] == [1 << 62, 8, 8, 4, 2, 2, 1]
