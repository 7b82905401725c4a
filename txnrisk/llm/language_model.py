"""Log-probability of documents under a word model that backs off to a subword lattice.

A word's own count in the training texts carries most of its probability.
The mass that absolute discounting sets aside goes to spellings: the
probability of a word is then the sum over all its segmentations into pieces
of an existing subword vocabulary, found by a forward recursion in log
space. Piece weights start from the vocabulary's scores and are fitted to
the distinct words of the training texts by expectation maximisation.

Word frequencies are also learnt per class of training text, such as its
language. A text's probability is the sum over the classes it may belong to;
its own class isn't looked at.

Each distinct word is scored once. Documents are handled in chunks of
consecutive rows, and each chunk gets just the words that it holds, so no
task needs the whole dictionary.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.stored import ROW, numbered, stored
from txnrisk.llm.toxicity import held_out
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

CHUNK_BITS = 11     # a chunk holds 2^11 rows
FITTING_PASSES = 2
MOST_CLASSES = 8
WORD_START = "▁"  # sentencepiece writes it before the first letter of a word
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Hashes of the vocabulary's pieces in order, their log weights, and the longest piece.

    The last weight is that of any character outside the vocabulary, whose
    UTF-8 bytes are then taken as equally likely.
    """

    hashes: np.ndarray
    weights: np.ndarray
    longest: int


def load_pieces(model_file: str) -> Pieces:
    """Pieces of a sentencepiece model.

    A BPE model scores pieces by merge rank; by Zipf's law the weight of
    rank r is taken as proportional to 1 / (r + 10).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    use = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    texts = [model.id_to_piece(i) for i in use]
    hashes = np.array([_hash(t) for t in texts], np.uint64)
    ranks = np.argsort(np.argsort([-model.get_score(i) for i in use], kind="stable"))
    order = np.argsort(hashes)
    weights = np.append(1 / (ranks[order] + 10.0), 1e-3)
    return Pieces(hashes[order], np.log(weights / weights.sum()), max(map(len, texts)))


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(_BASE) + ord(c)) % 2**64
    return value


def spelling_log_likelihoods(words: list[str], pieces: Pieces, expected: np.ndarray | None = None) -> np.ndarray:
    """Natural log of each word's probability summed over all segmentations.

    With ``expected``, an array of one number per weight, the expected uses
    of each piece are added to it.
    """
    found = np.zeros(len(words))
    codes = [np.frombuffer((WORD_START + w).encode("utf-32-le", "surrogatepass"), np.uint32) for w in words]
    lengths = np.array([len(c) for c in codes])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.stack([codes[i] for i in at], axis=1).astype(np.uint64)
        extra = 1 + (letters >= 0x80).astype(int) + (letters >= 0x800) + (letters >= 0x10000)  # UTF-8 bytes
        forward = np.full((length + 1, len(at)), -np.inf)
        forward[0] = 0
        edges = []
        for start in range(length):
            key = np.zeros(len(at), np.uint64)
            for end in range(start + 1, min(length, start + pieces.longest) + 1):
                key = key * _BASE + letters[end - 1]
                k = np.minimum(np.searchsorted(pieces.hashes, key), len(pieces.hashes) - 1)
                known = pieces.hashes[k] == key
                if end == start + 1:
                    k[~known] = len(pieces.hashes)
                    hit, score = np.arange(len(at)), pieces.weights[k] - np.where(known, 0, extra[start] * np.log(256))
                else:
                    hit = np.flatnonzero(known)
                    k, score = k[hit], pieces.weights[k[hit]]
                forward[end, hit] = np.logaddexp(forward[end, hit], forward[start, hit] + score)
                if expected is not None and len(hit):
                    edges.append((start, end, hit, k, score))
        found[at] = forward[length]
        if expected is not None:
            backward = np.full((length + 1, len(at)), -np.inf)
            backward[length] = 0
            for start, end, hit, k, score in reversed(edges):
                through = score + backward[end, hit]
                backward[start, hit] = np.logaddexp(backward[start, hit], through)
                np.add.at(expected, k, np.exp(forward[start, hit] + through - forward[length, hit]))
    return found


def fit_pieces(words: DataFrame, pieces: Pieces, passes: int = FITTING_PASSES) -> Pieces:
    """Fit the weights to the distinct ``word`` rows; each task returns at most one row per piece."""
    spark = words.sparkSession
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(shared.value.weights))
            for batch in batches:
                spelling_log_likelihoods([w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()],
                                         shared.value, expected)
            k = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(expected[k])], names=["piece", "uses"])

        uses = words.select("word").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        weights = np.full(len(pieces.weights), 0.1)
        for piece, n in uses.collect():  # at most the size of the vocabulary
            weights[piece] += n
        pieces = Pieces(pieces.hashes, np.log(weights / weights.sum()), pieces.longest)
    return pieces


def _words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def _log_discounted(uses: np.ndarray, discount: float, types: float, log_chance: np.ndarray) -> np.ndarray:
    """Log of the discounted ``uses`` plus the words' part of what discounting ``types`` words sets aside.

    It stays a logarithm, as the chance of a long word is too small for a plain number.
    """
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(np.maximum(uses - discount, 0)), np.log(discount * types) + log_chance)


def common_classes(documents: DataFrame, class_col: str, most: int = MOST_CLASSES) -> list[str]:
    """The ``most`` commonest values of ``class_col``; the others are one more class."""
    return [r[0] for r in documents.where(F.col(class_col).isNotNull()).groupBy(F.col(class_col).cast("string").alias("c"))
            .count().orderBy(F.desc("count"), "c").limit(most).collect()]


def score_texts(documents: DataFrame, training: Column, model_file: str, text_col: str = "text",
                class_col: str = "lang") -> DataFrame:
    """``documents`` as ``ROW`` with the log10 probabilities of their whole texts.

    Learns from the rows that meet ``training``. A text is its words and one
    end; a null text is the end alone. Adds ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies only) and ``score``. ``documents`` must be a stored table.
    """
    spark = documents.sparkSession
    ship_package(spark)
    training = F.coalesce(training, F.lit(False))
    names = common_classes(documents.where(training), class_col)
    # -1 marks a text that isn't learnt from; len(names) is the class of all other values.
    kind = F.coalesce(F.array_position(F.lit(names).cast("array<string>"), F.col(class_col).cast("string")), F.lit(0))
    kind = F.when(~training, -1).when(kind == 0, len(names)).otherwise(kind - 1).cast("int")
    rows = numbered(documents).select(ROW, F.shiftright(ROW, CHUNK_BITS).alias("chunk"), kind.alias("kind"),
                                      F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    uses = [f"uses{k}" for k in range(len(names) + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for chunk in np.unique(chunks):
                seen = {k: Counter() for k in range(-1, len(uses))}
                for i in np.flatnonzero(chunks == chunk):
                    seen[kinds[i]].update(_words(batch.column(2)[i].as_py()))
                words = list(set().union(*seen.values()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(words), pa.int64()), pa.array(words, pa.binary()),
                     *(pa.array([seen[k][w] for w in words], pa.int64()) for k in range(len(uses)))],
                    names=["chunk", "word", *uses])

    held = stored(rows.select("chunk", "kind", "text").mapInArrow(
        count, "chunk long, word binary, " + ", ".join(f"{u} long" for u in uses)), "chunk-words")
    words = held.groupBy("word").agg(*[F.sum(u).alias(u) for u in uses])
    words = stored(words.withColumn("uses", sum((F.col(u) for u in uses), F.lit(0))), "words")
    learnt = words.where("uses > 0")
    size = learnt.agg(*[F.coalesce(F.sum(u), F.lit(0)).alias(f"n_{u}") for u in uses],
                      *[F.count_if(F.col(u) > 0).alias(f"types_{u}") for u in uses], F.count(F.lit(1)).alias("types"),
                      F.count_if(F.col("uses") == 1).alias("once"), F.count_if(F.col("uses") == 2).alias("twice")).first()
    texts = dict(rows.groupBy("kind").count().collect())
    ends = np.array([texts.get(k, 0) for k in range(len(uses))], float)
    tokens = np.array([size[f"n_{u}"] for u in uses]) + ends
    types = np.array([size[f"types_{u}"] for u in uses], float)
    total, distinct = int(tokens.sum()), size["types"] + (ends.sum() > 0)
    discount = min(0.95, max(0.1, size["once"] / max(1, size["once"] + 2 * size["twice"])))
    # Where all training texts are empty, spellings get their share from the ends.
    end_uses = (ends.sum() - (0 if size["types"] else discount)) if total else 0.5
    shared = spark.sparkContext.broadcast(fit_pieces(learnt, load_pieces(model_file)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = spelling_log_likelihoods([w.decode("utf-8", "replace") for w in batch["word"].to_pylist()], shared.value)
            if total:
                chance = _log_discounted(batch["uses"].to_numpy(), discount, max(size["types"], 1), chance) - np.log(total)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(chance)], names=["word", *uses, "log_chance"])

    weighed = words.select("word", *uses, "uses").mapInArrow(
        weigh, "word binary, " + ", ".join(f"{u} long" for u in uses) + ", log_chance double")
    wanted = held.select("chunk", "word").join(weighed, "word")

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        place = {w: i for i, w in enumerate(words["word"].to_pylist())}
        end = len(words)
        seen = np.column_stack([np.stack([words[u].to_numpy() for u in uses]), ends])
        chance = np.append(words["log_chance"].to_numpy(), np.log(end_uses / max(total, 1)))
        base = np.log10((seen.sum(axis=0) + 0.5) / (total + 0.5 * (distinct + 1)))
        used = np.flatnonzero(tokens)
        by_kind = np.stack([_log_discounted(seen[k], discount, types[k] + 1, chance) - np.log(tokens[k])
                            for k in used] or [chance]) / np.log(10)
        prior = np.log10(ends[used] / ends.sum()) if len(used) else np.zeros(1)
        found = []
        for text in texts["text"]:
            at = np.array([place[w] for w in _words(text.as_py())] + [end])
            sums = prior + by_kind[:, at].sum(axis=1)
            score = sums.max() + np.log10((10 ** (sums - sums.max())).sum())
            found.append((len(at), int((seen[:, at].sum(axis=0) > 0).sum()), float(base[at].sum()), float(score)))
        n, known, base_score, score = zip(*found) if found else ((), (), (), ())
        return pa.table({ROW: texts[ROW], "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(known, pa.int64()),
                         "base_score": pa.array(base_score, pa.float64()), "score": pa.array(score, pa.float64())})

    scored = (rows.select("chunk", ROW, "text").groupBy("chunk").cogroup(wanted.groupBy("chunk"))
              .applyInArrow(add_up, f"{ROW} long, n_tokens long, n_known long, base_score double, score double"))
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learnt from four fifths of them."""
    documents = read_table(spark, root, "documents")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_texts(documents, ~held_out("doc_id", 5), model_file)
    ids = numbered(documents).select(ROW, "doc_id", held_out("doc_id", 5).alias("held_out"))
    return ids.join(scored, ROW).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
