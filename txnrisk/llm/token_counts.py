"""Count the tokens of whole documents without building their id lists.

White space never lies inside a token of a tokenizer that drops it, so a
text's count is the sum over its white-space-separated words of frequency
times the word's own count. Each distinct word is tokenised once. Counts of
the commonest words are looked up in a broadcast table, those of all others
are joined to the documents' word frequencies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.pieces import (LEARN_ROWS, SHORT, TABLE_BYTES, broadcast_table, broadcast_tokenizer, common_from,
                                count_pieces, encode_pieces, tokenizer_path, worker_table)
from txnrisk.llm.stored import stored
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

RARE = T.ArrayType(T.StructType([T.StructField("piece", T.BinaryType()), T.StructField("times", T.LongType())]))


def count_tokens(documents: DataFrame, tokenizer_file: str, id_cols: Sequence[str] = ("doc_id",),
                 text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: its ``id_cols``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    The tokenizer must drop white space. Special tokens are not added; a
    special string inside a text counts as the library counts it. A null
    text counts as empty (0 and 0). Null and repeated ids keep their rows,
    and other columns are not read. Words longer than ``SHORT`` bytes are
    tokenised where they occur. ``table_bytes`` limits the broadcast table.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    text = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("__bytes")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(map(len, encode_pieces(tokenizer.value, batch.column(0).to_pylist())), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=["piece", "n", "tokens"])

    # bytes.split splits at ASCII white space only.
    words = stored(count_pieces(documents.select(text), bytes.split)
                   .mapInArrow(tokenise, "piece binary, n long, tokens long"), "word-tokens")
    least = common_from(words, table_bytes)
    common = broadcast_table(words.where(F.col("n") >= least).select("piece", "tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_table(common.value)
        for batch in batches:
            n_bytes, n_tokens, rare, times, ends = [], [], [], [], [0]
            for at in range(0, len(batch), LEARN_ROWS):
                for text in batch.columns[-1].slice(at, LEARN_ROWS).to_pylist():
                    total = 0
                    for word, n in Counter(text.split()).items():
                        if word in known:
                            total += n * known[word]
                        elif len(word) > SHORT:
                            total += n * len(encode_pieces(tokenizer.value, [word])[0])
                        else:
                            rare.append(word)
                            times.append(n)
                    n_bytes.append(len(text))
                    n_tokens.append(total)
                    ends.append(len(rare))
            found = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["piece", "times"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
                names=[*id_cols, "n_bytes", "n_tokens", "__rare"])

    schema = T.StructType([*(documents.schema[c] for c in id_cols), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("__rare", RARE)])
    counted = stored(documents.select(*id_cols, text).mapInArrow(count, schema)
                     .withColumn("__text", F.monotonically_increasing_id()), "common-tokens")
    rest = (counted.select("__text", F.inline("__rare")).join(words.where(F.col("n") < least), "piece")
            .groupBy("__text").agg(F.sum(F.col("times") * F.col("tokens")).alias("__more")))
    return counted.join(rest, "__text", "left").select(
        *id_cols, "n_bytes", (F.col("n_tokens") + F.coalesce("__more", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, root: str, max_tokens: int = 2048) -> DataFrame:
    """Token count of every document and whether it exceeds ``max_tokens``."""
    counted = count_tokens(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
