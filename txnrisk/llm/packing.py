"""Pack documents into training sequences of several permitted lengths.

Documents are cut at the longest permitted length and dealt at random into
shards. Within a shard, pieces are placed from the longest to the shortest
into the open sequence that they fill best. When none has room, a sequence
of the length that costs least per token it can be filled with is opened. At
last each sequence shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.pieces import tokenizer_path
from txnrisk.llm.stored import ROW, numbered, stored
from txnrisk.llm.token_counts import count_tokens
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

CAPACITIES = (1024, 2048, 4096, 8192)
ATTENTION_TOKENS = 65_536  # sequence length at which attention costs as much as the rest
SHARD_PIECES = 20_000      # pieces packed together, about


def sequence_cost(capacity: int) -> float:
    """Training cost of a sequence: linear in its length, plus quadratic attention."""
    return capacity * (1 + capacity / ATTENTION_TOKENS)


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number, offset in it, and final capacity of each piece.

    No length may exceed the largest capacity. Equal lengths keep their order.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    rest = np.append(np.cumsum(falling[::-1])[::-1], 0)  # tokens from each place in the order on
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    free = defaultdict(list)  # open sequences by room left
    rooms = 0                 # bit r is set if free[r] isn't empty

    def cost_per_token(capacity: int, place: int, length: int) -> float:
        room = capacity - length
        first = max(place + 1, int(np.searchsorted(-falling, -room)))  # the longest piece left that fits
        return sequence_cost(capacity) / max(1, length + min(room, int(rest[first])))

    for place, piece in enumerate(order):
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            k = free[room].pop()
            if not free[room]:
                rooms &= ~(1 << room)
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: cost_per_token(c, place, length))
            k = len(filled)
            filled.append(0)
        bins[piece], offsets[piece] = k, filled[k]
        filled[k] += length
        free[room - length].append(k)
        rooms |= 1 << (room - length)
    sizes = np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.zeros(0, np.int64)
    return bins, offsets, sizes[bins]


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Place every token of every document of ``lengths`` (``ROW``, ``doc_id``, ``n_tokens``).

    One row per piece: ``doc_id``, ``part``, ``start`` and ``length`` in the
    document, ``sequence``, ``capacity`` and ``position`` in the sequence. A
    document longer than the largest capacity has several parts; one without
    tokens has a part of length 0.
    """
    ship_package(lengths.sparkSession)
    longest = max(capacities)
    part = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("n_tokens") / longest) - 1).cast("int")))
    pieces = (lengths.select(ROW, F.col("doc_id").cast("long").alias("doc_id"), "n_tokens", part.alias("part"))
              .withColumn("start", F.col("part").cast("long") * longest)
              .withColumn("length", F.least(F.lit(longest), F.col("n_tokens") - F.col("start"))).drop("n_tokens"))
    shards = max(1, -(-pieces.count() // shard_pieces))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(ROW, "ascending"), ("part", "ascending")])
        bins, positions, sizes = best_fit(group["length"].to_numpy(), capacities)
        return pa.table({**{c: group[c] for c in ("doc_id", "part", "start", "length")},
                         "sequence": bins + (group["shard"].to_numpy() << 32), "capacity": sizes, "position": positions})

    return (pieces.withColumn("shard", F.pmod(F.xxhash64(ROW, "part"), F.lit(shards)).cast("long")).groupBy("shard")
            .applyInArrow(pack, "doc_id long, part int, start long, length long, sequence long, capacity long, position long"))


def pack_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens of ``documents``, a stored table, and pack them. A null text has none."""
    counted = count_tokens(numbered(documents), tokenizer_file, (ROW, "doc_id"))
    return pack_documents(stored(counted, "document-lengths"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """In which training sequence, and where in it, each part of each document lies."""
    return pack_texts(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
