"""Token ids of whole columns of text, for byte-level BPE tokenizers.

Texts are cut where such a tokenizer never joins across. The distinct pieces
of some hundred texts are looked up or encoded, and array operations put the
ids of all texts together from theirs.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa

from txnrisk.llm.pieces import SHORT, encode_pieces, worker_tokenizer

PART_BYTES = 4 << 20    # text that is cut and looked up together; a longer text is taken alone
HELD_PIECES = 500_000   # short pieces whose ids a Python worker keeps, about 130 MB at most


def _byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 bytes lie in ``ranges``."""
    return np.array([any(first <= byte <= last for first, last in ranges) for byte in range(256)])


# Bytes that only visible characters begin with. The other lead bytes also begin some kinds of white space.
_VISIBLE = _byte_table((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
_LETTERS = _byte_table((0x41, 0x5A), (0x61, 0x7A))


def as_id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@functools.lru_cache(maxsize=1)
def _known_pieces(tokenizer_json: str) -> dict[bytes, bytes]:
    """This Python worker's pieces and their ids, kept from task to task."""
    return {}


def _piece_ids(tokenizer_json: str, pieces: list[bytes]) -> list[bytes]:
    known = _known_pieces(tokenizer_json)
    ids = list(map(known.get, pieces))
    new = [k for k, found in enumerate(ids) if found is None]
    if len(known) + len(new) > HELD_PIECES:
        known.clear()
    encoded = encode_pieces(tokenizer_json, [pieces[k] for k in new])
    found = as_id_bytes(list(itertools.chain.from_iterable(encoded)))
    ends = itertools.accumulate(4 * len(piece_ids) for piece_ids in encoded)
    for k, (start, end) in zip(new, itertools.pairwise(itertools.chain([0], ends))):
        ids[k] = found[start:end]
        if len(pieces[k]) <= SHORT and len(known) < HELD_PIECES:
            known[pieces[k]] = ids[k]
    return ids


@functools.lru_cache(maxsize=1)
def _word_ends(tokenizer_json: str) -> np.ndarray:
    """Bytes after a letter where a word ends, without those that a special token holds."""
    special = "".join(token.content for token in worker_tokenizer(tokenizer_json).get_added_tokens_decoder().values())
    return _byte_table(*[(ord(c), ord(c)) for c in '.,;:!?)"-\n' if c not in special])


def cut_texts(texts: pa.LargeBinaryArray, word_ends: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """All pieces of ``texts`` in order, and the place of each text's first piece, with the number of pieces at the end.

    A text is cut before a space that a visible character follows, and
    between an ASCII letter and one of ``word_ends``: the byte-level split
    never joins across these points.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = data or pa.py_buffer(b"")
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    begins = np.zeros(len(raw) + 1, bool)
    begins[bounds - bounds[0]] = True
    # A space at the end of a text isn't followed by the next text.
    spaces = np.flatnonzero((raw[:-1] == 0x20) & _VISIBLE[raw[1:]] & ~begins[1:-1])
    begins[spaces] = True
    begins[1:-1] |= _LETTERS[raw[:-1]] & word_ends[raw[1:]]
    places = np.flatnonzero(begins) + bounds[0]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), data])
    return pieces, np.searchsorted(places, bounds)


def encode_texts(tokenizer_json: str, texts: pa.Array) -> list[np.ndarray]:
    """The ids of each of ``texts``, none of them null, without special tokens added."""
    if len(texts) > 1 and texts.nbytes > PART_BYTES:
        half = len(texts) // 2
        return encode_texts(tokenizer_json, texts[:half]) + encode_texts(tokenizer_json, texts[half:])
    pieces, firsts = cut_texts(texts.cast(pa.large_binary()), _word_ends(tokenizer_json))
    distinct = pieces.dictionary_encode()
    ids = _piece_ids(tokenizer_json, distinct.dictionary.to_pylist())
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts, codes = np.cumsum(sizes) - sizes, distinct.indices.to_numpy()
    counts = sizes[codes]
    at = np.concatenate([[0], np.cumsum(counts)])
    # Each id's place among the distinct pieces' ids: its piece's start there, and its place in the piece.
    places = np.repeat(starts[codes] - at[:-1], counts) + np.arange(at[-1])
    return np.split(np.frombuffer(b"".join(ids), "<u4")[places], at[firsts[1:-1]])
