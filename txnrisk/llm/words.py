"""Words of a text as integers, hashed once per distinct word and worker."""

from __future__ import annotations

import zlib

import numpy as np

# ASCII characters that separate words besides white space; other bytes belong to words.
_SEPARATE = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


class WordHashes(dict):
    """32-bit hash of each word seen; emptied when it holds ``max_words``."""

    def __init__(self, max_words: int = 400_000):
        super().__init__()
        self.max_words = max_words

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.max_words:
            self.clear()
        value = self[word] = zlib.crc32(word)
        return value


_HASHES = WordHashes()


def plain_words(text: str) -> np.ndarray:
    """Hashes of the lower-cased words of ``text``, without ASCII punctuation."""
    words = text.lower().encode("utf-8", "replace").translate(_SEPARATE).split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def spaced_words(text: str) -> np.ndarray:
    """Hashes of the lower-cased words of ``text`` as white space separates them."""
    words = text.lower().split()
    return np.fromiter(map(_HASHES.__getitem__, [w.encode("utf-8", "replace") for w in words]), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that any bits of the result can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
