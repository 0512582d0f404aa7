"""Words and word shingles of texts as 64-bit hashes.

A word is a run of characters other than the ASCII white space characters;
``A-Z`` are lower-cased. Texts come as UTF-8 bytes, for which Python's
``bytes.lower`` and ``bytes.split`` follow exactly these rules.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: ASCII white space, as a class for Java's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


class WordHashes(dict):
    """Hash of each word met so far; emptied at a quarter million words to bound memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def word_hashes(text: bytes | None, known: WordHashes) -> np.ndarray:
    """The hashes of a text's words in order; none for a null or blank text."""
    words = text.lower().split() if text else []
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order.

    A shorter text gives one shingle, its whole word sequence; no words give none.
    """
    size = min(size, len(words))
    if not size:
        return words
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = (found ^ words[i:len(words) - size + 1 + i]) * MULTIPLIER
        found ^= found >> HALF
    return found
