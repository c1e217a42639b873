"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of UTF-8 text, lowercasing A-Z and splitting on ASCII whitespace.

    Text with fewer than ``words_per_shingle`` words produces a single shingle. Text with no words produces none.
    """
    word_hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, text.lower().split())), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(words_per_shingle, len(word_hashes))):
        hashes = splitmix64(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
