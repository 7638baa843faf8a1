"""Hashed words, word shingles and similarity sketches of single texts (numpy helpers)."""

from __future__ import annotations

import numpy as np
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered for up to ``most`` words."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of a text's words: runs without ASCII white space, A-Z lower-cased."""
        words = (text or "").encode("utf-8").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total * ODD + words[k:len(words) - size + 1 + k])
    return np.unique(total)


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set: ``size`` coordinates, all filled.

    In each of ``size`` rounds every element falls into one hashed bin with a
    hashed value; a bin keeps the least value of the first round that reached it.
    Bins that are empty after that get the least value of all elements under a hash
    of their own.  Two sets agree in a coordinate with the probability of their
    Jaccard similarity, and the number of equal coordinates is concentrated around
    it as with independent hash functions.  Large sets need one or two rounds.
    """
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    done, step = 0, max(1, size // len(elements))
    while done < size and (out == np.iinfo(np.uint64).max).any():
        rounds = np.arange(done, min(size, done + step), dtype=np.uint64)
        hashed = mix(elements[None, :] ^ mix(rounds + ODD)[:, None])
        bins = (hashed >> np.uint64(32)) % np.uint64(size)
        values = (rounds[:, None] << np.uint64(48)) | (mix(hashed) >> np.uint64(17))
        np.minimum.at(out, bins.ravel().astype(np.int64), values.ravel())
        done += step
    for k in np.flatnonzero(out == np.iinfo(np.uint64).max):
        out[k] = mix(elements ^ mix(np.uint64([size + k]) + ODD)).min()
    return out
