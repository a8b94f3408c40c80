"""Words and word shingles of texts, as hashes, inside Python tasks.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Texts are handled as UTF-8 bytes, whose
``split`` cuts at exactly these characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ODD = np.array([xxhash.xxh64_intdigest(bytes([i]), seed=7) | 1 for i in range(16)], dtype=np.uint64)


def utf8(texts: pa.Array) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; a null text counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(w) for w in words]), dtype="<u8")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive word hashes, in text order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _ODD[i]
    return mix(total)


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes.

    A text with fewer words than ``size`` has one shingle of all its words; a
    text without words has none.
    """
    words = text.split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    found = np.sort(windows(word_hashes(words), min(size, len(words))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
