"""Document fingerprints: one-permutation MinHash, densified, packed to few bits.

Every word shingle is hashed once. Its high bits choose a bin and each bin
keeps its smallest hash. An empty bin copies the bin that a fixed random
sequence of its own reaches first, so two texts fill the same empty bin alike
as often as they are similar. Only the low bits of each bin are stored;
likeness corrects for bins that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fibrelake.llm.words import SHINGLE_WORDS, mix, shingles, utf8

BIN_BITS = 9
BINS = 1 << BIN_BITS
KEPT_BITS = 4
# Texts of a batch that are copied out of it at a time.
PORTION_ROWS = 128


def _draw(bins: np.ndarray, attempt: int) -> np.ndarray:
    return mix(bins.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)


# The beginning of every bin's random sequence; only texts of very few words need more of it.
_DRAWS = [_draw(np.arange(BINS), attempt).astype(np.intp) for attempt in range(1, 2049)]


def densify(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first filled bin on its own random sequence."""
    empty = np.flatnonzero(~filled)
    if len(empty) == len(values) - 1:
        return np.full_like(values, values[filled][0])
    out, attempt = values.copy(), 0
    while len(empty):
        source = _DRAWS[attempt][empty] if attempt < len(_DRAWS) else _draw(empty, attempt + 1)
        found = filled[source]
        out[empty[found]] = values[source[found]]
        empty = empty[~found]
        attempt += 1
    return out


def fingerprint_of(text: bytes, words: int = SHINGLE_WORDS) -> str:
    """Hexadecimal fingerprint of one text; empty for a text without words."""
    hashes = shingles(text, words)
    if not len(hashes):
        return ""
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    smallest = np.concatenate(([True], bins[1:] != bins[:-1]))  # hashes are sorted
    values, filled = np.zeros(BINS, dtype=np.uint8), np.zeros(BINS, dtype=bool)
    values[bins[smallest]] = hashes[smallest] & np.uint64((1 << KEPT_BITS) - 1)
    filled[bins[smallest]] = True
    low = densify(values, filled)
    return (low[::2] << KEPT_BITS | low[1::2]).astype(np.uint8).tobytes().hex()


def fingerprint(text: Column | str) -> Column:
    """Column of fingerprints; equal texts have equal ones, a null counts as empty."""

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        portions = (texts.slice(at, PORTION_ROWS) for at in range(0, len(texts), PORTION_ROWS))
        return pa.array([fingerprint_of(t) for portion in portions for t in utf8(portion)], pa.string())

    return compute(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from their fingerprints.

    Two texts without words are alike (1), and unlike any other text (0). A
    null fingerprint counts as that of a text without words.
    """

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
            if not x or not y:
                out.append(float(not x and not y))
                continue
            differ = np.frombuffer(bytes.fromhex(x), np.uint8) ^ np.frombuffer(bytes.fromhex(y), np.uint8)
            equal = (np.count_nonzero(differ & 15 == 0) + np.count_nonzero(differ >> KEPT_BITS == 0)) / BINS
            chance = 0.5**KEPT_BITS
            out.append(max(0.0, (equal - chance) / (1 - chance)))
        return pa.array(out, pa.float64())

    return compare(left, right)
