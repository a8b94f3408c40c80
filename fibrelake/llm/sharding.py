"""Contiguous shards of nearly equal size, with equal texts kept together.

Documents of one text form an atom, which is never split; atoms are ordered by
the hash of their text. The smallest capacity that lets ``shards`` contiguous
runs of atoms hold everything is found by binary search, checking each
capacity greedily; the cuts are then placed within it.

The search first sees ranges of hashes. Two bounds on the capacity show in
which ranges a cut can fall. Only those are split further, until they hold
single atoms, so the result is the same as over all atoms.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelake.llm.tables import read_documents, stored

HASH_BITS = 64
# The first ranges share this many leading bits of the hash. Each split makes
# about as many new ranges, or two of each if cuts can fall in more than half.
# How many these are depends on the shards, not on the rows.
FIRST_RANGE_BITS = 16
# Documents are numbered in slices of about this many, each by one task.
SLICE_ROWS = 20_000
MAX_SLICES = 1 << 14


class HashRange(NamedTuple):
    """Neighbouring atoms: where their hashes begin, their total size, and whether they are one atom."""

    start: int
    size: int
    single: bool


def fits(prefix: list[int], capacity: int, shards: int) -> bool:
    """Whether greedy filling needs at most ``shards`` runs of ``capacity``."""
    at = 0
    for _ in range(shards):
        at = bisect_right(prefix, prefix[at] + capacity) - 1
        if at == len(prefix) - 1:
            return True
    return False


def least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous runs hold all ``sizes``."""
    prefix = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), prefix[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(prefix, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def furthest_cuts(ranges: list[HashRange], prefix: list[int], capacity: int, shards: int) -> list[int]:
    """Sizes before each greedy cut if all but single atoms could be cut anywhere: no real cut lies further."""
    cuts, at = [], 0
    for _ in range(shards):
        at = min(at + capacity, prefix[-1])
        inside = bisect_right(prefix, at) - 1
        if inside < len(ranges) and ranges[inside].single:
            at = prefix[inside]
        cuts.append(at)
    return cuts


def ranges_with_cuts(ranges: list[HashRange], shards: int) -> list[int]:
    """Positions of the ranges of several atoms in which a greedy cut at the least capacity can fall."""
    sizes = [r.size for r in ranges]
    prefix = [0, *accumulate(sizes)]
    high = least_capacity(sizes, shards)  # enough, as no range is cut
    low, above = 0, high
    while low < above:  # too little below, even if ranges could be cut anywhere
        middle = (low + above) // 2
        if furthest_cuts(ranges, prefix, middle, shards)[-1] == prefix[-1]:
            above = middle
        else:
            low = middle + 1
    found, nearest = set(), 0
    for furthest in furthest_cuts(ranges, prefix, high, shards)[:-1]:
        nearest = bisect_right(prefix, prefix[nearest] + low) - 1
        found.update(i for i in range(nearest, bisect_left(prefix, furthest)) if not ranges[i].single)
    return sorted(found)


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends (exclusive) of ``shards`` contiguous runs whose largest sum is minimal.

    Among the cuts that keep the minimal capacity, each shard takes as near to
    an equal part of what remains as it can. Runs can be empty.
    """
    prefix = [0, *accumulate(sizes)]
    low = least_capacity(sizes, shards)
    last = len(sizes)
    earliest = [last]  # first cut from which the shards still to come can hold the rest
    for _ in range(shards - 1):
        need = prefix[earliest[-1]] - low
        earliest.append(next_at_least(prefix, need))
    cuts, at = [], 0
    for i in range(shards):
        fair = prefix[at] + (prefix[-1] - prefix[at]) / (shards - i)
        cut = bisect_right(prefix, fair) - 1
        if cut < last and fair - prefix[cut] > prefix[cut + 1] - fair:
            cut += 1
        furthest = bisect_right(prefix, prefix[at] + low) - 1
        at = max(at, min(max(cut, earliest[shards - 1 - i]), furthest))
        cuts.append(at)
    return cuts


def next_at_least(prefix: list[int], value: int) -> int:
    return max(0, bisect_right(prefix, value - 1))


def hash_ranges(rows: DataFrame, shared_bits: int) -> list[HashRange]:
    """Ranges of ``rows`` whose hashes share their first bits, in order."""
    start = F.shiftright("hash", HASH_BITS - shared_bits)
    sums = rows.groupBy(start.alias("start")).agg(F.sum("size").alias("size"), (F.min("hash") == F.max("hash")).alias("single"))
    return sorted(HashRange(r.start << (HASH_BITS - shared_bits), r["size"], r.single) for r in sums.collect())


def shard_starts(rows: DataFrame, shards: int) -> list[int]:
    """Hashes at which all shards but the first begin; shards left empty at the end have none."""
    bits = FIRST_RANGE_BITS
    ranges = hash_ranges(rows, bits)
    while wide := ranges_with_cuts(ranges, shards):
        # Splits only narrow down where cuts can fall, so all these ranges share equally many bits.
        starts = [ranges[i].start >> (HASH_BITS - bits) for i in wide]
        inside = rows.where(F.shiftright("hash", HASH_BITS - bits).isin(starts))
        bits = min(HASH_BITS, bits + max(1, FIRST_RANGE_BITS - len(wide).bit_length()))
        split = set(wide)
        ranges = sorted([r for i, r in enumerate(ranges) if i not in split] + hash_ranges(inside, bits))
    return [ranges[cut].start for cut in minimax_cuts([r.size for r in ranges], shards)[:-1] if cut < len(ranges)]


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into a shard and number it there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` from 0 and ``slot``, which runs from 0 without gaps in each
    shard. A null text counts as empty. Documents of equal text share a shard;
    repeated or null ids are numbered like any others. Other columns are left
    out. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        )
    )
    shard = sum(((F.col("hash") >= start).cast("int") for start in shard_starts(rows, shards)), F.lit(0))
    slices = min(MAX_SLICES, 1 + rows.count() // (SLICE_ROWS * shards))
    placed = rows.select(
        "doc_id",
        "size",
        "text_crc32",
        shard.alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slices)).alias("slice"),
    )
    before = (
        placed.groupBy("shard", "slice")
        .agg(F.count("*").alias("n"))
        .select(
            "shard",
            "slice",
            (F.sum("n").over(Window.partitionBy("shard").orderBy("slice")) - F.col("n")).alias("before"),
        )
    )
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size"))
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(before), ["shard", "slice"])  # at most shards x MAX_SLICES rows
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
    )


def run_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Spread all documents over shards of nearly equal bytes."""
    return assign_shards(read_documents(spark, data_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
