"""Similarity join of documents on their word shingles, with Bayesian pruning.

Two documents are linked when the Jaccard similarity of their five-word
shingles reaches the threshold. The join runs in three steps:

1. Documents with the same shingles are one item from here on. Bands of
   MinHash values bring similar items together; items that share a band, even
   through others, form a cluster, so every candidate pair lies in one cluster.
2. Inside a cluster, pairs compare their MinHash values a few at a time. A pair
   is dropped as soon as the posterior probability that it reaches the
   threshold falls below a tolerance. Every other pair is verified exactly.
3. Links are counted and joined up to classes.

Large clusters are cut into blocks and each task compares two blocks. Pairs
are never written out, only each item's links and the item it is joined to.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.llm.tables import read_documents, stored
from fibrelake.llm.words import shingles, utf8
from fibrelake.operators.graph import edge_components
from fibrelake.operators.relational import bounded_broadcast

THRESHOLD = 0.8
# The values are dealt into 25 bands of 6 in three different ways. All bands
# together miss a pair at the threshold once in 5 million times, a single deal
# once in 2,000 times.
BANDS, ROWS, DEALS = 25, 6, 3
# Values compared before each look at the posterior.
STEP = 15
TOLERANCE = 1e-9
# Bounds of one block of a cluster.
BLOCK_ITEMS, BLOCK_BYTES = 256, 4 << 20
# Up to this many rows of five numbers, the list of candidates goes to every
# task that reads texts; a longer list and the texts are shuffled.
BROADCAST_ROWS = 1_000_000

_SEEDS = np.array([xxhash.xxh64_intdigest(i.to_bytes(2, "little"), seed=11) for i in range(2 * BANDS * ROWS)], dtype=np.uint64)
# The values of each band; the first deal keeps their order.
_DEALT = np.concatenate(
    [np.arange(BANDS * ROWS)]
    + [np.argsort([xxhash.xxh64_intdigest(i.to_bytes(2, "little"), seed=100 + deal) for i in range(BANDS * ROWS)]) for deal in range(1, DEALS)]
).reshape(DEALS * BANDS, ROWS)


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` MinHash values of a set of shingle hashes."""
    factor, shift = _SEEDS[::2] | np.uint64(1), _SEEDS[1::2]
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 4096):
        part = np.multiply.outer(factor, hashes[at : at + 4096]) + shift[:, None]
        least = np.minimum(least, part.min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Fewest equal values after each step that keep a pair in play.

    With a uniform prior, the similarity given m equal values of n follows a
    beta distribution, and the probability that it reaches the threshold is
    that of at most m successes in n + 1 draws at the threshold.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def similar_pairs(
    sets: list[np.ndarray], side: np.ndarray, threshold: float, bounds: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """Each item with the later items it is similar to.

    ``side`` is 0 or 1 by block; with both present only pairs across the two
    are compared.
    """
    values = np.stack([min_hashes(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(codes.max() + 1, dtype=bool)
    across = side.any() and not side.all()
    order = np.arange(len(sets))
    for a in range(len(sets)):
        others = order[(side == 1)] if across else order[a + 1 :]
        if across and side[a]:
            continue
        small, large = np.minimum(sizes[a], sizes[others]), np.maximum(sizes[a], sizes[others])
        others = others[small >= threshold * large]
        equal = np.zeros(len(others), dtype=np.int64)
        for i, least in enumerate(bounds):
            part = slice(i * STEP, (i + 1) * STEP)
            equal += (values[others, part] == values[a, part]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
            if not len(others):
                break
        if not len(others):
            continue
        own = codes[starts[a] : starts[a] + sizes[a]]
        marked[own] = True
        if len(others) * 8 > len(sets):
            common = np.add.reduceat(marked[codes], starts, dtype=np.int64)[others]
        else:
            common = np.array([np.count_nonzero(marked[codes[starts[b] : starts[b] + sizes[b]]]) for b in others])
        marked[own] = False
        linked = others[common >= threshold * (sizes[a] + sizes[others] - common) - 1e-9]
        if len(linked):
            yield a, linked


def link_block(
    items: list[int], copies: np.ndarray, texts: list[bytes], part: np.ndarray, threshold: float, bounds: tuple[int, ...]
) -> list[tuple[int, int, int]]:
    """Items with links in this block pair: item, an item it is joined to, linked documents."""
    root = list(range(len(items)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = np.zeros(len(items), dtype=np.int64)
    side = (part != part.min()).astype(np.int64)
    for a, others in similar_pairs([shingles(t) for t in texts], side, threshold, bounds):
        links[a] += copies[others].sum()
        links[others] += copies[a]
        for b in others:
            x, y = find(a), find(int(b))
            root[max(x, y)] = min(x, y)
    return [(items[i], items[find(i)], int(links[i])) for i in np.flatnonzero(links)]


def _content(texts: DataFrame) -> DataFrame:
    """Adds each text's size, the hash of its shingle set and the hashes of its bands."""

    @F.arrow_udf("content string, bands array<bigint>")
    def described(column: pa.Array) -> pa.Array:
        out = []
        for text in utf8(column):
            found = shingles(text)
            bands = None
            if len(found):
                rows = min_hashes(found)[_DEALT]
                bands = [
                    int.from_bytes(xxhash.xxh64_digest(r.tobytes(), seed=i), "little", signed=True)
                    for i, r in enumerate(rows)
                ]
            out.append((xxhash.xxh3_128_hexdigest(found.tobytes()), bands))
        return pa.array(out, pa.struct([("content", pa.string()), ("bands", pa.list_(pa.int64()))]))

    return texts.select("doc_id", F.octet_length("text").alias("size"), described("text").alias("d")).select(
        "doc_id", "size", "d.*"
    )


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Class and number of links of every document.

    Returns ``doc_id``, ``class_id`` (the smallest id among the documents it is
    linked to, directly or through others, or its own) and ``links`` (how many
    other documents reach the threshold with it, copies counted). Texts
    without words, nulls included, are copies of each other and of nothing
    else. Shorter texts than a shingle are compared as one shingle. Rows that
    repeat an id belong to one class; rows without an id are left out, as are
    other columns.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(_content(texts))
    items = stored(
        rows.groupBy("content").agg(
            F.min("doc_id").alias("item"),
            F.count("*").alias("copies"),
            F.max("size").alias("size"),
            F.first("bands", ignorenulls=True).alias("bands"),
        )
    )
    banded = items.select("item", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("item").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = edge_components(banded.join(hubs, "band").select(F.col("item").alias("a"), "b").where("a != b"))
    clusters = stored(
        clusters.select(F.col("node").alias("item"), F.col("component").alias("cluster")).join(
            items.groupBy("item").agg(F.sum("copies").alias("copies"), F.max("size").alias("size")), "item"
        )
    )
    blocks = clusters.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ITEMS, F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    compared = (
        clusters.join(blocks, "cluster")
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("item").alias("doc_id"),
            "copies",
            "part",
            F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other")).alias("pair"),
            (F.col("part") == F.col("other")).alias("inner"),
        )
    )
    # Few documents have candidates; joined this way only their texts are moved.
    compared = bounded_broadcast(stored(compared), BROADCAST_ROWS)
    edges = stored(_linked(texts.join(compared, "doc_id"), threshold))
    classes = edge_components(edges.select(F.col("item").alias("a"), F.col("joined").alias("b")))
    linked = (
        edges.groupBy("item")
        .agg(F.sum("links").alias("near"))
        .join(classes.select(F.col("node").alias("item"), "component"), "item")
    )
    found = (
        items.join(linked, "item", "left")
        .where((F.col("copies") > 1) | F.col("near").isNotNull())
        .select(
            "content",
            F.coalesce("component", "item").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
        )
    )
    return rows.join(found, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def _linked(members: DataFrame, threshold: float) -> DataFrame:
    """Compare the members of each block pair, one pair after the other."""
    bounds = least_matches(threshold, TOLERANCE)
    key = members.schema["doc_id"].dataType.simpleString()
    ordered = members.select("pair", "doc_id", "copies", "part", "inner", "text").repartition("pair")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[tuple]) -> list[tuple[int, int, int]]:
            # Two blocks of a cluster meet here; pairs inside one are left to its own task.
            _, items, copies, part, inner, texts = zip(*rows)
            if len(rows) < 2 or (not all(inner) and len(set(part)) < 2):
                return []
            return link_block(list(items), np.array(copies), list(texts), np.array(part), threshold, bounds)

        def output(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
            columns = zip(*found) if found else ([], [], [])
            types = (kind, kind, pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["item", "joined", "links"]
            )

        rows: list[tuple] = []
        for batch in batches:
            kind = batch.schema.field(1).type
            columns = [c.to_pylist() for c in batch.columns[:-1]] + [utf8(batch.column(5))]
            found: list[tuple[int, int, int]] = []
            for row in zip(*columns, strict=True):
                if rows and rows[-1][0] != row[0]:
                    found += block(rows)
                    rows = []
                rows.append(row)
            yield output(found)
        if rows:
            yield output(block(rows))

    return ordered.sortWithinPartitions("pair").mapInArrow(compare, f"item {key}, joined {key}, links long")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all documents that share at least 80 percent of their five-word shingles."""
    return near_duplicates(read_documents(spark, data_dir))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class of near duplicates, with all its columns.

    The document with the smallest id stays. Rows that share an id are only
    reduced if their texts are near duplicates; rows without an id stay as
    they are.
    """
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        classes = near_duplicates(docs, threshold)
        dropped = stored(classes.where("doc_id != class_id").select("doc_id").distinct())
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    # Here an id does not tell rows apart, but id and text together do.
    row = F.xxhash64("doc_id", "text")
    classes = near_duplicates(named.select(row.alias("doc_id"), "text"), threshold)
    classes = classes.select(F.col("doc_id").alias("_row"), "class_id").distinct()
    first = F.min(F.struct("doc_id", "_row"))["_row"].alias("_row")
    kept = stored(named.select("doc_id", row.alias("_row")).join(classes, "_row").groupBy("class_id").agg(first).select("_row"))
    once = named.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"])
    return once.select(*docs.columns).unionByName(docs.where("doc_id is null"))
