"""Mine hard negatives: rows of other labels that score nearly as high as a positive.

Rows are searched through an inverted multi-index. Each half of the vectors
has a codebook of its own, and a pair of codewords forms a cell. A half's score
with an anchor is at most that of its codeword plus what the codeword's radius
allows, so the sum over both halves bounds every score in a cell. A heap visits
the cells from the highest bound down and stops once no unvisited cell can
change the result: the search is exact, whatever the codebooks.

Rows are dealt into blocks of bounded size, each with its own index, and every
anchor visits every block. Positives are found first; their scores set the
windows in which negatives are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrelake.llm.tables import stored
from fibrelake.operators.relational import top_k_per_group

POSITIVES, NEGATIVES = 5, 5
# A negative scores at least this percentage of its positive.
LEAST_PERCENT = 80
# The codebooks are fitted on about this many rows, chosen by a hash; every row is indexed.
SAMPLE_ROWS = 20_000
# Numbers held in a block's vectors at most, rows that are worth a task of their own, and rows to a cell.
BLOCK_NUMBERS, TASK_ROWS, CELL_ROWS = 1 << 24, 4096, 64
# Rows scored between two looks at the bounds.
SCORED_TOGETHER = 4096


def codebook(points: np.ndarray, words: int) -> np.ndarray:
    """Codewords for the points, by a few rounds of k-means."""
    draw = np.random.default_rng(1)
    codes = points[draw.choice(len(points), min(words, len(points)), replace=False)]
    for _ in range(6):
        nearest = closest(points, codes)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(codes))[:, None]
        codes = np.where(counts > 0, sums / np.maximum(counts, 1), codes)
    return codes


def closest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.argmax(points @ codes.T - (codes**2).sum(axis=1) / 2, axis=1)


class MultiIndex:
    """Rows of one block in cells of two codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray]):
        self._middle, self._codes = codes[0].shape[1], codes
        halves = vectors[:, : self._middle], vectors[:, self._middle :]
        words = [closest(h, c) for h, c in zip(halves, codes)]
        self._radii = []
        for half, word, code in zip(halves, words, codes):
            radii = np.zeros(len(code))
            np.maximum.at(radii, word, np.linalg.norm(half - code[word], axis=1))
            self._radii.append(radii)
        cells = words[0] * len(codes[1]) + words[1]
        order = np.argsort(cells, kind="stable")
        self._ids, self._labels, self._vectors = ids[order], labels[order], vectors[order]
        self._starts = np.searchsorted(cells[order], np.arange(len(codes[0]) * len(codes[1]) + 1)).tolist()

    def _cells(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """All cells with their bounds, the highest first."""
        bounds = []
        for half, code, radii in zip((vector[: self._middle], vector[self._middle :]), self._codes, self._radii):
            length = np.linalg.norm(half)
            rounding = 1e-9 * length * (np.linalg.norm(code, axis=1) + radii)
            bounds.append(code @ half + length * radii + rounding)
        first, second = (np.argsort(-b) for b in bounds)
        a, b = bounds[0][first].tolist(), bounds[1][second].tolist()
        cells = (first[:, None] * len(b) + second).tolist()
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            yield -bound, cells[i][j]
            if j + 1 < len(b):
                heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (-a[i + 1] - b[0], i + 1, 0))

    def search(
        self, vector: np.ndarray, own_id: int, label: int, same: bool, windows: list[tuple[float, float]], k: int
    ) -> list[list[tuple[int, int]]]:
        """For each window of scores, its first ``k`` rows ``(-score, id)`` with the same or with another label."""
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        parts: list[slice] = []
        waiting = 0

        def score() -> None:
            vectors, ids, labels = (np.concatenate([x[p] for p in parts]) for x in (self._vectors, self._ids, self._labels))
            scores = vectors @ vector
            usable = ((labels == label) == same) & (ids != own_id)
            for w, (low, high) in enumerate(windows):
                rows = np.flatnonzero(usable & (scores >= low) & (scores <= high))
                if len(rows) > k:
                    rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
                new = zip((-scores[rows]).astype(np.int64).tolist(), ids[rows].tolist())
                best[w] = sorted([*best[w], *new])[:k]

        for bound, cell in self._cells(vector):
            if waiting >= SCORED_TOGETHER:
                score()
                parts, waiting = [], 0
            # A window is settled once no unvisited row can enter it or come before its last row.
            if all(bound < low or (len(b) == k and bound < -b[-1][0]) for b, (low, _) in zip(best, windows)):
                break
            start, stop = self._starts[cell : cell + 2]
            if start < stop:
                parts.append(slice(start, stop))
                waiting += stop - start
        if parts:
            score()
        return best


def _search(rows: DataFrame, anchors: DataFrame, codes: tuple[np.ndarray, np.ndarray], blocks: int, same: bool, k: int) -> DataFrame:
    """``(anchor_id, window, row_id, score)``: the first ``k`` rows of each anchor's windows in each block."""
    own = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int")
    placed = rows.select(own.alias("block"), F.lit(False).alias("asks"), "vec_id", "label", "vector", F.lit(None).cast("array<struct<low: bigint, high: bigint>>").alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "label", "vector", "windows")
    together = placed.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")

    def numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = batch.column(4).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return batch.column(2).to_numpy(), batch.column(3).to_numpy(), vectors.reshape(len(batch), -1)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            block, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(int)) != 0)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield int(block[a]), bool(asks[a]), batch.slice(a, b - a)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(runs(batches), key=lambda r: r[0]):
            index, held = None, []
            for _, asks, batch in block:
                if not asks:
                    held.append(numbers(batch))
                    continue
                if held:
                    index, held = MultiIndex(*map(np.concatenate, zip(*held)), codes), []
                if index is None:
                    continue
                out = []
                for row_id, label, vector, windows in zip(*numbers(batch), batch.column(5).to_pylist()):
                    found = index.search(vector, row_id, label, same, [(w["low"], w["high"]) for w in windows], k)
                    out += [(row_id, w, other, -order) for w, rows in enumerate(found) for order, other in rows]
                columns = zip(*out) if out else [[]] * 4
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor_id", "window", "row_id", "score"])

    return together.mapInArrow(search, "anchor_id long, window int, row_id long, score long")


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``rows`` has ``vec_id`` (long), ``label`` (int) and ``vector``, arrays of
    whole numbers of one length; other columns are left out, as are rows with a
    null in any of the three. The score of two rows is their inner product,
    exact below 2^53. An anchor's positives are its ``POSITIVES`` highest other
    rows with its label. Of the rows with another label that score
    ``LEAST_PERCENT`` to 100 percent of a positive, the ``NEGATIVES`` highest
    are returned. Equal scores go by ``vec_id``. Rows that repeat an id all
    take part; as an anchor, an id counts once.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "vector", is_anchor.alias("anchor"))
    rows = stored(rows.where("vec_id is not null and label is not null and vector is not null and size(vector) > 0"))
    count, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = size or 1
    tasks = min(-(-count // TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, tasks, -(-count * size // BLOCK_NUMBERS))
    share = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / max(count, 1))) + 1
    sample = np.array([r.vector for r in rows.where(share).select("vector").limit(2 * SAMPLE_ROWS).collect()], dtype=np.float64)
    sample = sample.reshape(-1, size) if len(sample) else np.zeros((1, size))
    words = max(1, int((count / blocks / CELL_ROWS) ** 0.5))
    codes = codebook(sample[:, : size // 2], words), codebook(sample[:, size // 2 :], words)

    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    everything = F.array(F.struct(F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    best = [F.col("score").desc(), F.col("row_id")]
    positives = _search(rows, anchors.withColumn("windows", everything), codes, blocks, True, POSITIVES)
    positives = top_k_per_group(positives, ["anchor_id"], best, POSITIVES, "place")
    listed = stored(positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("place", "row_id", "score"))).alias("positives")))
    windows = F.transform(
        "positives", lambda p: F.struct(F.ceil(p["score"] * LEAST_PERCENT / 100).alias("low"), p["score"].alias("high"))
    )
    negatives = _search(rows, anchors.join(listed, "vec_id").withColumn("windows", windows), codes, blocks, False, NEGATIVES)
    negatives = top_k_per_group(negatives, ["anchor_id", "window"], best, NEGATIVES)
    positive = F.element_at("positives", F.col("window") + 1)
    return negatives.join(listed.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id",
        positive["row_id"].alias("positive_id"),
        "rank",
        F.col("row_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
