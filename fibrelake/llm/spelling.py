"""Group spelling variants: words one letter apart, led back to their common form.

Two words that differ by one inserted, deleted or replaced letter share the
left or the right half of either of them. An FM-index of a block of words finds
the words that end with a half, and extends the match to the left allowing one
error; the index of the reversed words does the same for words that begin with
a half. Matches are intervals of ranks among the sorted suffixes, so words in
common are walked through together.

Words meet in blocks of bounded size: a word can only be near words that have
its first or its last ``KEY_LETTERS`` letters. Where very many words share
these, they are dealt over several blocks and each of them is looked up in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrelake.llm.tables import stored
from fibrelake.operators.relational import bounded_broadcast

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Shorter words are too easily near others by chance. Halves of the words
# compared must have KEY_LETTERS letters at least.
LEAST_LENGTH, KEY_LETTERS = 7, 3
LEAST_COUNT = 2
# How much more common a word must be than a variant that is led back to it.
LEAST_RATIO = 10
BLOCK_WORDS = 50_000
SEARCHED_TOGETHER = 10_000


class SuffixIndex:
    """FM-index of distinct words, each closed by a delimiter."""

    def __init__(self, words: list[str]):
        self._words = words
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype="<u4")
        self._letters = np.unique(text)
        text = np.searchsorted(self._letters, text)
        size, ends = len(text), np.flatnonzero(text == 0)
        # Ranks of suffixes by their first 1, 2, 4... letters. Delimiters differ, so that no comparison passes one.
        rank = text + len(words)
        rank[ends] = np.arange(len(ends))
        width = 1
        while True:
            after = np.append(rank[width:], np.zeros(min(width, size), dtype=np.int64))
            order, rank = np.unique(rank * (size + len(self._letters)) + after, return_inverse=True)
            if len(order) == size:
                break
            width *= 2
        self._before = np.empty(size, dtype=np.int64)
        self._before[rank] = np.roll(text, 1)
        starts = np.roll(ends + 1, 1)
        starts[0] = 0
        self._by_rank = np.argsort(rank[starts])
        by_letter = np.argsort(self._before, kind="stable")
        self._size, self._steps = size, self._before[by_letter] * size + by_letter

    def _extend(self, bound: np.ndarray, letter: np.ndarray | int) -> np.ndarray:
        """Where a bound of an interval lies once ``letter`` precedes its suffixes."""
        return np.searchsorted(self._steps, letter * self._size + bound)

    def _preceding(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every interval with each letter that can stand before it."""
        n = len(self._letters)
        few = high - low <= n
        sizes = (high - low)[few]
        rows = np.arange(sizes.sum()) + np.repeat(low[few] - np.cumsum(sizes) + sizes, sizes)
        pairs = np.unique(np.repeat(np.flatnonzero(few), sizes) * n + self._before[rows])
        pairs = np.concatenate([pairs, np.add.outer(np.flatnonzero(~few) * n, np.arange(n)).ravel()])
        pairs = pairs[pairs % n > 0]
        return pairs // n, pairs % n

    def near(self, words: list[str], halves: list[int]) -> Iterator[tuple[int, int]]:
        """Pairs ``(i, j)``: indexed word j is one error from ``words[i]`` and ends like it from letter ``halves[i]`` on."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        known = np.searchsorted(self._letters, text)
        missing = self._letters[np.minimum(known, len(self._letters) - 1)] != text
        text = np.where(missing, len(self._letters), known)
        left = np.array([len(w) for w in words], dtype=np.int64)
        start, half = np.cumsum(left) - left, np.array(halves, dtype=np.int64)
        # Searches: the word, how many of its letters are left to match, and the interval of suffixes that match so far.
        exact = np.stack([np.arange(len(words)), left, np.zeros_like(left), np.full_like(left, len(self._words))])
        erring = np.empty((4, 0), dtype=np.int64)
        pairs = []
        while exact.size or erring.size:
            word, left, low, high = exact[:, exact[1] <= half[exact[0]]]
            which, letter = self._preceding(low, high)
            longer = np.stack([word[which], left[which], self._extend(low[which], letter), self._extend(high[which], letter)])
            replaced = longer[:, left[which] > 0] - np.array([[0], [1], [0], [0]])
            replaced = replaced[:, text[start[replaced[0]] + replaced[1]] != letter[left[which] > 0]]
            shorter = np.stack([word, left - 1, low, high])[:, left > 0]
            erring = np.concatenate([self._match(text, start, erring), longer, replaced, shorter], axis=1)
            exact = self._match(text, start, exact)
            word, _, low, high = erring[:, erring[1] == 0]
            at, end = self._extend(low, 0), self._extend(high, 0)
            pairs.append(word[at < end] * len(self._words) + self._by_rank[at[at < end]])
            erring = erring[:, erring[1] > 0]
        for pair in np.unique(np.concatenate(pairs)) if pairs else ():
            yield divmod(int(pair), len(self._words))

    def _match(self, text: np.ndarray, start: np.ndarray, searches: np.ndarray) -> np.ndarray:
        """The searches that can match one more letter of their word."""
        word, left, low, high = searches[:, searches[1] > 0]
        letter = text[start[word] + left - 1]
        grown = np.stack([word, left - 1, self._extend(low, letter), self._extend(high, letter)])
        return grown[:, grown[2] < grown[3]]


def word_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters in a text, A to Z in lower case.

    Shorter runs than ``least_length`` are left out; a null text has none.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.filter(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0)), lambda w: F.length(w) >= least_length)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``(word, n)``: how many words are near it, and the most common of them.

    Returns ``word, n, n_near, near, near_n``; of equally common near words the
    first in code-point order counts. Words must be distinct and have at least
    ``2 * KEY_LETTERS`` letters.
    """
    sides = vocabulary.select(
        "word",
        "n",
        F.explode(F.array(F.struct(F.lit(True).alias("ending"), F.right("word", F.lit(KEY_LETTERS)).alias("key")),
                          F.struct(F.lit(False).alias("ending"), F.left("word", F.lit(KEY_LETTERS)).alias("key")))).alias("side"),
    ).select("word", "n", "side.*")
    sizes = sides.groupBy("ending", "key").agg(F.count("*").alias("words"))
    blocks = max(1, -(-(sizes.agg(F.sum("words")).first()[0] or 0) // BLOCK_WORDS))
    crowded = sizes.where(F.col("words") > BLOCK_WORDS).select("ending", "key", F.ceil(F.col("words") / BLOCK_WORDS).cast("int").alias("shares"))
    dealt = (
        sides.join(bounded_broadcast(crowded), ["ending", "key"], "left")
        .withColumn("shares", F.coalesce("shares", F.lit(1)))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select(
            "ending",
            F.pmod(F.xxhash64("ending", "key") + F.col("share"), F.lit(blocks)).alias("block"),
            (F.col("share") != F.pmod(F.xxhash64("word"), F.col("shares"))).alias("guest"),
            "word",
            "n",
        )
    )
    # Words that end alike are searched together, which keeps to the same parts of the index.
    read_from_end = F.when(F.col("ending"), F.reverse("word")).otherwise(F.col("word"))
    placed = dealt.repartition("ending", "block").sortWithinPartitions("ending", "block", "guest", read_from_end)
    found = placed.mapInArrow(_search_blocks, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near"))).alias("best")
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best).select(
        "word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")
    )


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the words of each block, which come ordered, the indexed ones first."""
    names = ["word", "n", "n_near", "near", "near_n"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]

    def answers(index: SuffixIndex, own: list[tuple], asked: list[tuple], ending: bool) -> pa.RecordBatch:
        near: list[list[tuple[int, str]]] = [[] for _ in asked]
        words = [r[3] if ending else r[3][::-1] for r in asked]
        halves = [len(w) // 2 if ending else len(w) - len(w) // 2 for w in words]
        for i, j in index.near(words, halves):
            word, other, n = asked[i][3], own[j][3], own[j][4]
            # A near word with the same right half is found among the endings already.
            if ending or not other.endswith(word[len(word) // 2 :]):
                near[i].append((-n, other))
        best = [min(found, default=(None, None)) for found in near]
        rows = [(r[3], r[4], len(f), word, n and -n) for r, f, (n, word) in zip(asked, near, best, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    for (ending, _), block in groupby(rows, key=lambda r: r[:2]):
        own, index = [], None
        for guest, part in groupby(block, key=lambda r: r[2]):
            if not guest:
                own = list(part)
                index = SuffixIndex([r[3] if ending else r[3][::-1] for r in own])
                part = iter(own)
            while index and (asked := list(islice(part, SEARCHED_TOGETHER))):
                yield answers(index, own, asked, ending)


def spelling_variants(words: DataFrame) -> DataFrame:
    """The common form of each word that is long and frequent enough.

    ``words`` has one row per occurrence, with a column ``word``. Returns
    ``word``; ``form``, its most common near word if that is ``LEAST_RATIO``
    times as common, else null; ``root``, reached by going from form to form;
    ``n``, its occurrences; ``n_near``, its near words; and ``form_n``, the
    form's occurrences. Nulls, words under ``LEAST_LENGTH`` letters and those
    with fewer than ``LEAST_COUNT`` occurrences take no part.
    """
    counted = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= LEAST_COUNT))
    led = F.col("near_n") >= LEAST_RATIO * F.col("n")
    found = stored(
        near_words(vocabulary).select(
            "word", "n", "n_near", F.when(led, F.col("near")).alias("form"), F.when(led, F.col("near_n")).alias("form_n")
        )
    )
    forms = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = found.withColumn("root", F.coalesce("form", "word"))
    # Each form is LEAST_RATIO times as common as the one before it, which bounds the way to the root.
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(int(log(most / LEAST_COUNT, LEAST_RATIO) + 1e-9) - 1):
        rooted = rooted.join(forms, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
