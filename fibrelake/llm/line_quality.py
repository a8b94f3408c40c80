"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. A line's evidence is its own make-up and
that of its neighbours; the chain's transition weights tie adjacent labels
together. The forward-backward marginals of the lines, weighted by their
length, add up to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.llm.words import utf8

# The model is fitted on at most this many labelled documents, chosen by a hash
# of their id; longer texts than SAMPLE_BYTES are left out of the sample. Both
# bound what reaches the driver. Scores always use whole texts.
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 16_384
ACCEPT_SCORE = 0.3
# Texts are scored in portions of about this size, whatever the batch size.
PORTION_BYTES = 4 << 20

_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b".,;:'\"()-?",
    b"#*$%&<>",
    b"|",
    b"!",
]
_KIND_OF = np.full(256, len(_KINDS), dtype=np.uint8)
for _i, _members in enumerate(_KINDS):
    _KIND_OF[list(_members)] = _i


def line_evidence(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, line lengths, and where each text's lines begin.

    A line has the shares of capitals, digits, blanks, punctuation, markup
    symbols, bars and exclamation marks, its length, its mean word length, whether
    an earlier line of the text equals it, how many of its words equal the word
    before and how many are distinct, and the same of the line before and the
    line after (zeros at the ends of a text).
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = (ends - starts + 1).astype(np.float64)
    kind = _KIND_OF[data]
    shares = np.stack(
        [np.add.reduceat(kind == i, starts, dtype=np.int64) / size for i in range(len(_KINDS))], axis=1
    )
    first = np.concatenate(([0], np.cumsum([t.count(b"\n") + 1 for t in texts])))
    repeats = np.zeros((len(starts), 3))
    at = 0
    for text in texts:
        seen: set[bytes] = set()
        for line in text.split(b"\n"):
            if words := line.split():
                n = len(words)
                repeats[at] = line in seen, sum(map(eq, words, words[1:])) / n, len(set(words)) / n
                seen.add(line)
            at += 1
    word = size / (1 + shares[:, 2] * size)
    own = np.column_stack([shares, np.log1p(size) / 5, np.minimum(word, 40) / 10, repeats])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([np.ones(len(own)), own, before, after]), size, first


def _marginals(
    score: np.ndarray, first: np.ndarray, step: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """P(good) of each line, expected transition counts and the log partition sum.

    ``score`` is each line's log weight of good over bad. Texts advance
    together, longest first, so one array operation serves one line of each.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, count = first[:-1][order], lengths[order]
    active = np.searchsorted(-count, -np.arange(1, count[0] + 1), side="right")
    weight = np.exp(np.clip(score, -60, 60))
    pair = np.exp(step)
    ahead, behind = np.empty((len(score), 2)), np.ones((len(score), 2))
    log_sum = 0.0
    scale = np.empty(len(score))
    for t, n in enumerate(active):
        at = begin[:n] + t
        now = np.ones((n, 2)) if t == 0 else ahead[at - 1] @ pair
        now[:, 1] *= weight[at]
        scale[at] = now.sum(axis=1)
        ahead[at] = now / scale[at, None]
    log_sum = float(np.log(scale).sum())
    moves = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = begin[: active[t]] + t
        later = behind[at].copy()
        later[:, 1] *= weight[at]
        later /= scale[at, None]
        moves += pair * (ahead[at - 1].T @ later)
        behind[at - 1] = later @ pair.T
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), moves, log_sum


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, and of moves between bad (0) and good (1)."""

    weights: np.ndarray
    step: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean probability that a text's lines are good."""
        evidence, size, first = line_evidence(texts)
        good, _, _ = _marginals(evidence @ self.weights, first, self.step)
        return np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good, given its share of good lines."""
        return 1 / (1 + np.exp(-self.slope * _logit(self.good_share(texts)) - self.shift))


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit(texts: list[bytes], good: Iterable[int]) -> LineModel:
    """Fit the chain, then the scale that turns shares of good lines into scores.

    Only documents are labelled, and a bad document may hold ordinary lines.
    So the chain is fitted with every line under its document's label, and
    again with those lines of bad documents taken as good that the first fit
    finds more like the lines of good documents. Without examples every text
    scores 0.5.
    """
    if not texts:
        return LineModel(np.zeros(1 + 3 * (len(_KINDS) + 5)), np.zeros((2, 2)), 0.0)
    evidence, size, first = line_evidence(texts)
    document = np.asarray(list(good), dtype=float)
    whole = np.repeat(document, np.diff(first))
    model = _fit_chain(evidence, first, whole)
    odds = evidence @ model.weights
    usual = np.quantile(odds[whole == 1], 0.5) if whole.any() else np.inf
    model = _fit_chain(evidence, first, np.where(odds >= usual, 1.0, whole))
    x = _logit(model.good_share(texts))
    slope, shift = 1.0, 0.0
    for _ in range(500):
        miss = 1 / (1 + np.exp(-slope * x - shift)) - document
        slope -= 0.1 * float((miss * x).mean() + 1e-3 * slope)
        shift -= 0.5 * float(miss.mean() + 1e-3 * shift)
    return LineModel(model.weights, model.step, slope, shift)


def _fit_chain(
    evidence: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int = 250, decay: float = 1e-5
) -> LineModel:
    """Maximum conditional likelihood of the line labels, by gradient steps."""
    width = evidence.shape[1]
    theta = np.zeros(width + 4)
    seen = np.zeros((2, 2))
    inner = np.ones(len(label), dtype=bool)
    inner[first[:-1]] = False
    np.add.at(seen, (label[np.flatnonzero(inner) - 1].astype(int), label[inner].astype(int)), 1)
    mean, speed = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, rounds + 1):
        expected, moves, _ = _marginals(evidence @ theta[:width], first, theta[width:].reshape(2, 2))
        slope = np.concatenate([evidence.T @ (expected - label), (moves - seen).ravel()]) / len(label) + decay * theta
        mean = 0.9 * mean + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        theta = theta - 0.2 * (mean / (1 - 0.9**i)) / (np.sqrt(speed / (1 - 0.99**i)) + 1e-8)
    return LineModel(theta[:width], theta[width:].reshape(2, 2))


def fit_line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on a bounded sample of the labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a
    null in either are passed over.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(SAMPLE_DOCUMENTS)
    )
    sample = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .where(F.octet_length("text") <= SAMPLE_BYTES)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("text").cast("binary").alias("text"), "quality")
        .limit(2 * SAMPLE_DOCUMENTS)
        .collect()
    )
    sample.sort(key=lambda row: (row.doc_id, row.text, row.quality))
    return fit([bytes(row.text) for row in sample], [row.quality for row in sample])


def quality_score(text: Column | str, model: LineModel) -> Column:
    """Column of document scores; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts, out, start = utf8(column), [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= PORTION_BYTES):
                size += len(texts[end])
                end += 1
            out.extend(model.scores(texts[start:end]))
            start = end
        return pa.array(out, pa.float64())

    return score(text)


def held_out() -> Column:
    """One document in five, by its id, is never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with a model fitted on labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    model = fit_line_model(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= ACCEPT_SCORE, 1).otherwise(0)
    )
