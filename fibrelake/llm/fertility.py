"""Quality rules on how a public vocabulary breaks a document up.

Ordinary prose of a language gives a steady number of characters per token, a
small share of tokens that stand for single raw bytes, and tokens of a certain
variety. Documents far outside the band of their language are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.llm.tables import read_documents, stored
from fibrelake.llm.tokens import vocabulary_folder, word_pieces
from fibrelake.llm.words import utf8, windows, word_hashes

# How far a measure may lie below and above its language's median, in
# interquartile ranges, and the narrowest range, for languages whose documents
# hardly differ. Texts of fewer than STEADY_WORDS words vary more, so their
# bands widen with the square root of what is missing.
BANDS = {
    "chars_per_token": (3.0, 3.0, 0.01),
    "byte_share": (4.5, 4.5, 0.02),
    "token_entropy": (1.5, 4.5, 0.1),
}
STEADY_WORDS = 200
MIN_WORDS = 50
# A language with fewer usable documents is judged by the band of its script.
LEAST_DOCUMENTS = 20
_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))
_CONTINUATION_AND_BLANK = bytes([*range(0x80, 0xC0), *range(9, 14), 32])
# Bytes that begin a letter, by script: Latin, Greek, Cyrillic, Armenian and
# Hebrew, Arabic, Indic and Thai, other alphabets, Chinese and Japanese, Korean.
_LETTERS = [
    [*range(65, 91), *range(97, 123), *range(0xC3, 0xCC)], [0xCE, 0xCF], range(0xD0, 0xD5), range(0xD5, 0xD8),
    range(0xD8, 0xDE), [0xE0], [0xE1], range(0xE3, 0xEA), range(0xEA, 0xEE),
]
_NOT_LETTERS = [bytes(set(range(256)) - set(letters)) for letters in _LETTERS]

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script bigint, chars_per_token double, byte_share double, token_entropy double"
)


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    found = windows(word_hashes(words), size)
    if not len(found):
        return 0
    order = np.argsort(found, kind="stable")
    same = found[order[1:]] == found[order[:-1]]
    again = np.zeros(len(found), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for i in range(size):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.split(None, 1)]
    return len(lines) - len(set(lines))


def main_script(text: bytes) -> int:
    """Number of the script that most letters of the text belong to."""
    counts = [len(text.translate(None, others)) for others in _NOT_LETTERS]
    return counts.index(max(counts))


def measure(text: bytes, pieces) -> tuple:
    words = text.split()
    chars = len(text.translate(None, _CONTINUATION_AND_BLANK))
    ids = pieces.encode(words)
    share = entropy = per_token = None
    if len(ids):
        counts = np.bincount(ids)
        counts = counts[counts > 0] / len(ids)
        entropy = float(-(counts * np.log2(counts)).sum()) + 0.0
        share, per_token = float(pieces.is_byte[ids].mean()), chars / len(ids)
    return (
        len(words),
        chars,
        len(text.translate(None, _NOT_SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
        main_script(text),
        per_token,
        share,
        entropy,
    )


def fertility_rules(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Measure every text and judge it by the band of its language.

    Returns ``doc_id``, ``lang``, the measures, ``base_failed`` (under 50
    words, or more than half of the words inside repeated three-word windows)
    and ``kept``. Bands lie around the median of all documents of the language
    that pass the base rules, widened as ``BANDS`` says. Languages with fewer
    than ``LEAST_DOCUMENTS`` of those are judged by all documents in their script.
    A null language is a group of its own and a null text counts as empty:
    its token measures are null and it fails the base rules. Other columns
    are left out.
    """
    folder = vocabulary_folder(vocabulary)

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        pieces = word_pieces(folder)
        kind = pa.struct([(m.split()[0], pa.float64() if m.endswith("double") else pa.int64()) for m in MEASURES.split(",")])
        return pa.array([measure(t, pieces) for t in utf8(texts)], kind)

    rows = stored(
        docs.select("doc_id", "lang", measured("text").alias("m"))
        .select("doc_id", "lang", "m.*")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        )
    )
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_quartiles") for m in BANDS]
    usable = rows.where(~F.col("base_failed"))
    by_language = usable.groupBy(F.col("lang").alias("usual_lang")).agg(*quartiles, F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    by_script = usable.groupBy(F.col("script").alias("usual_script")).agg(*[q.alias(f"{m}_script") for m, q in zip(BANDS, quartiles)])
    stretch = F.sqrt(STEADY_WORDS / F.least(F.greatest("n_words", F.lit(1)), F.lit(STEADY_WORDS)))
    inside = F.lit(True)
    for m, (below, above, least) in BANDS.items():
        low, middle, high = (F.coalesce(f"{m}_quartiles", f"{m}_script")[i] for i in range(3))
        spread = F.greatest(high - low, F.lit(least)) * stretch
        inside &= F.coalesce(F.col(m).between(middle - below * spread, middle + above * spread), F.lit(True))
    return (
        rows.join(F.broadcast(by_language), F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
        .join(F.broadcast(by_script), F.col("script") == F.col("usual_script"), "left")
        .withColumn("kept", ~F.col("base_failed") & inside)
        .select(*[c for c in rows.columns if c != "script"], "kept")
    )


def run_fertility_rules(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Judge every document by how a public vocabulary breaks it up."""
    return fertility_rules(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "byte_share", "token_entropy",
    )
