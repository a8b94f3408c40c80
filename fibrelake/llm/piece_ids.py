"""SentencePiece ids of texts and texts of ids, through a table of distinct words.

In a vocabulary whose pieces hold white-space markers only at their start, no
merge reaches across the beginning of a marked word (a run of markers and what
follows up to the next one). A text's ids are then those of its marked words, one
after the other. Each task keeps a table of the marked words that it has met,
segments a word when it first appears and afterwards only looks it up. Texts
never leave their task: a table shared by all tasks would move every word of
the corpus twice to save segmenting common words once per task.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.llm.tables import read_documents
from fibrelake.llm.tokens import vocabulary_folder
from fibrelake.llm.words import utf8

MODEL = "piece_bpe_32k.model"
MARKED_WORD = re.compile("[ ▁]+[^ ▁]*")
# Bounds of a task's table. Longer words are segmented each time they occur,
# and a full table starts anew.
TABLE_WORDS, TABLE_WORD_LENGTH = 500_000, 200


class MarkedWords:
    """A SentencePiece model with a table of the marked words segmented so far.

    Raises ``ValueError`` for a model whose pieces can cross the start of a
    marked word, or that does not keep every character of a text.
    """

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(i) for i in ids]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path}: pieces reach across white space")
        if self._model.normalize(" ﬁ  Å ") != "▁▁ﬁ▁▁Å▁" or not any(map(self._model.is_byte, ids)):
            raise ValueError(f"{path}: the model does not keep every character of a text")
        # How many bytes of a text each piece stands for, a marker being three.
        self._sizes = np.array([1 if self._model.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces)])
        self._first, self._last = (np.array([i], dtype="<u4").tobytes() for i in (self._model.bos_id(), self._model.eos_id()))
        self._table: dict[str, bytes] = {}

    def _segment(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each marked word, from one call of the library for all of them."""
        # The library itself puts a marker before a text, unless that is empty.
        ids = self._model.encode("".join(words)[1:], num_threads=1) or [self._model.piece_to_id("▁")]
        ids = np.array(ids, dtype="<u4")
        ends = np.cumsum([len(w.encode()) + 2 * w.count(" ") for w in words])
        stops = (4 * np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 4).tolist()
        data = ids.tobytes()
        return {w: data[a:b] for w, a, b in zip(words, [0, *stops], stops)}

    def encode(self, text: str) -> bytes:
        """Ids of a text between begin and end ids, as little-endian unsigned 32-bit integers."""
        words = MARKED_WORD.findall(" " + text) if text else []
        ids = list(map(self._table.get, words))
        if None in ids:
            # In order: markers without a word only end a text, and would join those of a word after them.
            new = self._segment(list(dict.fromkeys(w for w, known in zip(words, ids) if known is None)))
            ids = [known or new[w] for w, known in zip(words, ids)]
            if len(self._table) + len(new) > TABLE_WORDS:
                self._table.clear()
            self._table.update((w, i) for w, i in new.items() if len(w) <= TABLE_WORD_LENGTH)
        return b"".join([self._first, *ids, self._last])

    def decode(self, ids: bytes) -> str:
        return self._model.decode(np.frombuffer(ids, dtype="<u4").tolist())


_LOADED: dict[str, MarkedWords] = {}


def marked_words(path: str) -> MarkedWords:
    """The model at ``path`` with its table, loaded once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = MarkedWords(path)
    return _LOADED[path]


def encode_pieces(text: str | Column, folder: str | None = None, model: str = MODEL) -> Column:
    """Ids of each text, begin and end ids included, as the library gives them.

    The result is binary, four bytes an id, the lowest first. A null text
    counts as empty and has the begin and end ids only.
    """
    path = os.path.join(vocabulary_folder(folder), model)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        words = marked_words(path)
        return pa.array([words.encode(t.decode("utf-8", "replace")) for t in utf8(texts)], pa.binary())

    return encoded(text)


def decode_pieces(ids: str | Column, folder: str | None = None, model: str = MODEL) -> Column:
    """The text of ids as ``encode_pieces`` gives them; null for null."""
    path = os.path.join(vocabulary_folder(folder), model)

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        words = marked_words(path)
        return pa.array([None if r is None else words.decode(r) for r in rows.to_pylist()], pa.string())

    return decoded(ids)


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode its ids again: their number and both checksums."""
    docs = read_documents(spark, data_dir).select("doc_id", encode_pieces("text").alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_pieces("ids").cast("binary"), 256).alias("decoded_sha256"),
    )
