"""Pack documents into fixed-length training sequences, keeping their order.

Cuts between sequences fall at ends of documents or sentences. Dynamic
programming picks those that minimise padding plus a penalty for every cut
inside a document. Only a sentence longer than a whole sequence is cut inside.
A sequence that ends at a boundary can begin at any earlier
boundary within its length, so the best beginning is the minimum of a sliding
window, kept in a monotone queue.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.llm.tables import read_documents
from fibrelake.llm.tokens import byte_pairs, vocabulary_folder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Penalties of a cut, in padding tokens it may save.
SENTENCE_PENALTY = 2
BROKEN_SENTENCE_PENALTY = 8
# Sentences that fit no sequence may be cut every so many tokens.
BROKEN_SENTENCE_STEP = 32
# Cuts are chosen over portions of about this many tokens at a time; what
# follows a portion's last cut goes on into the next.
PORTION_TOKENS = 1 << 20


def choose_cuts(ends: list[int], penalties: list[int], limit: int, final: bool) -> list[int]:
    """The cheapest cuts of a run of tokens into sequences of at most ``limit``.

    ``ends`` are the allowed cuts, ascending and at most ``limit`` apart,
    the last being the end of the run. Unless ``final``, the tokens after the
    last cut stay for the next run.
    """
    at = [0, *ends]
    cost, origin = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0][1]] < end - limit:
            queue.popleft()
        least, origin[j] = queue[0]
        cost[j] = least + limit - end + penalties[j - 1]
        value = cost[j] + end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    j = len(at) - 1
    if not final:
        j = min((k for k in range(1, len(at)) if at[k] > at[-1] - limit), key=lambda k: (cost[k], -k))
    cuts = []
    while j:
        cuts.append(at[j])
        j = origin[j]
    return cuts[::-1]


def boundaries(ids: np.ndarray, ends_sentence: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts within one document's tokens, and the penalty of each."""
    cuts = np.flatnonzero(ends_sentence[ids[:-1]]) + 1
    # A marker of the document's end that follows a sentence stays with it.
    cuts = np.append(cuts[cuts < len(ids) - 1], len(ids))
    penalty = np.full(len(cuts), SENTENCE_PENALTY)
    penalty[-1] = 0
    lengths = np.diff(cuts, prepend=0)
    long = lengths > limit
    if long.any():
        step = min(BROKEN_SENTENCE_STEP, limit)
        inside = np.concatenate([np.arange(end - length + step, end, step) for end, length in zip(cuts[long], lengths[long])])
        order = np.argsort(np.concatenate([cuts, inside]))
        penalty = np.concatenate([penalty, np.full(len(inside), BROKEN_SENTENCE_PENALTY)])[order]
        cuts = np.concatenate([cuts, inside])[order]
    return cuts, penalty


class _Packer:
    """Sequences of one partition's documents, in order."""

    def __init__(self, limit: int, first_sequence: int):
        self.limit, self.sequence = limit, first_sequence
        self.open: list[tuple] = []  # (doc_id, tokens of the document, start, ids)
        self.cuts: list[np.ndarray] = []
        self.penalties: list[np.ndarray] = []
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray, ends_sentence: np.ndarray) -> None:
        cuts, penalty = boundaries(ids, ends_sentence, self.limit)
        self.open.append((doc_id, len(ids), 0, ids))
        self.cuts.append(cuts + self.tokens)
        self.penalties.append(penalty)
        self.tokens += len(ids)

    def flush(self, final: bool) -> Iterator[tuple]:
        if not self.open:
            return
        ends, penalties = np.concatenate(self.cuts), np.concatenate(self.penalties)
        cuts = choose_cuts(ends.tolist(), penalties.tolist(), self.limit, final)
        pieces, begin, at = iter(self.open), 0, 0
        doc_id, whole, start, ids = next(pieces)
        for cut in cuts:
            while at < cut:
                if not len(ids):
                    doc_id, whole, start, ids = next(pieces)
                length = min(len(ids), cut - at)
                yield doc_id, start, length, ids[:length].tobytes(), whole, self.sequence, at - begin
                start, ids, at = start + length, ids[length:], at + length
            begin = cut
            self.sequence += 1
        self.open = [x for x in [(doc_id, whole, start, ids), *pieces] if len(x[3])]
        later = ends > at
        self.cuts, self.penalties, self.tokens = [ends[later] - at], [penalties[later]], self.tokens - at


def pack_documents(docs: DataFrame, vocabulary: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document and where they lie in the sequences.

    Returns one row per piece: ``doc_id``, ``start`` in the document's tokens,
    ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every document ends with
    token 1. A null text counts as empty, and repeated rows are packed as
    often as they occur. Each partition of ``docs`` is packed in its own order,
    so no text is shuffled and only a partition's last sequence can be short.
    Other columns are left out.
    """
    folder = vocabulary_folder(vocabulary)
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = source.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = byte_pairs(folder)
        packer = _Packer(limit, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.frombuffer(vocab.encode(text) + END_OF_DOCUMENT.to_bytes(4, "little"), dtype="<u4")
                packer.add(doc_id, ids, vocab.ends_sentence)
                if packer.tokens >= PORTION_TOKENS:
                    yield _rows(packer.flush(False), batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if packer.open:
            yield _rows(packer.flush(True), kind)

    return source.mapInArrow(
        pack, f"doc_id {key}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _rows(pieces: Iterator[tuple], key: pa.DataType) -> pa.RecordBatch:
    doc_id, start, _, ids, whole, sequence, offset = zip(*pieces)
    columns = [pa.array(doc_id, key), pa.array(start, pa.int64()), pa.array(ids, pa.binary())]
    columns += [pa.array(x, pa.int64()) for x in (whole, sequence, offset)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def run_packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into training sequences; ids are reported by length and checksum."""
    return summarise_pieces(pack_documents(read_documents(spark, data_dir), vocabulary))


def summarise_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
