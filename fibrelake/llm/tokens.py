"""Token ids of texts under public vocabularies, inside Python tasks.

Vocabulary files are read from a folder that every executor can see, given as
an argument; it defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array

import numpy as np

# How byte-level vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?…。")

# Its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"


def vocabulary_folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


class BytePairs:
    """Byte-level BPE ids.

    ``encode`` gives the end-of-text marker its single id, as the vocabulary
    defines it; ``count`` takes the marker for ordinary text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        end_of_text = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: end_of_text}
        )
        # Whether a token ends a sentence, closing quotes and brackets included, holds a line end or ends a text.
        self.ends_sentence = np.zeros(end_of_text + 1, dtype=bool)
        self.ends_sentence[end_of_text] = True
        self.ends_sentence[[i for t, i in ranks.items() if t.rstrip(b"\"')]").endswith(SENTENCE_ENDS) or b"\n" in t]] = True

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        ids = array("I", self._encoding.encode(text, allowed_special="all"))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def count(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))


class WordPieces:
    """SentencePiece ids of words, with the ids that stand for single raw bytes."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self._model.is_byte(i) for i in range(self._model.get_piece_size())])

    def encode(self, words: list[bytes]) -> np.ndarray:
        text = b" ".join(words).decode("utf-8", "replace")
        return np.array(self._model.encode(text, num_threads=1), dtype=np.int64)


_LOADED: dict = {}


def _load(kind: type, folder: str, name: str):
    key = (kind.__name__, folder, name)
    if key not in _LOADED:
        _LOADED[key] = kind(os.path.join(folder, name))
    return _LOADED[key]


def byte_pairs(folder: str, name: str = "byte_bpe_50k.tiktoken") -> BytePairs:
    """The vocabulary of a rank file, loaded once in each task."""
    return _load(BytePairs, folder, name)


def word_pieces(folder: str, name: str = "piece_bpe_32k.model") -> WordPieces:
    """The vocabulary of a SentencePiece model, loaded once in each task."""
    return _load(WordPieces, folder, name)
