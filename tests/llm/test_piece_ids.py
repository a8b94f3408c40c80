"""Piece ids against the sentencepiece library on whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fibrelake.llm import piece_ids


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_ids.MODEL)


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def expected(library, text: str | None) -> tuple[bytes, str]:
    ids = library.encode(text or "", add_bos=True, add_eos=True)
    return b"".join(i.to_bytes(4, "little") for i in ids), library.decode(ids)


def test_ids_and_texts_equal_the_library(docs, texts, library):
    rows = docs.select("doc_id", piece_ids.encode_pieces("text").alias("ids"))
    rows = rows.withColumn("decoded", piece_ids.decode_pieces("ids")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (bytes(r.ids), r.decoded) == expected(library, texts[r.doc_id // 3])


PIECES = [" ", "  ", "▁", "\n", "\r\n", "\t", "a", "the", "don't", "é", "é", "漢", "\U0001f600", "\x00", "<s>", "</s>", "<0x0A>", " ", "　", "x" * 300]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.characters(exclude_categories=["Cs"]), max_size=30).map("".join))
def test_any_text_equals_the_library(text):
    import sentencepiece

    words = piece_ids.marked_words(model_path())
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    ids, decoded = expected(library, text)
    assert words.encode(text) == ids and words.decode(ids) == decoded


def test_a_full_table_starts_anew(monkeypatch, library):
    monkeypatch.setattr(piece_ids, "TABLE_WORDS", 3)
    words = piece_ids.MarkedWords(model_path())
    for text in ("one two one", "three four five six one", "one six two", "\t", "\t ", "\t  ", "▁"):
        assert words.encode(text) == expected(library, text)[0]


def test_no_documents(no_docs):
    assert no_docs.select(piece_ids.decode_pieces(piece_ids.encode_pieces("text"))).count() == 0
