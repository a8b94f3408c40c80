"""Cuts between sequences, against every possible choice of cuts."""

import os
import random
from itertools import accumulate, combinations

import numpy as np

from fibrelake.llm import packing
from fibrelake.llm.tokens import byte_pairs


def price(cuts, ends, penalties, limit):
    """Padding and penalties of sequences that end at ``cuts``; None if one is too long."""
    lengths = [b - a for a, b in zip([0, *cuts], cuts)]
    if max(lengths) > limit:
        return None
    return sum(limit - n for n in lengths) + sum(penalties[ends.index(c)] for c in cuts)


def test_cuts_cost_least():
    draw = random.Random(6)
    for _ in range(300):
        limit = draw.randint(5, 12)
        ends = list(accumulate(draw.randint(1, limit) for _ in range(draw.randint(1, 9))))
        penalties = [draw.choice([0, 0, 2, 8]) for _ in ends]
        choices = [[*some, ends[-1]] for n in range(len(ends)) for some in combinations(ends[:-1], n)]
        least = min(p for c in choices if (p := price(c, ends, penalties, limit)) is not None)
        assert price(packing.choose_cuts(ends, penalties, limit, True), ends, penalties, limit) == least


def test_only_sentences_longer_than_a_sequence_are_cut_inside(spark):
    draw = random.Random(7)
    limit, texts = 64, []
    for _ in range(40):
        lengths = [draw.choice([3, 10, 30, 55, 150]) for _ in range(draw.randint(1, 12))]
        texts.append(" ".join(" ".join(draw.choice(["one", "two", "three"]) for _ in range(n)) + draw.choice([".", '."', "!\n", ".)"]) for n in lengths))
    vocabulary = byte_pairs(os.environ["TOKENIZER_DIR"])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    broken = 0
    for piece in packing.pack_documents(docs, limit=limit).where("start > 0").collect():
        ids = np.frombuffer(vocabulary.encode(texts[piece.doc_id]), "<u4")
        ends = [0, *(np.flatnonzero(vocabulary.ends_sentence[ids]) + 1)]
        if piece.start not in ends:
            before, after = max(e for e in ends if e < piece.start), min(e for e in ends if e > piece.start)
            assert after - before >= limit
            broken += 1
    assert broken
