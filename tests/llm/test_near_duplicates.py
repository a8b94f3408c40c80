"""The similarity join against a comparison of all pairs, stated on words themselves."""

import random

from fibrelake.llm import near_duplicates


def shingle_set(text: str) -> set[tuple[str, ...]]:
    words = text.split(" ")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_links_across_the_blocks_of_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ITEMS", 6)
    draw = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(60):
        words = list(base)
        for at in draw.sample(range(120), draw.randint(0, 4)):
            words[at] = f"changed{i}x{at}"
        texts.append(" ".join(words))
    sets = [shingle_set(t) for t in texts]
    links = [sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.links for r in found.collect()} == dict(enumerate(links))
    assert min(links) < max(links)
