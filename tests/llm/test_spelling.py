"""Spelling variants against plain comparisons of all words."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from fibrelake.llm import spelling


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=7) | st.text("abcÿ漢", min_size=6, max_size=9), min_size=1, max_size=40), st.text("abcz", min_size=1, max_size=8))
def test_index_finds_near_words_with_the_same_right_half(words, other):
    indexed, asked = sorted(words), [*sorted(words), other]
    found = set(spelling.SuffixIndex(indexed).near(asked, [len(w) // 2 for w in asked]))
    assert found == {
        (i, j) for i, a in enumerate(asked) for j, b in enumerate(indexed) if one_error(a, b) and b.endswith(a[len(a) // 2 :])
    }


def made_up_occurrences() -> list[str | None]:
    draw = random.Random(8)
    out = [None, "short", "x" * 2_000, "x" * 2_000, "x" * 1_999, "x" * 1_999]
    for i in range(40):
        word = "".join(draw.choice("aeé") for _ in range(draw.randint(7, 12)))
        for n in (3, 40, 500):
            out += [word] * (n + draw.randint(0, 2))
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "ab", "é"]) + word[at + 1 :]
    return out


def expected(occurrences: list[str | None]) -> set[tuple]:
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_error(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    occurrences = made_up_occurrences()
    words = spark.createDataFrame([(w, "extra") for w in occurrences], "word string, near string")
    rows = expected(occurrences)
    assert any(form and root != form for _, form, root, *_ in rows)
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == rows
    # Words that share their first or last letters are dealt over several blocks.
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)
    monkeypatch.setattr(spelling, "SEARCHED_TOGETHER", 5)
    found = spelling.spelling_variants(words).collect()
    assert {tuple(r) for r in found} == rows and len(found) == len(rows)


def test_runs_of_letters(spark, no_docs):
    docs = spark.createDataFrame([(1, "Hello WORLDWIDE ÉCOLESÀ, don't naïvement_x1"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(r.word for r in spelling.word_runs(docs).collect()) == ["naïvement", "worldwide", "ÉcolesÀ"]
    assert spelling.spelling_variants(spelling.word_runs(no_docs)).count() == 0
