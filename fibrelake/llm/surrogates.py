"""Replace personal data by surrogates that look alike but belong to nobody.

Detected entities are e-mail addresses, phone, card and social security
numbers, IPv4 addresses, and names after a form of address, with every other
mention of their words in the same text. Each character
that may vary takes another one of its own class (digits, capitals, vowels and
so on, by script), so a surrogate keeps type, script and format. Names keep
their form of address and, if long enough, their last letter, which carries
gender in many languages.

All strings of one format are arranged on one secret cycle, drawn from the
key, and an entity becomes its successor. So equal entities get equal
surrogates everywhere, different ones get different surrogates, and none stays
as it was, without a table shared between tasks. ``surrogate_collisions``
checks this on a result.
"""

from __future__ import annotations

import re
import secrets
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.llm.tables import read_documents

_TITLES = {"Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Mme", "Mlle", "Monsieur", "Madame", "Señor", "Señora", "Sr", "Sra", "Don", "Doña", "Господин", "Госпожа", "Κύριος", "Κυρία"}
_WORD = r"[^\W\d_]+"
_NAME = rf"{_WORD}(?:['’-](?!s\b){_WORD})*"  # without a possessive s
_CAPITAL = "[A-ZÀ-ÖØ-ÞΆ-ΫЀ-Я]"
ENTITY = re.compile(
    r"(?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\d|\w)"
    r"|(?<![\w+])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<![\w+.-])(?P<card>[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?![\w-])"
    r"|(?<!\w)(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"
    rf"|\b(?:{'|'.join(sorted(_TITLES))})\b\.? (?P<person>(?={_CAPITAL}){_NAME}(?: (?={_CAPITAL}){_NAME})?)"
)
# Texts without any of these hold no entity.
_HINT = re.compile(rf"[@0-9]|\b(?:{'|'.join(sorted(_TITLES))})\b")

# Words that can follow a form of address, or be part of a name, without naming
# anybody when they stand alone.
_COMMON = frozenset(
    "A An The This That These Those He She It We You They I His Her Its Our Your Their My And Or But If In On At Of To For From By With As Is Was Are Not No When Who What "
    "Der Die Das Den Dem Des Ein Eine Er Sie Es Wir Ihr Ich Und Oder Aber Im Am Zu Zum Zur Von Vom Mit Für Auf Aus Bei Nach Ist War Nicht Wenn Als "
    "Le La Les Un Une Du De Il Elle Ils Elles Nous Vous Je On Et Ou Mais En Au Aux Dans Pour Par Sur Avec Est Ce Cette "
    "El Los Las Una Del Al Y O Pero Con Por Para Se Su Es Él Ella Van Da Di Dos "
    "И В Во На Не Но Он Она Они Мы Вы Я С Со К По За Из От У О Это Как Ο Η Το Οι Τα Και Σε Με Για Από Να Δεν".split()
) | _TITLES

# Characters that stand in for each other.
_CLASSES = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áàâäéèêëíìîïóòôöúùûü", "ÁÀÂÄÉÈÊËÍÌÎÏÓÒÔÖÚÙÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
_CLASS_OF = {c: members for members in _CLASSES for c in members}
_LEADING = "23456789"


def _shuffled(value: int, size: int, key: bytes, backwards: bool) -> int:
    """A keyed permutation of the numbers below ``size``, or its inverse."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(6)) if backwards else range(6):
            if backwards:
                left, right = right ^ _noise(key, i, left, mask), left
            else:
                left, right = right, left ^ _noise(key, i, right, mask)
        value = left << half | right
        if value < size:
            return value


def _noise(key: bytes, turn: int, value: int, mask: int) -> int:
    seed = turn.to_bytes(1, "big") + value.to_bytes((value.bit_length() + 7) // 8, "big")
    width = (mask.bit_length() + 7) // 8
    out = b"".join(blake2b(seed + bytes([i]), key=key).digest() for i in range(width // 64 + 1))
    return int.from_bytes(out[:width], "big") & mask


def _successor(symbols: list[str], classes: list[str], key: bytes) -> list[str]:
    """The next string on the secret cycle of all strings with these classes."""
    size, value = 1, 0
    for symbol, members in zip(symbols, classes, strict=True):
        size, value = size * len(members), value * len(members) + members.index(symbol)
    if size > 1:
        value = _shuffled((_shuffled(value, size, key, False) + 1) % size, size, key, True)
    out = []
    for members in reversed(classes):
        value, i = divmod(value, len(members))
        out.append(members[i])
    return out[::-1]


def _check_digit(digits: list[str]) -> int:
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + (i % 2 == 0))
        total += x - 9 * (x > 9)
    return -total % 10


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one entity; a card number keeps a right check digit right."""
    if kind == "person":
        return re.sub(_WORD, lambda m: _new_name(m.group(), key), value)
    if kind == "ip":
        octets = value.split(".")
        # Addresses of hosts and all others have first octets of their own.
        first = range(1, 224) if 0 < int(octets[0]) < 224 else [0, *range(224, 256)]
        ranges = [first, *[range(256)] * 3]
        names = [[str(n) for n in r] for r in ranges]
        return ".".join(_successor([str(int(o)) for o in octets], names, key + b"ip"))
    if kind == "card":
        digits = [c for c in value if c.isdigit()]
        shift = int(digits[-1]) - _check_digit(digits[:-1])
        new = [digits[0], *_replaced("card", "".join(digits[1:-1]), key)]
        new.append(str((_check_digit(new) + shift) % 10))
        rest = iter(new)
        return "".join(next(rest) if c.isdigit() else c for c in value)
    return _replaced(kind, value, key)


def _new_name(word: str, key: bytes) -> str:
    """The surrogate of a name's word; in capitals it is that of the usual spelling, in capitals."""
    if len(word) > 2 and word.isupper():
        return _replaced("person", word.capitalize(), key).upper()
    return _replaced("person", word, key)


def _replaced(kind: str, value: str, key: bytes) -> str:
    chars = list(value)
    until = len(chars)
    begin = 0
    if kind == "email":
        until = value.rindex(".")  # the top-level domain stays
    elif kind == "person" and len(chars) > 3:
        until -= 1
    elif kind == "phone" and value[0] == "+":
        begin = re.match(r"\+(?:1|7|\d{2})", value).end()  # the country code stays
    at = [i for i in range(begin, until) if chars[i] in _CLASS_OF]
    groups = [_CLASS_OF[chars[i]] for i in at]
    if kind == "phone":  # no group begins with 0 or 1 that did not before
        groups = [
            (_LEADING if chars[i] in _LEADING else "01") if i == begin or not chars[i - 1].isdigit() else g
            for i, g in zip(at, groups, strict=True)
        ]
    shape = "".join(c if i not in set(at) else groups[at.index(i)][0] for i, c in enumerate(chars)) if at else value
    for i, c in zip(at, _successor([chars[i] for i in at], groups, blake2b(shape.encode(), key=key, digest_size=16).digest()), strict=True):
        chars[i] = c
    return "".join(chars)


def _with_mentions(text: str, entities: list[tuple[str, int, int]], names: set[str]) -> list[tuple[str, int, int]]:
    """The entities and, between them, every word that is one of the names."""
    word, out, at = re.compile(_WORD), [], 0
    for entity in [*entities, None]:
        until = entity[1] if entity else len(text)
        out += [("person", *m.span()) for m in word.finditer(text, at, until) if m.group() in names]
        if entity:
            out.append(entity)
            at = entity[2]
    return out


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int, str, str]]]:
    """The text with every entity replaced, and ``(kind, start, stop, value, surrogate)`` of each.

    The words of a name found after a form of address are replaced wherever
    they stand in the text, before or after it, in capitals too. Inflected forms are other words,
    and names that are also function words are only replaced after a title.
    """
    if not _HINT.search(text):
        return text, []
    entities = [(m.lastgroup, *m.span(m.lastgroup)) for m in ENTITY.finditer(text)]
    names = {w for kind, start, stop in entities if kind == "person" for w in re.findall(_WORD, text[start:stop])}
    names = {w for w in names - _COMMON if len(w) > 1 and w[0].isupper()}
    names |= {w.upper() for w in names if len(w) > 2}
    if names:
        entities = _with_mentions(text, entities, names)
    out, found, at = [], [], 0
    for kind, start, stop in entities:
        value = text[start:stop]
        new = surrogate(kind, value, key)
        out += [text[at:start], new]
        found.append((kind, start, stop, value, new))
        at = stop
    return "".join([*out, text[at:]]), found


_ENTITIES = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string()), ("surrogate", pa.string())])
)


def with_surrogates(text: Column | str, key: str) -> Column:
    """A struct of the rewritten ``text`` and its ``entities``; a null text stays null.

    Positions are code points of the original text. ``key`` is a secret of at
    most 64 bytes; the same key gives the same surrogates in every run.
    """
    secret = key.encode()

    @F.arrow_udf("struct<text: string, entities: array<struct<kind: string, start: int, stop: int, value: string, surrogate: string>>>")
    def rewrite(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if t is None else replace_entities(t, secret) for t in texts.to_pylist()]
        return pa.array(rows, pa.struct([("text", pa.string()), ("entities", _ENTITIES)]))

    return rewrite(text)


def surrogate_collisions(entities: DataFrame) -> DataFrame:
    """Surrogates that stand for several different values of a kind; none are expected.

    ``entities`` holds ``kind``, ``value`` and ``surrogate``.
    """
    return (
        entities.groupBy("kind", "surrogate")
        .agg(F.min("value").alias("first_value"), F.max("value").alias("last_value"))
        .where("first_value != last_value")
    )


def new_key() -> str:
    """A secret nobody keeps: surrogates made with it cannot be traced back."""
    return secrets.token_hex(24)


def run_surrogates(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Rewrite every document with surrogates for its personal data.

    Without a key of the caller's, each run draws a new one.
    The result does not hold the original values, only where they were.
    """
    docs = read_documents(spark, data_dir).select("doc_id", with_surrogates("text", key or new_key()).alias("new"))
    return docs.select(
        "doc_id",
        "new.text",
        F.transform("new.entities", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["stop"].alias("stop"), e["surrogate"].alias("surrogate"))).alias("entities"),
    )
