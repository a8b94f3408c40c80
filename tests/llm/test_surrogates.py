"""Surrogates keep format and identity; all personal data here is made up for the tests."""

import re

from fibrelake.llm.surrogates import replace_entities, surrogate, surrogate_collisions, with_surrogates

KEY = b"test key"
TEXT = (
    "Mrs Anna Miller wrote to tom.ray7@mail3.example.com from 89.12.56.213, called +1 (434) 555-2368 "
    "and paid with 4111 1111 1111 1111. Mrs Miller lives on. Господин Иванов, 123-45-6789, version 4.0 stays."
)


def test_every_entity_changes_and_keeps_its_format():
    new, found = replace_entities(TEXT, KEY)
    assert [f[0] for f in found] == ["person", "email", "ip", "phone", "card", "person", "person", "ssn"]
    for kind, start, stop, value, other in found:
        assert TEXT[start:stop] == value and value != other and value not in new
        if kind != "ip":
            assert re.sub(r"\w", "x", value) == re.sub(r"\w", "x", other)
    assert found[0][4].split()[1] == found[5][4]  # the same surname, the same surrogate
    assert found[0][4].split()[0][-1] == "a"
    assert re.fullmatch("[А-я]+", found[6][4])
    assert new.endswith("version 4.0 stays.") and "+1 (" in new
    assert replace_entities(TEXT, KEY) == (new, found) != replace_entities(TEXT, b"another key")


def test_names_are_replaced_without_their_title_too():
    text = (
        "Weber: a report. Dr Anna Weber wrote to Mrs O'Brien-Smith. _Weber_ said Anna's plan and Weber’s notes are Smith's. "
        "Dr Weber's webers stay; mail Weber@example.com. John Sr. The end. The rest."
    )
    new, found = replace_entities(text, KEY)
    assert not re.search("Weber|Anna|Brien|Smith", new)
    weber, anna, smith = (surrogate("person", name, KEY) for name in ("Weber", "Anna", "Smith"))
    assert new.startswith(f"{weber}: a report. Dr {anna} {weber} wrote to Mrs ")
    assert f"_{weber}_ said {anna}'s plan and {weber}’s notes are {smith}'s. Dr {weber}'s webers stay; mail " in new
    assert new.endswith("end. The rest.") and len(new) == len(text)
    assert all(text[start:stop] == value and new[start:stop] == other for _, start, stop, value, other in found)


def test_different_values_stay_different():
    for kind, values in {
        "ssn": [f"{i:03d}-00-0000" for i in range(1000)],
        "ip": [f"10.0.{i // 256}.{i % 256}" for i in range(1000)],
        "card": [f"4000000000{i:06d}" for i in range(1000)],
        "person": [a + b + c + "on" for a in "BCDF" for b in "aeiou" for c in "lmnrst"],
        "email": [f"{a}{b}@x.org" for a in "abcdefghij" for b in "abcdefghij"],
        "phone": [f"+49 30 {i:04d}" for i in range(1000)],
    }.items():
        new = [surrogate(kind, v, KEY) for v in values]
        assert len(set(new)) == len(values) and all(a != b for a, b in zip(values, new))


def test_special_addresses_never_meet_those_of_hosts():
    for first in range(256):
        other = int(surrogate("ip", f"{first}.1.2.3", KEY).split(".")[0])
        assert (0 < first < 224) == (0 < other < 224)


def test_column_and_collision_check(spark):
    docs = spark.createDataFrame([(1, TEXT), (2, None), (3, ""), (4, TEXT)], "doc_id int, text string")
    rows = docs.select("doc_id", with_surrogates("text", "test key").alias("new"))
    out = {r.doc_id: r.new for r in rows.collect()}
    assert out[1] == out[4] and out[2].text is None and out[3].text == "" and out[2].entities == []
    entities = rows.selectExpr("inline(new.entities)")
    assert surrogate_collisions(entities).count() == 0
    clash = spark.createDataFrame([("ssn", "a", "x"), ("ssn", "b", "x")], "kind string, value string, surrogate string")
    assert surrogate_collisions(clash).count() == 1


def test_names_in_capitals_follow_their_usual_spelling():
    # A made-up person.
    text, found = replace_entities("Dr Anna Weber wrote. WEBER said so, Weber agreed.", b"key")
    assert "eber" not in text.lower()
    new = {value: surrogate for _, _, _, value, surrogate in found}
    assert new["WEBER"] == new["Weber"].upper()
