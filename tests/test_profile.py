from collections import Counter

import pytest

from fibrelake.plans import gold
from fibrelake.plans.broadband import GOLD_TABLES
from fibrelake.plans.profile import column_profile, run_gold_column_profile


def expected(name, table, k=10):
    rows = table.collect()
    for position, field in enumerate(table.schema, start=1):
        kind = field.dataType.simpleString()
        values = [r[position - 1] for r in rows if r[position - 1] is not None]
        text = kind == "string"
        usual = sorted(Counter(values).items(), key=lambda v: (-v[1], v[0]))[:k] if text else None
        yield (
            name, field.name, position, kind, len(rows), len(rows) - len(values),
            None if kind in ("float", "double") else len(set(values)),
            None if text or not values else float(min(values)),
            None if text or not values else float(max(values)),
            [v for v, _ in usual] if text else None,
        )


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_profile_equals_a_count_of_the_collected_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {tuple(r)[:2]: tuple(r) for r in run_gold_column_profile(spark, data_dir).collect()}
    want = {r[:2]: r for name in GOLD_TABLES for r in expected(name, gold.gold_table(spark, data_dir, name))}
    assert got == want


def test_profile_of_empty_tables_ties_and_large_numbers(spark):
    schema = "`a.b` string, n bigint, x double"
    empty = [tuple(r) for r in column_profile(spark.createDataFrame([], schema)).orderBy("position").collect()]
    assert empty == [
        ("a.b", 1, "string", 0, 0, 0, None, None, []),
        ("n", 2, "bigint", 0, 0, 0, None, None, None),
        ("x", 3, "double", 0, 0, None, None, None, None),
    ]
    rows = [("b", 2**60, 1.5), ("a", 2**60 + 1, None), ("é", None, -1.0), ("b ", 1, 1.5), (None, 1, 1.5)]
    got = [tuple(r) for r in column_profile(spark.createDataFrame(rows, schema), k=3).orderBy("position").collect()]
    assert got == [
        ("a.b", 1, "string", 5, 1, 4, None, None, ["a", "b", "b "]),
        ("n", 2, "bigint", 5, 1, 3, 1.0, float(2**60), None),
        ("x", 3, "double", 5, 1, None, -1.0, 1.5, None),
    ]
