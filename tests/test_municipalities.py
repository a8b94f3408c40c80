import random

import pytest

from fibrelake.plans import versions


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_periods_are_joined_without_comparing_all(spark, sf001):
    plan = versions.run_request_data_versions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "_bin" in plan and "CartesianProduct" not in plan
