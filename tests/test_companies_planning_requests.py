import json
import os

import pandas as pd
import pytest

from fibrelake.plans import companies, planning


def brute_force_components(rows: pd.DataFrame) -> dict:
    rows = rows[rows.cnpj.notna()].copy()
    rows["node"] = rows.cnpj.str.replace(r"[^0-9]", "", regex=True)
    rows = rows[rows.node != ""]
    parent = {n: n for n in rows.node}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for key in (rows.node.str[:8], rows.grupo_economico):
        first = {}
        for node, k in zip(rows.node, key):
            if k is None or (isinstance(k, float) and pd.isna(k)) or k == "OUTROS":
                continue
            if k in first:
                union(first[k], node)
            else:
                first[k] = node
    comp = {n: find(n) for n in parent}
    sizes = pd.Series(comp).value_counts().to_dict()
    return {n: (c, sizes[c]) for n, c in comp.items()}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_group_components_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {
        r.cnpj_digits: (r.component, r.component_size)
        for r in companies.run_provider_group_components(spark, data_dir).collect()
    }
    rows = pd.read_parquet(os.path.join(data_dir, "acessos_rows.parquet"), columns=["cnpj", "grupo_economico"])
    assert got == brute_force_components(rows)


def test_scd2_merge_actions(spark):
    from fibrelake.operators.history import scd2_merge

    schema = (
        "cnpj string, version int, empresa string, grupo_economico string, porte_prestadora string, "
        "valid_from int, valid_to int, is_current boolean"
    )
    # Made-up company histories: one unchanged, one renamed since, one restated.
    old = spark.createDataFrame([
        ("1", 1, "A", "G", "P", 202201, None, True),
        ("2", 1, "B", "G", "P", 202201, None, True),
        ("3", 1, "C", "G", "P", 202201, None, True),
    ], schema)
    new = spark.createDataFrame([
        ("1", 1, "A", "G", "P", 202201, None, True),
        ("2", 1, "B", "G", "P", 202201, 202206, False),
        ("2", 2, "B2", "G", "P", 202206, None, True),
        ("3", 1, "C0", "G", "P", 202112, None, True),
    ], schema)
    got = {(r.cnpj, r.version): r.action for r in scd2_merge(old, new, "cnpj", companies.COMPANY_ATTRIBUTES).collect()}
    assert got == {("1", 1): "kept", ("2", 1): "closed", ("2", 2): "added", ("3", 1): "replaced"}


def test_municipality_clusters_assign_every_municipality(spark, sf001):
    out = planning.run_municipality_technology_clusters(spark, sf001)
    rows = out.collect()
    features = planning.municipality_features(planning.read_current(spark, sf001))
    assert len(rows) == features.count() > 0
    assert {r.cluster for r in rows} <= set(range(4))
    assert len({r.cluster for r in rows}) > 1
