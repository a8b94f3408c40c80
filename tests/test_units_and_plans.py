import os

import pytest
from pyspark.sql import functions as F

from fibrelake.functions import (
    parse_decimal_comma,
    parse_int_lenient,
    period_key,
    quarter_of_month,
    semester_of_month,
    surrogate_key,
)
from fibrelake.plans import broadband, market
from fibrelake.sources import storage
from fibrelake.sources.tables import read_table, write_table

NUMERIC_TEXT = [
    ("12", 12, 12.0), (" 12 ", 12, 12.0), ("12.", 12, 12.0), ("+7", 7, 7.0), ("12.7", 12, 12.7),
    ("-3.9", -3, -3.9), (".5", 0, 0.5), ("1,5", None, 1.5), ("1.234,5", None, None),
    ("1e2", None, 100.0), ("3000000000", None, 3.0e9), ("", None, None), ("abc", None, None),
    (".", 0, None), ("\t12", 12, 12.0), ("1.9999999999999999999", 1, 2.0), ("0,512", None, 0.512),
    ("1.000", 1, 1.0), ("1.5.0", None, None), ("-", None, None), (None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_text_rules(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in NUMERIC_TEXT], "s string")
        got = df.select("s", parse_int_lenient("s").alias("i"), parse_decimal_comma("s").alias("f")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    want = {t: (i, f) for t, i, f in NUMERIC_TEXT}
    for r in got:
        i, f = want[r.s]
        assert r.i == i, r.s
        assert (r.f is None and f is None) or r.f == pytest.approx(f, rel=1e-6), r.s
    nan = spark.createDataFrame([("NaN",)], "s string").select(parse_decimal_comma("s")).first()[0]
    assert nan != nan


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_calendar_and_hash_keys(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame(
            [(2024, 7), (2024, 13), (2024, 0), (2024, -1), (2024, 123), (None, 1)], "ano int, mes int"
        ).select(
            quarter_of_month("mes"), semester_of_month("mes"), period_key("ano", "mes")
        ).collect()
        keys = spark.createDataFrame(
            [("FTTH", "Fibra", "Alta"), ("ADSL", "Cabo", "Baixa"), ("FTTH", "Fibra", "Baixa"),
             ("ADSL", "Cabo", "Alta"), (None, "Rádio", "b"), ("Rádio", None, "b")],
            "a string, b string, c string",
        ).select(surrogate_key("a", "b", "c")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [tuple(r) for r in rows] == [
        (3, 2, 202407), (5, 3, 202413), (0, 0, 202400), (0, 0, None), (41, 21, 202412), (1, 1, None),
    ]
    assert [r[0] for r in keys][:4] == [324795658, 1363189455, 187595823, 297576061]
    assert keys[4][0] == keys[5][0]


HEADERS = [
    ("Código IBGE Município", "codigo_ibge"),
    ("código IBGE município", "codigo_ibge_municipio"),
    (" Região-Sul ", "regiao_sul"),
    ("Ações", "acões"),
    ("Taxa (%)", "taxa_(%)"),
    ("Mês", "mes"),
    ("MES", "mes"),
]


def test_table_replace_survives_a_failed_write(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(3), path)
    bad = spark.range(5).select((F.lit(1) / F.when(F.col("id") < 4, 1).otherwise(0)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with pytest.raises(Exception):
            write_table(bad, path)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert sorted(r.id for r in read_table(spark, path).collect()) == [0, 1, 2]
    write_table(spark.range(2).withColumn("x", F.lit("a")), path)
    assert read_table(spark, path).columns == ["id", "x"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_landing_is_a_broadcast_semi_join(spark, sf001):
    plan = _plan(market.run_state_month_totals(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_silver_has_no_join_and_scans_are_pruned(spark, sf001):
    rows = broadband.read_landed_rows(spark, sf001)
    assert "Join" not in _plan(broadband.silver(rows))
    geo = broadband.build_dimensions(broadband.silver(rows))["dim_geo"]
    explained = geo._jdf.queryExecution().executedPlan().toString()
    schema = explained[explained.index("ReadSchema"):].split("\n")[0]
    assert "acessos" not in schema and "velocidade" not in schema
    assert {"codigo_ibge", "municipio", "uf"} <= set(c.split(":")[0] for c in schema.split("<")[1].split(","))


@pytest.mark.parametrize(
    "job",
    [market.run_state_month_totals, market.run_provider_market_share, market.run_municipality_hhi,
     market.run_top_providers_per_state, market.run_fiber_share_trend],
)
def test_analytics_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_fact_joins_are_broadcast(spark, sf0001):
    rows = broadband.silver(broadband.read_landed_rows(spark, sf0001))
    star = broadband.build_star(rows)
    plan = _plan(star["fato_acessos"])
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_workspace_is_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    a, b = storage.workspace(spark, "x"), storage.workspace(spark, "x")
    assert a != b and a.startswith(base) and os.path.isdir(a)


class _StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _StubContext:
    def getCheckpointDir(self):
        return None


class _StubSession:
    def __init__(self, master):
        self.conf = _StubConf({"spark.master": master})
        self.sparkContext = _StubContext()


def test_no_local_fallback_on_a_cluster():
    with pytest.raises(RuntimeError):
        storage.checkpoint_root(_StubSession("spark://cluster:7077"))


def test_hot_provider_is_combined_before_the_shuffle(spark):
    # Made-up landing where one tax ID holds a third of all rows.
    rows = []
    for i in range(3000):
        cnpj = "00000000000001" if i % 3 == 0 else f"{i:014d}"
        rows.append(("2024", str(1 + i % 12), "G", "E", cnpj, "Grande", "SP", "Cidade",
                     str(3500000 + i % 50), "Alta", "10", "FTTH", "Fibra", "PF", "Internet", str(i % 7),
                     "Acessos_Banda_Larga_Fixa_2024.csv"))
    schema = ", ".join(f"{c} string" for c in broadband.RAW_COLUMNS) + ", source_file string"
    raw = spark.createDataFrame(rows, schema).withColumn(
        "loaded_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    )
    current = broadband.in_calendar(broadband.silver_current(raw))
    out = market.state_month_totals(current)
    plan = _plan(out)
    assert plan.index("partial_") > plan.index("Exchange")
    got = {(r.ano, r.mes): (r.subscriptions, r.providers) for r in out.collect()}
    want = {}
    for r in rows:
        key = (2024, int(r[1]))
        subs, cnpjs = want.get(key, (0, set()))
        want[key] = (subs + int(r[15]), cnpjs | {r[4]})
    assert got == {k: (s, len(c)) for k, (s, c) in want.items()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_minimum_int_key_passes_through(spark, ansi):
    from fibrelake.functions.keys import abs_keep_min

    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = [r[0] for r in spark.createDataFrame(
            [(-2147483648,), (-5,), (7,), (None,)], "h int"
        ).select(abs_keep_min("h")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [-2147483648, 5, 7, None]
