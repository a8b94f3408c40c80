import pytest
from pyspark.sql import functions as F

from fibrelake.operators.relational import COPIES
from fibrelake.plans import gold
from fibrelake.plans.expected_sql import with_gold
from fibrelake.sources.tables import read_counted, read_table
from tests.compare import assert_same, duck_rows

CASES = {
    "silver_table": (gold.run_silver_table, gold.SILVER_TABLE_SQL),
    "dimensions": (gold.run_dimensions, gold.DIMENSIONS_SQL),
    "dim_tempo": (gold.run_dim_tempo, gold.DIM_TEMPO_SQL),
    "dim_geo": (gold.run_dim_geo, gold.DIM_GEO_SQL),
    "dim_empresa": (gold.run_dim_empresa, gold.DIM_EMPRESA_SQL),
    "region_quarter_totals": (gold.run_region_quarter_totals, gold.REGION_QUARTER_TOTALS_SQL),
    "person_type_rollup": (gold.run_person_type_rollup, gold.PERSON_TYPE_ROLLUP_SQL),
    "region_technology_cube": (gold.run_region_technology_cube, gold.REGION_TECHNOLOGY_CUBE_SQL),
    "quarter_semester_rollup": (gold.run_quarter_semester_rollup, gold.QUARTER_SEMESTER_ROLLUP_SQL),
    "running_total_by_month": (gold.run_running_total_by_month, gold.RUNNING_TOTAL_BY_MONTH_SQL),
    "municipalities_without_facts": (
        gold.run_municipalities_without_facts, gold.MUNICIPALITIES_WITHOUT_FACTS_SQL,
    ),
    "fact_reconciliation": (gold.run_fact_reconciliation, gold.FACT_RECONCILIATION_SQL),
    "provider_totals_by_name": (gold.run_provider_totals_by_name, gold.PROVIDER_TOTALS_BY_NAME_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_expected_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    run, sql = CASES[name]
    assert assert_same(run(spark, data_dir), data_dir, sql) > 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_fact_rows_and_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact = gold.run_fact_table(spark, data_dir)
    got = fact.agg(F.count(F.lit(1)), F.sum("total_acessos")).first()
    _, want = duck_rows(data_dir, with_gold("SELECT count(*), sum(total_acessos) FROM fato_acessos"))
    assert tuple(got) == tuple(want[0])
    uninflated = gold.run_fact_table_uninflated(spark, data_dir)
    got_u = uninflated.agg(F.count(F.lit(1)), F.sum("total_acessos")).first()
    _, want_u = duck_rows(
        data_dir,
        with_gold(
            "SELECT count(*), sum(total_acessos) FROM grp g WHERE "
            "EXISTS (SELECT 1 FROM dim_tempo t WHERE t.sk_tempo = g.sk_tempo) AND "
            "EXISTS (SELECT 1 FROM dim_geo t WHERE t.codigo_ibge = g.codigo_ibge) AND "
            "EXISTS (SELECT 1 FROM dim_empresa t WHERE t.cnpj = g.cnpj) AND "
            "EXISTS (SELECT 1 FROM dim_tec t WHERE t.tk = g.tk)"
        ),
    )
    assert tuple(got_u) == tuple(want_u[0])
    assert fact.columns == uninflated.columns


def test_fanout_audit_counts_repeated_keys(spark, odd):
    audit = gold.run_fanout_audit(spark, odd)
    rows = audit.collect()
    assert rows and all(r.n_rows > 1 for r in rows)
    assert {r.dimension for r in rows} <= {"dim_tempo", "dim_geo", "dim_empresa", "dim_tecnologia"}
    _, want = duck_rows(
        odd,
        with_gold(
            "SELECT d.cnpj, count(*) AS n FROM dim_empresa d GROUP BY d.cnpj HAVING count(*) > 1"
        ),
    )
    got = {r.key_value: r.n_rows for r in rows if r.dimension == "dim_empresa"}
    assert got == {k: n for k, n in want}


def test_service_lists_previews_and_records(spark, sf0001):
    names = {r.table_name for r in gold.run_list_tables(spark, sf0001).collect()}
    assert names == {"dim_tempo", "dim_geo", "dim_empresa", "dim_tecnologia", "fato_acessos"}
    assert spark.sql("SELECT count(*) FROM FATO_ACESSOS").first()[0] > 0
    preview = gold.run_table_preview(spark, sf0001)
    assert preview.count() == 10
    records = gold.run_result_records(spark, sf0001).collect()
    flagship = gold.run_sql_query(spark, sf0001).count()
    assert len(records) == flagship
    assert all(r.record.startswith('{"regiao":') and '"total":' in r.record for r in records)


def test_top_fact_rows_match_a_full_sort(spark, odd):
    fact = gold.run_fact_table(spark, odd).collect()

    def text(v):
        return (v is not None, v if v is not None else "")

    def order(r):
        return (
            r.total_acessos is None, -(r.total_acessos or 0),
            (r.sk_tempo is not None, r.sk_tempo or 0), text(r.codigo_ibge), text(r.cnpj),
            (r.sk_tecnologia is not None, r.sk_tecnologia or 0), text(r.tipo_pessoa), text(r.tipo_produto),
        )

    want = [tuple(r) for r in sorted(fact, key=order)[:10]]
    got = gold.run_top_fact_rows(spark, odd).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r)[1:] for r in got] == want


def test_built_lake_follows_its_source(spark, odd, tmp_path):
    source = str(tmp_path / "acessos_rows.parquet")
    rows = spark.read.parquet(f"{odd}/acessos_rows.parquet").where("uf IS NOT NULL AND codigo_ibge IS NOT NULL")
    one = rows.orderBy("codigo_ibge").limit(1)
    one.write.parquet(source)
    assert gold.run_dim_geo(spark, str(tmp_path)).count() == 1
    one.withColumn("municipio", F.lit("Outro")).write.mode("append").parquet(source)
    assert gold.run_dim_geo(spark, str(tmp_path)).count() == 2


def test_repeated_fact_rows_are_stored_once(spark, odd):
    path = gold.gold_lake(spark, odd).gold_table("fato_acessos")
    stored, fact = read_counted(spark, path), read_table(spark, path)
    assert fact.columns == [c for c in stored.columns if c != COPIES]
    assert stored.count() < fact.count() == stored.agg(F.sum(COPIES)).first()[0]


def test_top_fact_rows_repeats_only_the_first_stored_rows(spark, odd):
    plan = gold.run_top_fact_rows(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate") < plan.rindex("LocalLimit")


@pytest.mark.parametrize("name", ["region_quarter_totals", "person_type_rollup", "region_technology_cube"])
def test_totals_weigh_stored_rows_instead_of_repeating_them(spark, odd, name):
    plan = getattr(gold, f"run_{name}")(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "_copies" in plan and "Generate" not in plan
