"""Properties of the star on generated records."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fibrelake.functions.regions import region_pairs
from fibrelake.operators.relational import lookup_join, lookup_table
from fibrelake.plans import broadband

STATES = [uf for uf, _ in region_pairs()]

# Made-up records: one name per tax ID and municipality, so every dimension
# key is unique and the star repeats nothing.
record = st.tuples(
    st.integers(2022, 2025), st.integers(1, 12), st.integers(0, 5), st.integers(0, 5),
    st.sampled_from(["FTTH", "HFC", "xDSL"]), st.integers(0, 50),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_fact_total_equals_silver_total_with_unique_keys(spark, rows):
    bronze = spark.createDataFrame(
        [
            (str(a), str(m), "G", f"Empresa {c}", f"{c:014d}", "Grande", STATES[g], f"Cidade {g}",
             str(1000000 + g), "Alta", "10", t, "Fibra", "PF", "Internet", str(n))
            for a, m, c, g, t, n in rows
        ],
        ", ".join(f"{c} string" for c in broadband.RAW_COLUMNS),
    )
    silver_rows = broadband.silver(bronze)
    star = broadband.build_star(silver_rows)
    fact_total = star["fato_acessos"].agg(F.sum("total_acessos")).first()[0]
    assert fact_total == sum(n for *_, n in rows)
    assert star["fato_acessos"].count() == broadband.fact_groups(silver_rows).count()
    keys = star["fato_acessos"].select("cnpj").distinct()
    assert keys.join(star["dim_empresa"], "cnpj", "left_anti").count() == 0


def test_lookup_join_matches_the_region_expression(spark):
    lookup = lookup_table(spark, region_pairs(), "uf", "regiao")
    df = spark.createDataFrame([("SP",), ("sp",), (" SP",), (None,), ("XX",), ("AC",)], "uf string")
    joined = {r.uf: r.regiao for r in lookup_join(df, lookup, "uf").collect()}
    direct = {r.uf: r.regiao for r in broadband.silver(
        df.select("uf", *[F.lit(None).cast("string").alias(c) for c in broadband.RAW_COLUMNS if c != "uf"])
    ).select("uf", "regiao").collect()}
    assert joined == direct == {"SP": "Sudeste", "sp": None, " SP": None, None: None, "XX": None, "AC": "Norte"}
