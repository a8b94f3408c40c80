"""Jobs on the gold star built from the landed records.

The lake is built as the batch refresh builds it: silver from every landed
row, then the four dimensions and the fact, each written and read back.
Queries on the star run as caller SQL through the query service, the way a
user of the service would write them. Where a question only needs sums,
the statements pre-aggregate the fact per join key before joining the
dimensions; a sum distributes over the repetition a join causes, so the
result is the same and the joins see far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.functions import period_key
from fibrelake.operators.relational import COPIES, small_side, weighted
from fibrelake.plans.broadband import (
    DIMENSIONS,
    FACT_NAME,
    SOURCE_TABLE,
    build_dimensions,
    build_fact,
    latest_landings,
    read_landed_rows,
    region_quarter_totals,
    silver,
)
from fibrelake.plans.lake import Lake, row_counts, write_gold, write_silver
from fibrelake.plans.expected_sql import with_gold, with_silver
from fibrelake.plans.service import (
    list_tables,
    result_records,
    sql_query,
    table_preview,
)
from fibrelake.sources import storage
from fibrelake.sources.tables import read_counted, read_table, source_version, write_table

_BUILT: dict[tuple, Lake] = {}


def build_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Write silver and the gold star from the landed records into a new lake."""
    lake = Lake(storage.workspace(spark, "lake"))
    silver_rows, _ = write_silver(lake, read_landed_rows(spark, data_dir))
    write_gold(lake, silver_rows)
    return lake


def gold_lake(spark: SparkSession, data_dir: str, reuse: bool = True) -> Lake:
    """The lake built from ``data_dir``, built once per application unless ``reuse`` is off.

    It is built again when the files of the source table have changed.
    """
    key = (spark.sparkContext.applicationId, data_dir, source_version(spark, data_dir, SOURCE_TABLE))
    lake = _BUILT.get(key) if reuse else None
    if lake is None or not storage.exists(lake.gold_table(FACT_NAME)):
        lake = build_lake(spark, data_dir)
        _BUILT[key] = lake
    return lake


def gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, gold_lake(spark, data_dir).gold_table(name))


# ------------------------------------------------------------ silver


def run_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written from every landed row, read back."""
    lake = Lake(storage.workspace(spark, "silver"))
    table, _ = write_silver(lake, read_landed_rows(spark, data_dir))
    return table


SILVER_TABLE_SQL = with_silver("SELECT * FROM silver")


# ------------------------------------------------------------ dimensions and fact


def run_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimensions from silver; one row per table with its row count."""
    gold = storage.join(storage.workspace(spark, "dimensions"), "gold")
    dims = build_dimensions(silver(read_landed_rows(spark, data_dir)))
    counts = []
    for spec in DIMENSIONS:
        path = storage.join(gold, spec.name)
        counts.append((spec.name, write_table(dims[spec.name], path)))
    return row_counts(spark, counts)


DIMENSIONS_SQL = with_gold("""
SELECT 'dim_tempo' AS table_name, count(*) AS row_count FROM dim_tempo
UNION ALL SELECT 'dim_geo', count(*) FROM dim_geo
UNION ALL SELECT 'dim_empresa', count(*) FROM dim_empresa
UNION ALL SELECT 'dim_tecnologia', count(*) FROM dim_tec""")


def run_dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_table(spark, data_dir, "dim_tempo")


def run_dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_table(spark, data_dir, "dim_geo")


def run_dim_empresa(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_table(spark, data_dir, "dim_empresa")


def run_dim_tecnologia(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_table(spark, data_dir, "dim_tecnologia")


DIM_TEMPO_SQL = with_gold("SELECT * FROM dim_tempo")
DIM_GEO_SQL = with_gold("SELECT * FROM dim_geo")
DIM_EMPRESA_SQL = with_gold("SELECT * FROM dim_empresa")


def run_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published fact, built with its dimensions into a fresh lake."""
    return read_table(spark, gold_lake(spark, data_dir, reuse=False).gold_table(FACT_NAME))


def run_fact_table_uninflated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with each aggregated group once when every dimension has its key."""
    lake = gold_lake(spark, data_dir)
    dims = {spec.name: read_table(spark, lake.gold_table(spec.name)) for spec in DIMENSIONS}
    counts = {name: df.count() for name, df in dims.items()}
    return build_fact(read_table(spark, lake.silver), dims, fan_out=False, dimension_rows=counts)


def fact_reconciliation(silver_rows: DataFrame, fact: DataFrame, uninflated: DataFrame) -> DataFrame:
    """Per month key, what lies between the published subscriptions and those of the fact.

    ``superseded`` comes from earlier landings of a file, ``dropped`` is lost
    because a dimension lacks a key, and ``repeated`` is added by dimension
    keys found on several rows. Rows without a month key form one group.
    ``fact`` may hold equal rows once, with their number in ``COPIES``.
    """
    current = small_side(latest_landings(silver_rows).withColumn("_current", F.lit(True)))
    landed = silver_rows.join(current, ["source_file", "loaded_at"], "left").withColumn("sk_tempo", period_key("ano", "mes"))
    total, none = F.coalesce("acessos", F.lit(0)), F.lit(0).cast("long")
    sums = landed.groupBy("sk_tempo").agg(
        F.sum(total).alias("landed"), F.sum(F.when(F.col("_current"), total).otherwise(0)).alias("current"),
        none.alias("kept"), none.alias("fact"),
    )
    for column, rows in (("kept", uninflated), ("fact", fact)):
        part = rows.groupBy("sk_tempo").agg(F.coalesce(F.sum(weighted(rows, "total_acessos")), F.lit(0)).alias("_sum"))
        sums = sums.unionByName(
            part.select("sk_tempo", *[(F.col("_sum") if c == column else none).alias(c) for c in ("landed", "current", "kept", "fact")])
        )
    months = sums.groupBy("sk_tempo").agg(*[F.sum(c).alias(c) for c in ("landed", "current", "kept", "fact")])
    return months.select(
        "sk_tempo",
        F.col("current").alias("current_subscriptions"),
        (F.col("landed") - F.col("current")).alias("superseded"),
        (F.col("landed") - F.col("kept")).alias("dropped"),
        (F.col("fact") - F.col("kept")).alias("repeated"),
        F.col("fact").alias("fact_subscriptions"),
    )


FACT_RECONCILIATION_SQL = with_gold(""",
m AS (SELECT *, TRY_CAST(ano::VARCHAR || lpad(mes::VARCHAR, 2, '0') AS INTEGER) AS sk FROM silver),
c AS (SELECT *, TRY_CAST(ano::VARCHAR || lpad(mes::VARCHAR, 2, '0') AS INTEGER) AS sk FROM cur),
u AS (SELECT * FROM grp g WHERE g.sk_tempo IN (SELECT sk_tempo FROM dim_tempo) AND g.codigo_ibge IN (SELECT codigo_ibge FROM dim_geo)
        AND g.cnpj IN (SELECT cnpj FROM dim_empresa) AND EXISTS (SELECT 1 FROM dim_tec k WHERE k.tk = g.tk)),
s AS (SELECT sk, acessos AS landed, 0 AS cur, 0 AS kept, 0 AS fact FROM m
      UNION ALL SELECT sk, 0, acessos, 0, 0 FROM c
      UNION ALL SELECT sk_tempo, 0, 0, total_acessos, 0 FROM u
      UNION ALL SELECT sk_tempo, 0, 0, 0, total_acessos FROM fato_acessos),
t AS (SELECT sk, coalesce(sum(landed), 0)::BIGINT AS landed, coalesce(sum(cur), 0)::BIGINT AS cur,
             coalesce(sum(kept), 0)::BIGINT AS kept, coalesce(sum(fact), 0)::BIGINT AS fact FROM s GROUP BY sk)
SELECT sk AS sk_tempo, cur AS current_subscriptions, landed - cur AS superseded, landed - kept AS dropped,
       fact - kept AS repeated, fact AS fact_subscriptions FROM t""")


def run_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reconciliation(
        read_table(spark, gold_lake(spark, data_dir).silver),
        read_counted(spark, gold_lake(spark, data_dir).gold_table(FACT_NAME)),
        run_fact_table_uninflated(spark, data_dir),
    )


def run_region_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: subscriptions per region, year and quarter on the star as built."""
    lake = gold_lake(spark, data_dir)
    return region_quarter_totals(
        read_counted(spark, lake.gold_table(FACT_NAME)),
        read_table(spark, lake.gold_table("dim_geo")),
        read_table(spark, lake.gold_table("dim_tempo")),
    )


REGION_QUARTER_TOTALS_SQL = with_gold("""
SELECT g.regiao, t.ano, t.trimestre, sum(f.total_acessos)::BIGINT AS total
FROM fato_acessos f JOIN dim_geo g ON g.codigo_ibge = f.codigo_ibge
                    JOIN dim_tempo t ON t.sk_tempo = f.sk_tempo
GROUP BY g.regiao, t.ano, t.trimestre""")


def fanout_audit(dimensions: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Dimension keys held by several dimension rows, with the fact rows carrying each.

    ``fact`` may hold equal rows once, with their number in ``COPIES``.
    """
    copies = F.sum(COPIES) if COPIES in fact.columns else F.count(F.lit(1))
    parts = []
    for spec in DIMENSIONS:
        key = spec.key
        repeated = (
            dimensions[spec.name].where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
        )
        fact_rows = fact.where(F.col(key).isNotNull()).groupBy(key).agg(copies.alias("fact_rows"))
        parts.append(
            repeated.join(fact_rows, key, "left").select(
                F.lit(spec.name).alias("dimension"),
                F.col(key).cast("string").alias("key_value"),
                "n_rows",
                F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = gold_lake(spark, data_dir)
    dims = {spec.name: read_table(spark, lake.gold_table(spec.name)) for spec in DIMENSIONS}
    return fanout_audit(dims, read_counted(spark, lake.gold_table(FACT_NAME)))


# ------------------------------------------------------------ query service


def run_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_tables(spark, gold_lake(spark, data_dir).gold)


FLAGSHIP_STATEMENT = """
WITH f AS (
  SELECT codigo_ibge, sk_tempo, sum(total_acessos) AS total_acessos
  FROM fato_acessos GROUP BY codigo_ibge, sk_tempo)
SELECT regiao, ano, trimestre, sum(total_acessos) AS total
FROM f JOIN dim_geo USING (codigo_ibge) JOIN dim_tempo USING (sk_tempo)
GROUP BY regiao, ano, trimestre"""


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship question as caller SQL through the query service."""
    return sql_query(spark, gold_lake(spark, data_dir).gold, FLAGSHIP_STATEMENT)


def run_result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result as JSON records."""
    return result_records(run_region_quarter_totals(spark, data_dir).select("regiao", "ano", "trimestre", "total"))


def run_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_preview(spark, gold_lake(spark, data_dir).gold, FACT_NAME)


# ------------------------------------------------------------ caller SQL on gold

PERSON_TYPE_ROLLUP_STATEMENT = """
WITH f AS (SELECT tipo_pessoa, sum(total_acessos * _copies) AS total FROM fato_acessos_counted GROUP BY tipo_pessoa)
SELECT tipo_pessoa, grouping(tipo_pessoa) = 1 AS is_total, sum(total) AS total
FROM f GROUP BY ROLLUP (tipo_pessoa)"""

PERSON_TYPE_ROLLUP_SQL = with_gold("""
SELECT tipo_pessoa, grouping(tipo_pessoa) = 1 AS is_total, sum(total_acessos)::BIGINT AS total
FROM fato_acessos GROUP BY ROLLUP (tipo_pessoa)""")

REGION_TECHNOLOGY_CUBE_STATEMENT = """
WITH f AS (
  SELECT codigo_ibge, sk_tecnologia, sum(total_acessos * _copies) AS total
  FROM fato_acessos_counted GROUP BY codigo_ibge, sk_tecnologia)
SELECT g.regiao, t.tecnologia, grouping(g.regiao) = 1 AS regiao_all,
       grouping(t.tecnologia) = 1 AS tecnologia_all, sum(f.total) AS total
FROM f JOIN dim_geo g ON g.codigo_ibge = f.codigo_ibge
       JOIN dim_tecnologia t ON t.sk_tecnologia = f.sk_tecnologia
GROUP BY CUBE (g.regiao, t.tecnologia)"""

REGION_TECHNOLOGY_CUBE_SQL = with_gold("""
SELECT g.regiao, t.tecnologia, grouping(g.regiao) = 1 AS regiao_all,
       grouping(t.tecnologia) = 1 AS tecnologia_all, sum(f.total_acessos)::BIGINT AS total
FROM fato_acessos f JOIN dim_geo g ON g.codigo_ibge = f.codigo_ibge
                    JOIN dim_tec t ON t.tk = f.tk
GROUP BY CUBE (g.regiao, t.tecnologia)""")

QUARTER_SEMESTER_ROLLUP_STATEMENT = """
WITH f AS (SELECT sk_tempo, sum(total_acessos) AS total FROM fato_acessos GROUP BY sk_tempo)
SELECT CASE WHEN grouping(t.ano) = 1 THEN 'all'
            WHEN grouping(t.semestre) = 1 THEN 'year'
            WHEN grouping(t.trimestre) = 1 THEN 'half'
            ELSE 'quarter' END AS level,
       t.ano, t.semestre, t.trimestre, sum(f.total) AS total
FROM f JOIN dim_tempo t ON t.sk_tempo = f.sk_tempo
GROUP BY ROLLUP (t.ano, t.semestre, t.trimestre)"""

QUARTER_SEMESTER_ROLLUP_SQL = with_gold("""
SELECT CASE WHEN grouping(t.ano) = 1 THEN 'all' WHEN grouping(t.semestre) = 1 THEN 'year'
            WHEN grouping(t.trimestre) = 1 THEN 'half' ELSE 'quarter' END AS level,
       t.ano, t.semestre, t.trimestre, sum(f.total_acessos)::BIGINT AS total
FROM fato_acessos f JOIN dim_tempo t ON t.sk_tempo = f.sk_tempo
GROUP BY ROLLUP (t.ano, t.semestre, t.trimestre)""")

RUNNING_TOTAL_BY_MONTH_STATEMENT = """
SELECT sk_tempo, sum(total_acessos) AS month_total,
       sum(sum(total_acessos)) OVER (ORDER BY sk_tempo
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM fato_acessos GROUP BY sk_tempo"""

RUNNING_TOTAL_BY_MONTH_SQL = with_gold("""
SELECT sk_tempo, sum(total_acessos)::BIGINT AS month_total,
       (sum(sum(total_acessos)) OVER (ORDER BY sk_tempo))::BIGINT AS running_total
FROM fato_acessos GROUP BY sk_tempo""")

_TOP_ORDER = (
    "total_acessos DESC NULLS LAST, sk_tempo ASC NULLS FIRST, codigo_ibge ASC NULLS FIRST, "
    "cnpj ASC NULLS FIRST, sk_tecnologia ASC NULLS FIRST, tipo_pessoa ASC NULLS FIRST, "
    "tipo_produto ASC NULLS FIRST"
)


def top_fact_rows_statement(k: int = 10) -> str:
    """The ``k`` fact rows with most subscriptions; the limit runs before the numbering.

    They are among the first ``k`` stored rows, each repeated at most ``k`` times.
    """
    return f"""
WITH stored AS (SELECT * FROM fato_acessos_counted ORDER BY {_TOP_ORDER} LIMIT {int(k)}),
     repeated AS (SELECT *, explode(sequence(1L, least(_copies, {int(k)}L))) AS _copy FROM stored),
     top AS (SELECT * EXCEPT (_copies, _copy) FROM repeated ORDER BY {_TOP_ORDER} LIMIT {int(k)})
SELECT CAST(row_number() OVER (ORDER BY {_TOP_ORDER}) AS INT) AS rank, * FROM top"""


MUNICIPALITIES_WITHOUT_FACTS_STATEMENT = """
WITH f AS (SELECT DISTINCT codigo_ibge FROM fato_acessos)
SELECT * FROM dim_geo g
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.codigo_ibge = g.codigo_ibge)"""

MUNICIPALITIES_WITHOUT_FACTS_SQL = with_gold("""
SELECT * FROM dim_geo g
WHERE NOT EXISTS (SELECT 1 FROM fato_acessos f WHERE f.codigo_ibge = g.codigo_ibge)""")

PROVIDER_TOTALS_BY_NAME_STATEMENT = """
WITH f AS (SELECT cnpj, sum(total_acessos) AS total FROM fato_acessos GROUP BY cnpj)
SELECT e.empresa, sum(f.total) AS total, count(DISTINCT f.cnpj) AS cnpjs
FROM f JOIN dim_empresa e ON e.cnpj = f.cnpj GROUP BY e.empresa"""

PROVIDER_TOTALS_BY_NAME_SQL = with_gold("""
SELECT e.empresa, sum(f.total_acessos)::BIGINT AS total, count(DISTINCT f.cnpj) AS cnpjs
FROM fato_acessos f JOIN dim_empresa e ON e.cnpj = f.cnpj GROUP BY e.empresa""")


def _on_gold(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    return sql_query(spark, gold_lake(spark, data_dir).gold, statement)


def run_person_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _on_gold(spark, data_dir, PERSON_TYPE_ROLLUP_STATEMENT)


def run_region_technology_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return _on_gold(spark, data_dir, REGION_TECHNOLOGY_CUBE_STATEMENT)


def run_quarter_semester_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _on_gold(spark, data_dir, QUARTER_SEMESTER_ROLLUP_STATEMENT)


def run_running_total_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _on_gold(spark, data_dir, RUNNING_TOTAL_BY_MONTH_STATEMENT)


def run_top_fact_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return _on_gold(spark, data_dir, top_fact_rows_statement(k))


def run_municipalities_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _on_gold(spark, data_dir, MUNICIPALITIES_WITHOUT_FACTS_STATEMENT)


def run_provider_totals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _on_gold(spark, data_dir, PROVIDER_TOTALS_BY_NAME_STATEMENT)


LIST_TABLES_SQL = """
SELECT * FROM (VALUES ('dim_tempo'), ('dim_geo'), ('dim_empresa'), ('dim_tecnologia'), ('fato_acessos'))
  AS t(table_name)"""
