"""Company history and consolidation: names over time, versions, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.functions import period_number
from fibrelake.operators.graph import connected_components
from fibrelake.operators.history import as_of_join, dominant_attributes, scd2_merge, scd2_versions
from fibrelake.operators.relational import materialized_side, small_side
from fibrelake.plans.broadband import in_calendar, read_landed_rows, silver, silver_current
from fibrelake.plans.expected_sql import with_silver
from fibrelake.sources import storage
from fibrelake.sources.tables import read_table, write_table

COMPANY_ATTRIBUTES = ("empresa", "grupo_economico", "porte_prestadora")
INDEPENDENT_GROUP = "OUTROS"


def company_rows(current: DataFrame) -> DataFrame:
    """Rows with a tax ID and a calendar month, with ``period`` as YYYYMM."""
    return in_calendar(current).where(F.col("cnpj").isNotNull()).withColumn(
        "period", period_number("ano", "mes")
    )


def company_versions(current: DataFrame) -> DataFrame:
    """Type-2 company versions from silver rows (newest landing of each file)."""
    rows = company_rows(current)
    per_period = dominant_attributes(rows, "cnpj", "period", COMPANY_ATTRIBUTES)
    return scd2_versions(per_period, "cnpj", "period", COMPANY_ATTRIBUTES)


def merge_landings(history: DataFrame, rows: DataFrame, files: DataFrame) -> DataFrame:
    """The company history after ``files`` were landed anew.

    Only companies found in some landing of those files can have changed, and
    only their versions are derived again; all others are kept as they are.
    """
    touched = materialized_side(rows.join(files, "source_file", "left_semi").select("cnpj").distinct())
    versions = company_versions(silver_current(rows).join(touched, "cnpj", "left_semi"))
    merged = scd2_merge(history, versions, "cnpj", COMPANY_ATTRIBUTES)
    others = history.join(touched, "cnpj", "left_anti").withColumn("action", F.lit("kept"))
    return others.unionByName(merged)


def run_dim_empresa_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the first landing of every file, then merge in the later ones."""
    path = storage.join(storage.workspace(spark, "dim-empresa-scd2"), "gold", "dim_empresa_scd2")
    rows = read_landed_rows(spark, data_dir)
    span = rows.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"), F.max("loaded_at").alias("last"))
    span = small_side(span)
    earliest = rows.join(span, ["source_file", "loaded_at"], "left_semi")
    write_table(company_versions(silver(earliest)), path)
    merged = merge_landings(read_table(spark, path), rows, span.where("last > loaded_at").select("source_file"))
    write_table(merged, path)
    return read_table(spark, path).drop("action")


DIM_EMPRESA_SCD2_SQL = with_silver(""",
r AS (SELECT cnpj, ano * 100 + mes AS period, empresa, grupo_economico, porte_prestadora FROM cal
      WHERE cnpj IS NOT NULL),
c AS (SELECT cnpj, period, empresa, grupo_economico, porte_prestadora, count(*) AS n FROM r GROUP BY ALL),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cnpj, period ORDER BY n DESC,
        empresa ASC NULLS FIRST, grupo_economico ASC NULLS FIRST, porte_prestadora ASC NULLS FIRST) AS rk
      FROM c) WHERE rk = 1),
s AS (SELECT *, lag(empresa) OVER w AS pe, lag(grupo_economico) OVER w AS pg,
             lag(porte_prestadora) OVER w AS pp, row_number() OVER w AS i
      FROM m WINDOW w AS (PARTITION BY cnpj ORDER BY period)),
v AS (SELECT * FROM s WHERE i = 1 OR pe IS DISTINCT FROM empresa OR pg IS DISTINCT FROM grupo_economico
        OR pp IS DISTINCT FROM porte_prestadora)
SELECT cnpj, (row_number() OVER w)::INTEGER AS version, empresa, grupo_economico, porte_prestadora,
       period::INTEGER AS valid_from, (lead(period) OVER w)::INTEGER AS valid_to,
       lead(period) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY cnpj ORDER BY period)""")


def as_of_company_name(current: DataFrame) -> DataFrame:
    """Subscriptions per provider and month with the company version in effect then."""
    rows = company_rows(current)
    facts = rows.groupBy("cnpj", "ano", "mes", "period").agg(
        F.sum(F.coalesce("acessos", F.lit(0))).alias("subscriptions")
    )
    labelled = as_of_join(facts, company_versions(current), "cnpj", "period", COMPANY_ATTRIBUTES)
    return labelled.select("cnpj", "ano", "mes", *COMPANY_ATTRIBUTES, "subscriptions")


def run_as_of_company_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_of_company_name(silver_current(read_landed_rows(spark, data_dir)))


AS_OF_COMPANY_NAME_SQL = DIM_EMPRESA_SCD2_SQL.replace(
    "\nSELECT cnpj, (row_number() OVER w)::INTEGER AS version",
    ",\nver AS (SELECT cnpj, (row_number() OVER w)::INTEGER AS version",
).replace(
    "FROM v WINDOW w AS (PARTITION BY cnpj ORDER BY period)",
    "FROM v WINDOW w AS (PARTITION BY cnpj ORDER BY period)),\n"
    "f AS (SELECT cnpj, ano, mes, ano * 100 + mes AS period, sum(coalesce(acessos, 0))::BIGINT AS subscriptions\n"
    "      FROM cal WHERE cnpj IS NOT NULL GROUP BY ALL)\n"
    "SELECT f.cnpj, f.ano, f.mes, v.empresa, v.grupo_economico, v.porte_prestadora, f.subscriptions\n"
    "FROM f LEFT JOIN ver v ON v.cnpj = f.cnpj AND v.valid_from <= f.period\n"
    "  AND (v.valid_to IS NULL OR f.period < v.valid_to)",
)


def group_memberships(rows: DataFrame) -> DataFrame:
    """``(node, hub)``: each tax ID's digits, linked to its company root and its named group."""
    digits = F.regexp_replace("cnpj", r"[^0-9]", "")
    nodes = rows.where(F.col("cnpj").isNotNull()).select(
        digits.alias("node"), "grupo_economico"
    ).where(F.col("node") != "")
    roots = nodes.select("node", F.concat(F.lit("root:"), F.substring("node", 1, 8)).alias("hub"))
    groups = nodes.where(
        F.col("grupo_economico").isNotNull() & (F.col("grupo_economico") != INDEPENDENT_GROUP)
    ).select("node", F.concat(F.lit("group:"), F.col("grupo_economico")).alias("hub"))
    return roots.unionByName(groups).distinct()


def provider_group_components(rows: DataFrame) -> DataFrame:
    """Tax IDs consolidated into economic groups by shared root or named group."""
    comps = connected_components(group_memberships(rows))
    return comps.select(F.col("node").alias("cnpj_digits"), "component", "component_size")


def run_provider_group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_group_components(read_landed_rows(spark, data_dir))
