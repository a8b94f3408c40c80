"""What changed from one report to the next: churn, missing reports, republished files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelake.operators.relational import small_side
from fibrelake.plans.broadband import read_current
from fibrelake.plans.expected_sql import with_silver
from fibrelake.plans.releases import read_directory, read_lines
from fibrelake.sources.archives import base_name, passes_name_rule


def provider_reports(current: DataFrame) -> DataFrame:
    """Rows with a tax ID, their months numbered without gaps as ``month``."""
    month = F.col("ano").cast("long") * 12 + F.col("mes") - 1
    rows = current.where(F.col("cnpj").isNotNull())
    return rows.select("cnpj", "codigo_ibge", "tecnologia", "faixa_velocidade", month.alias("month"),
                       F.coalesce("acessos", F.lit(0)).cast("long").alias("subscriptions"))


def calendar(month: str) -> tuple[Column, Column]:
    """Year and month of a month's number."""
    year = F.floor(F.col(month) / 12).cast("int")
    return year.alias("ano"), (F.pmod(F.col(month), F.lit(12)) + 1).cast("int").alias("mes")


def provider_churn_by_technology(current: DataFrame) -> DataFrame:
    """Subscriptions gained and lost per provider, technology and speed band against the month before.

    Every row counts for its own month and, as the previous value, for the one
    after, so a single aggregation compares the months. Months without any
    report in them or just before them are left out.
    """
    reports = provider_reports(current)
    months = small_side(reports.select("month").distinct())
    compared = small_side(months.join(months.select((F.col("month") + 1).alias("month")), "month"))
    keys = ["cnpj", "tecnologia", "faixa_velocidade"]
    own = F.struct("month", F.lit(0).cast("long").alias("previous"), "subscriptions")
    following = F.struct(
        (F.col("month") + 1).alias("month"), F.col("subscriptions").alias("previous"), F.lit(0).cast("long").alias("subscriptions")
    )
    counted = reports.select(*keys, F.explode(F.array(own, following)).alias("c")).select(*keys, "c.*")
    sums = counted.join(compared, "month", "left_semi").groupBy(*keys, "month").agg(
        F.sum("previous").alias("previous"), F.sum("subscriptions").alias("subscriptions")
    )
    change = F.col("subscriptions") - F.col("previous")
    return sums.select(
        *keys, *calendar("month"), "previous", "subscriptions",
        F.greatest(change, F.lit(0)).alias("gained"), F.greatest(-change, F.lit(0)).alias("lost"),
    )


PROVIDER_CHURN_BY_TECHNOLOGY_SQL = with_silver(""",
g AS (SELECT cnpj, tecnologia, faixa_velocidade, ano::BIGINT * 12 + mes AS k, sum(coalesce(acessos, 0))::BIGINT AS s
      FROM cal WHERE cnpj IS NOT NULL GROUP BY ALL),
a AS (SELECT * FROM g WHERE k - 1 IN (SELECT k FROM g)),
b AS (SELECT * REPLACE (k + 1 AS k) FROM g WHERE k + 1 IN (SELECT k FROM g)),
j AS (SELECT coalesce(a.cnpj, b.cnpj) AS cnpj, CASE WHEN a.k IS NULL THEN b.tecnologia ELSE a.tecnologia END AS tecnologia,
             CASE WHEN a.k IS NULL THEN b.faixa_velocidade ELSE a.faixa_velocidade END AS faixa_velocidade,
             coalesce(a.k, b.k) AS k, coalesce(b.s, 0) AS previous, coalesce(a.s, 0) AS subscriptions
      FROM a FULL JOIN b ON a.cnpj = b.cnpj AND a.k = b.k AND coalesce('=' || a.tecnologia, '') = coalesce('=' || b.tecnologia, '')
        AND coalesce('=' || a.faixa_velocidade, '') = coalesce('=' || b.faixa_velocidade, ''))
SELECT cnpj, tecnologia, faixa_velocidade, ((k - 1) // 12)::INTEGER AS ano, ((k - 1) % 12 + 1)::INTEGER AS mes, previous,
       subscriptions, greatest(subscriptions - previous, 0) AS gained, greatest(previous - subscriptions, 0) AS lost
FROM j""")


def run_provider_churn_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_churn_by_technology(read_current(spark, data_dir))


def missing_reports_filled(current: DataFrame) -> DataFrame:
    """Months a provider skipped between two reports, filled with the report before them.

    A month counts as skipped only if some other provider reported it.
    """
    reports = provider_reports(current)
    sums = reports.groupBy("cnpj", "month", "codigo_ibge", "tecnologia").agg(F.sum("subscriptions").alias("subscriptions"))
    # One short row per calendar month that anyone reported.
    months = reports.select(F.collect_set("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("cnpj").orderBy("month"))
    gaps = reports.select("cnpj", "month").distinct().withColumn("next", following).where("next > month + 1")
    skipped = gaps.withColumn("months", months).select(
        "cnpj", "month", F.explode(F.filter("months", lambda m: (m > F.col("month")) & (m < F.col("next")))).alias("missing")
    )
    year, month = calendar("month")
    return skipped.join(sums, ["cnpj", "month"]).select(
        "cnpj", *calendar("missing"), "codigo_ibge", "tecnologia", "subscriptions", (year * 100 + month).cast("int").alias("carried_from")
    )


MISSING_REPORTS_FILLED_SQL = with_silver(""",
r AS (SELECT *, ano * 100 + mes AS p FROM cal WHERE cnpj IS NOT NULL),
m AS (SELECT DISTINCT ano, mes, p FROM r),
c AS (SELECT DISTINCT cnpj FROM r),
x AS (SELECT c.cnpj, m.ano, m.mes, (SELECT max(r.p) FROM r WHERE r.cnpj = c.cnpj AND r.p < m.p) AS carried_from,
             (SELECT max(r.p) FROM r WHERE r.cnpj = c.cnpj) AS last, m.p
      FROM c, m WHERE (c.cnpj, m.p) NOT IN (SELECT (cnpj, p) FROM r))
SELECT x.cnpj, x.ano, x.mes, r.codigo_ibge, r.tecnologia, sum(coalesce(r.acessos, 0))::BIGINT AS subscriptions,
       x.carried_from::INTEGER AS carried_from
FROM x JOIN r ON r.cnpj = x.cnpj AND r.p = x.carried_from WHERE x.p < x.last GROUP BY ALL""")


def run_missing_reports_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_reports_filled(read_current(spark, data_dir))


def release_change_feed(directory: DataFrame, lines: DataFrame) -> DataFrame:
    """Records each republished yearly file gained or lost against its release before.

    Every record counts for its own release and, as a copy from before, for
    the next one, so releases are compared by one aggregation over records.
    """
    entries = directory.where(passes_name_rule("member")).withColumn("base_name", base_name("member"))
    files = entries.groupBy("base_name", "archive").agg(
        F.max_by(F.struct("member", "modified"), F.struct("modified", "member")).alias("file")
    )
    order = Window.partitionBy("base_name").orderBy("file.modified", "archive")
    files = files.select(
        "base_name", "archive", "file.member", F.lag("archive").over(order).alias("before"), F.lead("archive").over(order).alias("after")
    )
    record = F.regexp_replace("line", r"\r\z", "")
    records = lines.where("line_no > 1").select("archive", "member", "line_no", "line").distinct()
    records = records.select("archive", "member", record.alias("record")).where("record <> ''")

    def copies(archive: str, previous: str, before: int, after: int) -> Column:
        return F.struct(
            F.col(archive).alias("archive"), F.col(previous).alias("previous_archive"),
            F.lit(before).cast("long").alias("before"), F.lit(after).cast("long").alias("after"),
        )

    both = F.array(copies("archive", "before", 0, 1), copies("after", "archive", 1, 0))
    counted = records.join(small_side(files), ["archive", "member"]).select("base_name", "record", F.explode(both).alias("c"))
    counted = counted.where("c.archive IS NOT NULL AND c.previous_archive IS NOT NULL")
    changes = counted.groupBy("base_name", "c.archive", "c.previous_archive", "record").agg(
        F.sum("c.before").alias("copies_before"), F.sum("c.after").alias("copies_after")
    )
    return changes.where("copies_before <> copies_after").select(
        "base_name", "archive", "previous_archive", "record", "copies_before", "copies_after"
    )


RELEASE_CHANGE_FEED_SQL = r"""
WITH c AS (SELECT *, split_part(member, '/', -1) AS base_name FROM zip_members WHERE lower(member) LIKE '%.csv'),
f AS (SELECT *, lag(archive) OVER (PARTITION BY base_name ORDER BY modified, archive) AS previous_archive,
             lag(member) OVER (PARTITION BY base_name ORDER BY modified, archive) AS previous_member
      FROM (SELECT * FROM c WHERE starts_with(base_name, 'Acessos_Banda_Larga_Fixa_')
              AND NOT contains(lower(base_name), '_colunas') AND NOT contains(lower(base_name), 'total')
            QUALIFY row_number() OVER (PARTITION BY base_name, archive ORDER BY modified DESC, member DESC) = 1)),
l AS (SELECT archive, member, regexp_replace(line, '\r$', '') AS record FROM
        (SELECT DISTINCT archive, member, line_no, line FROM member_lines WHERE line_no > 1) WHERE line NOT IN ('', chr(13))),
n AS (SELECT f.base_name, f.archive, f.previous_archive, l.record, 0 AS b, 1 AS a FROM f JOIN l USING (archive, member)
      UNION ALL
      SELECT f.base_name, f.archive, f.previous_archive, l.record, 1, 0
      FROM f JOIN l ON l.archive = f.previous_archive AND l.member = f.previous_member)
SELECT base_name, archive, previous_archive, record, sum(b)::BIGINT AS copies_before, sum(a)::BIGINT AS copies_after
FROM n WHERE previous_archive IS NOT NULL GROUP BY ALL HAVING sum(b) <> sum(a)"""


def run_release_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_change_feed(read_directory(spark, data_dir), read_lines(spark, data_dir))
