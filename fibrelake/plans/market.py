"""Market analytics over the newest landing of each file.

Every job here reads the landed records, keeps the newest landing of each
file (``silver_current``), types them as silver and keeps rows with a year
and a month from 1 to 12. Counts that are NULL add nothing. Aggregations are
partial (combined map-side before the shuffle), so a company holding a large
share of all rows does not make one task large; windows only run over
already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.functions import month_index, period_number, quarter_of_month
from fibrelake.operators.relational import sum_or_zero, top_k, top_k_per_group, with_share
from fibrelake.plans.broadband import read_current
from fibrelake.plans.expected_sql import with_silver

# ------------------------------------------------------------ state totals


def state_month_totals(current: DataFrame) -> DataFrame:
    """Subscriptions, providers and municipalities per state (as given) and month."""
    return current.groupBy("uf", "ano", "mes").agg(
        sum_or_zero("acessos").alias("subscriptions"),
        F.countDistinct("cnpj").alias("providers"),
        F.countDistinct("codigo_ibge").alias("municipalities"),
    )


STATE_MONTH_TOTALS_SQL = with_silver("""
SELECT uf, ano, mes, sum(coalesce(acessos, 0))::BIGINT AS subscriptions,
       count(DISTINCT cnpj) AS providers, count(DISTINCT codigo_ibge) AS municipalities
FROM cal GROUP BY uf, ano, mes""")


def run_state_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_month_totals(read_current(spark, data_dir))


def group_month_totals(current: DataFrame) -> DataFrame:
    """Subscriptions and distinct providers per corporate group and month."""
    return current.groupBy("grupo_economico", "ano", "mes").agg(
        sum_or_zero("acessos").alias("subscriptions"),
        F.countDistinct("cnpj").alias("providers"),
    )


GROUP_MONTH_TOTALS_SQL = with_silver("""
SELECT grupo_economico, ano, mes, sum(coalesce(acessos, 0))::BIGINT AS subscriptions,
       count(DISTINCT cnpj) AS providers
FROM cal GROUP BY grupo_economico, ano, mes""")


def run_group_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_month_totals(read_current(spark, data_dir))


def known_states(current: DataFrame) -> DataFrame:
    return current.where(F.col("regiao").isNotNull())


def size_class_share(current: DataFrame) -> DataFrame:
    """Share of each company size class in its state's monthly subscriptions."""
    per_class = known_states(current).groupBy("uf", "ano", "mes", "porte_prestadora").agg(
        sum_or_zero("acessos").alias("subscriptions")
    )
    return with_share(per_class, "subscriptions", ["uf", "ano", "mes"])


SIZE_CLASS_SHARE_SQL = with_silver(""",
g AS (SELECT uf, ano, mes, porte_prestadora, sum(coalesce(acessos, 0))::BIGINT AS subscriptions
      FROM cal WHERE regiao IS NOT NULL GROUP BY ALL)
SELECT *, subscriptions / nullif(sum(subscriptions) OVER (PARTITION BY uf, ano, mes), 0) AS share
FROM g""")


def run_size_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_class_share(read_current(spark, data_dir))


def product_type_breakdown(current: DataFrame) -> DataFrame:
    """Subscriptions and rows per product type and customer type each month."""
    return current.groupBy("ano", "mes", "tipo_produto", "tipo_pessoa").agg(
        sum_or_zero("acessos").alias("subscriptions"), F.count(F.lit(1)).alias("n_rows")
    )


PRODUCT_TYPE_BREAKDOWN_SQL = with_silver("""
SELECT ano, mes, tipo_produto, tipo_pessoa, sum(coalesce(acessos, 0))::BIGINT AS subscriptions,
       count(*) AS n_rows
FROM cal GROUP BY ALL""")


def run_product_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_type_breakdown(read_current(spark, data_dir))


# ------------------------------------------------------------ technology


FIBRE_MEDIUM = "Fibra"


def fiber_share_trend(current: DataFrame) -> DataFrame:
    """National monthly subscriptions and the share delivered over fibre."""
    acessos = F.coalesce(F.col("acessos"), F.lit(0))
    monthly = current.groupBy("ano", "mes").agg(
        F.sum(acessos).alias("total"),
        F.sum(F.when(F.col("meio_de_acesso") == FIBRE_MEDIUM, acessos).otherwise(0)).alias("fiber"),
    )
    return monthly.withColumn("fiber_share", F.try_divide(F.col("fiber").cast("double"), F.col("total")))


FIBER_SHARE_TREND_SQL = with_silver(""",
m AS (SELECT ano, mes, sum(coalesce(acessos, 0))::BIGINT AS total,
             sum(CASE WHEN meio_de_acesso = 'Fibra' THEN coalesce(acessos, 0) ELSE 0 END)::BIGINT AS fiber
      FROM cal GROUP BY ano, mes)
SELECT ano, mes, total, fiber, fiber / nullif(total, 0) AS fiber_share FROM m""")


def run_fiber_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiber_share_trend(read_current(spark, data_dir))


def speed_band_distribution(current: DataFrame) -> DataFrame:
    """Subscriptions per speed band each month and the band's share of the month."""
    per_band = current.groupBy("ano", "mes", "faixa_velocidade").agg(
        sum_or_zero("acessos").alias("subscriptions")
    )
    return with_share(per_band, "subscriptions", ["ano", "mes"])


SPEED_BAND_DISTRIBUTION_SQL = with_silver(""",
g AS (SELECT ano, mes, faixa_velocidade, sum(coalesce(acessos, 0))::BIGINT AS subscriptions
      FROM cal GROUP BY ALL)
SELECT *, subscriptions / nullif(sum(subscriptions) OVER (PARTITION BY ano, mes), 0) AS share FROM g""")


def run_speed_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_band_distribution(read_current(spark, data_dir))


def technology_mix_by_region(current: DataFrame) -> DataFrame:
    """Share of each technology (as given) in each region's monthly subscriptions."""
    per_tech = current.groupBy("regiao", "ano", "mes", "tecnologia").agg(
        sum_or_zero("acessos").alias("subscriptions")
    )
    return with_share(per_tech, "subscriptions", ["regiao", "ano", "mes"])


TECHNOLOGY_MIX_BY_REGION_SQL = with_silver(""",
g AS (SELECT regiao, ano, mes, tecnologia, sum(coalesce(acessos, 0))::BIGINT AS subscriptions
      FROM cal GROUP BY ALL)
SELECT *, subscriptions / nullif(sum(subscriptions) OVER (PARTITION BY regiao, ano, mes), 0) AS share
FROM g""")


def run_technology_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return technology_mix_by_region(read_current(spark, data_dir))


def weighted_speed_by_state(current: DataFrame) -> DataFrame:
    """Subscription-weighted and plain mean contracted speed per state and month."""
    rows = known_states(current).where(
        F.col("velocidade").isNotNull() & ~F.isnan("velocidade") & (F.col("acessos") > 0)
    )
    speed = F.col("velocidade").cast("double")
    agg = rows.groupBy("uf", "ano", "mes").agg(
        F.sum(speed * F.col("acessos")).alias("_weighted"),
        F.avg(speed).alias("row_mean_speed"),
        F.sum("acessos").alias("subscriptions"),
    )
    return agg.select(
        "uf", "ano", "mes",
        (F.col("_weighted") / F.col("subscriptions")).alias("weighted_speed"),
        "row_mean_speed", "subscriptions",
    )


WEIGHTED_SPEED_BY_STATE_SQL = with_silver("""
SELECT uf, ano, mes, sum(velocidade::DOUBLE * acessos) / sum(acessos) AS weighted_speed,
       avg(velocidade::DOUBLE) AS row_mean_speed, sum(acessos)::BIGINT AS subscriptions
FROM cal WHERE regiao IS NOT NULL AND velocidade IS NOT NULL AND NOT isnan(velocidade) AND acessos > 0
GROUP BY uf, ano, mes""")


def run_weighted_speed_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_speed_by_state(read_current(spark, data_dir))


def region_quarter_subscriptions(current: DataFrame) -> DataFrame:
    """Subscriptions and rows per region, year and quarter, once per reported row."""
    return (
        current.withColumn("trimestre", quarter_of_month("mes"))
        .groupBy("regiao", "ano", "trimestre")
        .agg(sum_or_zero("acessos").alias("subscriptions"), F.count(F.lit(1)).alias("n_rows"))
    )


REGION_QUARTER_SUBSCRIPTIONS_SQL = with_silver("""
SELECT regiao, ano, ceil(mes / 3)::BIGINT AS trimestre,
       sum(coalesce(acessos, 0))::BIGINT AS subscriptions, count(*) AS n_rows
FROM cal GROUP BY ALL""")


def run_region_quarter_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_quarter_subscriptions(read_current(spark, data_dir))


# ------------------------------------------------------------ growth


def state_mom_growth(current: DataFrame) -> DataFrame:
    """Month-over-month change of each known state's subscriptions.

    The previous month is found by an equi-join on the month index minus
    one over the per-state monthly totals, so gaps give NULL instead of the
    last month that happens to exist.
    """
    monthly = (
        known_states(current)
        .groupBy("uf", "ano", "mes")
        .agg(sum_or_zero("acessos").alias("subscriptions"))
        .withColumn("_m", month_index("ano", "mes"))
    )
    prev = monthly.select(
        "uf", (F.col("_m") + 1).alias("_m"), F.col("subscriptions").alias("prev_subscriptions")
    )
    return monthly.join(prev, ["uf", "_m"], "left").select(
        "uf", "ano", "mes", "subscriptions", "prev_subscriptions",
        F.try_divide(
            (F.col("subscriptions") - F.col("prev_subscriptions")).cast("double"),
            F.col("prev_subscriptions"),
        ).alias("growth"),
    )


STATE_MOM_GROWTH_SQL = with_silver(""",
m AS (SELECT uf, ano, mes, sum(coalesce(acessos, 0))::BIGINT AS subscriptions, ano * 12 + mes AS k
      FROM cal WHERE regiao IS NOT NULL GROUP BY uf, ano, mes)
SELECT a.uf, a.ano, a.mes, a.subscriptions, b.subscriptions AS prev_subscriptions,
       (a.subscriptions - b.subscriptions) / nullif(b.subscriptions, 0) AS growth
FROM m a LEFT JOIN m b ON a.uf = b.uf AND b.k = a.k - 1""")


def run_state_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_mom_growth(read_current(spark, data_dir))


def municipality_yoy_growth(current: DataFrame) -> DataFrame:
    """Change of each municipality's subscriptions against the same month a year earlier."""
    monthly = (
        current.where(F.col("codigo_ibge").isNotNull())
        .groupBy("codigo_ibge", "ano", "mes")
        .agg(sum_or_zero("acessos").alias("subscriptions"))
    )
    prev = monthly.select(
        "codigo_ibge", (F.col("ano") + 1).alias("ano"), "mes",
        F.col("subscriptions").alias("prev_year_subscriptions"),
    )
    return monthly.join(prev, ["codigo_ibge", "ano", "mes"], "left").select(
        "codigo_ibge", "ano", "mes", "subscriptions", "prev_year_subscriptions",
        F.try_divide(
            (F.col("subscriptions") - F.col("prev_year_subscriptions")).cast("double"),
            F.col("prev_year_subscriptions"),
        ).alias("growth"),
    )


MUNICIPALITY_YOY_GROWTH_SQL = with_silver(""",
m AS (SELECT codigo_ibge, ano, mes, sum(coalesce(acessos, 0))::BIGINT AS subscriptions
      FROM cal WHERE codigo_ibge IS NOT NULL GROUP BY ALL)
SELECT a.codigo_ibge, a.ano, a.mes, a.subscriptions, b.subscriptions AS prev_year_subscriptions,
       (a.subscriptions - b.subscriptions) / nullif(b.subscriptions, 0) AS growth
FROM m a LEFT JOIN m b ON a.codigo_ibge = b.codigo_ibge AND b.ano = a.ano - 1 AND b.mes = a.mes""")


def run_municipality_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipality_yoy_growth(read_current(spark, data_dir))


# ------------------------------------------------------------ providers


def provider_footprint(current: DataFrame) -> DataFrame:
    """Municipalities and known states served, and subscriptions, per provider and month."""
    return (
        current.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj", "ano", "mes")
        .agg(
            F.countDistinct("codigo_ibge").alias("municipalities"),
            F.countDistinct(F.when(F.col("regiao").isNotNull(), F.col("uf"))).alias("states"),
            sum_or_zero("acessos").alias("subscriptions"),
        )
    )


PROVIDER_FOOTPRINT_SQL = with_silver("""
SELECT cnpj, ano, mes, count(DISTINCT codigo_ibge) AS municipalities,
       count(DISTINCT CASE WHEN regiao IS NOT NULL THEN uf END) AS states,
       sum(coalesce(acessos, 0))::BIGINT AS subscriptions
FROM cal WHERE cnpj IS NOT NULL GROUP BY ALL""")


def run_provider_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_footprint(read_current(spark, data_dir))


def provider_subscriptions(current: DataFrame) -> DataFrame:
    """Subscriptions per municipality, month and provider."""
    return (
        current.where(F.col("codigo_ibge").isNotNull() & F.col("cnpj").isNotNull())
        .groupBy("codigo_ibge", "ano", "mes", "cnpj")
        .agg(sum_or_zero("acessos").alias("subscriptions"))
    )


def provider_market_share(current: DataFrame) -> DataFrame:
    """Each provider's share of its municipality's subscriptions per month."""
    return with_share(provider_subscriptions(current), "subscriptions", ["codigo_ibge", "ano", "mes"])


PROVIDER_MARKET_SHARE_SQL = with_silver(""",
g AS (SELECT codigo_ibge, ano, mes, cnpj, sum(coalesce(acessos, 0))::BIGINT AS subscriptions
      FROM cal WHERE codigo_ibge IS NOT NULL AND cnpj IS NOT NULL GROUP BY ALL)
SELECT *, subscriptions / nullif(sum(subscriptions) OVER (PARTITION BY codigo_ibge, ano, mes), 0) AS share
FROM g""")


def run_provider_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_market_share(read_current(spark, data_dir))


def municipality_hhi(current: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index, provider count and leading share per municipality-month.

    Computed from per-provider sums in one aggregation: the index is
    ``10000 * sum(s^2) / T^2`` and the leading share the larger of
    ``max(s) / T`` and ``min(s) / T`` (the latter only matters when the total
    is negative), so no window over the providers is needed.
    """
    per_provider = provider_subscriptions(current)
    s = F.col("subscriptions").cast("double")
    agg = per_provider.groupBy("codigo_ibge", "ano", "mes").agg(
        F.count(F.lit(1)).alias("providers"),
        F.sum(s).alias("_t"),
        F.sum(s * s).alias("_ss"),
        F.max(s).alias("_max"),
        F.min(s).alias("_min"),
    )
    defined = F.col("_t") != 0
    return agg.select(
        "codigo_ibge", "ano", "mes", "providers",
        F.when(defined, F.lit(10000.0) * F.col("_ss") / (F.col("_t") * F.col("_t"))).alias("hhi"),
        F.when(defined, F.greatest(F.col("_max") / F.col("_t"), F.col("_min") / F.col("_t"))).alias(
            "top_share"
        ),
    )


MUNICIPALITY_HHI_SQL = with_silver(""",
g AS (SELECT codigo_ibge, ano, mes, cnpj, sum(coalesce(acessos, 0))::BIGINT AS subscriptions
      FROM cal WHERE codigo_ibge IS NOT NULL AND cnpj IS NOT NULL GROUP BY ALL),
s AS (SELECT *, subscriptions / nullif(sum(subscriptions) OVER (PARTITION BY codigo_ibge, ano, mes), 0) AS share
      FROM g)
SELECT codigo_ibge, ano, mes, count(DISTINCT cnpj) AS providers,
       sum((100 * share) * (100 * share)) AS hhi, max(share) AS top_share
FROM s GROUP BY codigo_ibge, ano, mes""")


def run_municipality_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipality_hhi(read_current(spark, data_dir))


def top_providers_per_state(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest providers of each known state in the latest month.

    The latest month is a scalar subquery over a scan of few columns. Only
    rows of that month are summed per provider, shuffled and ranked.
    """
    rows = known_states(current).where(F.col("cnpj").isNotNull())
    period = period_number("ano", "mes")
    latest = rows.select(F.max(period)).scalar()
    per_provider = rows.where(period == latest).groupBy("uf", "cnpj", "ano", "mes").agg(
        sum_or_zero("acessos").alias("subscriptions")
    )
    ranked = top_k_per_group(
        per_provider, ["uf"], [F.col("subscriptions").desc(), F.col("cnpj").asc()], k
    )
    return ranked.select("uf", F.col("rank").cast("int").alias("rank"), "cnpj", "subscriptions", "ano", "mes")


TOP_PROVIDERS_PER_STATE_SQL = with_silver(""",
r AS (SELECT * FROM cal WHERE regiao IS NOT NULL AND cnpj IS NOT NULL),
l AS (SELECT max(ano * 100 + mes) AS p FROM r),
g AS (SELECT uf, cnpj, ano, mes, sum(coalesce(acessos, 0))::BIGINT AS subscriptions
      FROM r, l WHERE ano * 100 + mes = l.p GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY uf ORDER BY subscriptions DESC, cnpj ASC) AS rank FROM g)
SELECT uf, rank::INTEGER AS rank, cnpj, subscriptions, ano, mes FROM k WHERE rank <= 5""")


def run_top_providers_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_providers_per_state(read_current(spark, data_dir), k)


def monthly_active_providers(current: DataFrame) -> DataFrame:
    """Distinct providers and company roots with subscribers per month."""
    rows = current.where(F.col("cnpj").isNotNull() & (F.col("acessos") > 0))
    root = F.substring(F.regexp_replace("cnpj", r"[^0-9]", ""), 1, 8)
    return rows.groupBy("ano", "mes").agg(
        F.countDistinct("cnpj").alias("providers"), F.countDistinct(root).alias("company_roots")
    )


MONTHLY_ACTIVE_PROVIDERS_SQL = with_silver("""
SELECT ano, mes, count(DISTINCT cnpj) AS providers,
       count(DISTINCT substr(regexp_replace(cnpj, '[^0-9]', '', 'g'), 1, 8)) AS company_roots
FROM cal WHERE cnpj IS NOT NULL AND acessos > 0 GROUP BY ano, mes""")


def run_monthly_active_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_active_providers(read_current(spark, data_dir))


def approx_active_providers_by_state(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct providers per known state and month.

    Each task keeps a fixed-size sketch per group, so the cost does not grow
    with the number of providers; at ``rsd=0.01`` the estimate is well
    inside 5 percent of the exact count.
    """
    rows = known_states(current).where(F.col("cnpj").isNotNull())
    return rows.groupBy("uf", "ano", "mes").agg(
        F.approx_count_distinct("cnpj", rsd).alias("providers_estimate")
    )


def run_approx_active_providers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_active_providers_by_state(read_current(spark, data_dir))


def provider_growth_leaders(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` providers with the largest gain over the last twelve months.

    The latest month is a scalar subquery over a scan of few columns. Its sum
    and that of the month a year before are taken in one aggregation per
    provider, so each task passes on one row per provider.
    """
    rows = current.where(F.col("cnpj").isNotNull())
    period = period_number("ano", "mes")
    latest = rows.select(F.max(period)).scalar()
    subscriptions = F.coalesce("acessos", F.lit(0))
    per_provider = rows.groupBy("cnpj").agg(
        F.sum(F.when(period == latest, subscriptions).otherwise(0)).alias("latest"),
        F.sum(F.when(period == latest - 100, subscriptions).otherwise(0)).alias("year_before"),
    ).withColumn("net_adds", F.col("latest") - F.col("year_before"))
    ranked = top_k(per_provider, [F.col("net_adds").desc(), F.col("cnpj").asc()], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "cnpj", "latest", "year_before", "net_adds"
    )


PROVIDER_GROWTH_LEADERS_SQL = with_silver(""",
r AS (SELECT * FROM cal WHERE cnpj IS NOT NULL),
l AS (SELECT max(ano * 100 + mes) AS p FROM r),
g AS (SELECT cnpj,
             sum(CASE WHEN ano * 100 + mes = l.p THEN coalesce(acessos, 0) ELSE 0 END)::BIGINT AS latest,
             sum(CASE WHEN ano * 100 + mes = l.p - 100 THEN coalesce(acessos, 0) ELSE 0 END)::BIGINT AS year_before
      FROM r, l GROUP BY cnpj),
k AS (SELECT *, latest - year_before AS net_adds,
             row_number() OVER (ORDER BY latest - year_before DESC, cnpj ASC) AS rank FROM g)
SELECT rank::INTEGER AS rank, cnpj, latest, year_before, net_adds FROM k WHERE rank <= 10""")


def run_provider_growth_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return provider_growth_leaders(read_current(spark, data_dir), k)


def technology_migration_by_provider(current: DataFrame) -> DataFrame:
    """Fibre share of each provider's subscriptions in its first and last month."""
    acessos = F.coalesce(F.col("acessos"), F.lit(0))
    per_month = (
        current.where(F.col("cnpj").isNotNull())
        .withColumn("_p", period_number("ano", "mes"))
        .groupBy("cnpj", "_p")
        .agg(
            F.sum(acessos).alias("_total"),
            F.sum(F.when(F.col("meio_de_acesso") == FIBRE_MEDIUM, acessos).otherwise(0)).alias("_fiber"),
        )
        .withColumn("_share", F.try_divide(F.col("_fiber").cast("double"), F.col("_total")))
    )
    per_provider = per_month.groupBy("cnpj").agg(
        F.min("_p").alias("first_period"),
        F.max("_p").alias("last_period"),
        F.min_by("_share", "_p").alias("first_fiber_share"),
        F.max_by("_share", "_p").alias("last_fiber_share"),
    )
    return per_provider.withColumn(
        "change", F.col("last_fiber_share") - F.col("first_fiber_share")
    )


TECHNOLOGY_MIGRATION_BY_PROVIDER_SQL = with_silver(""",
m AS (SELECT cnpj, ano * 100 + mes AS p, sum(coalesce(acessos, 0)) AS total,
             sum(CASE WHEN meio_de_acesso = 'Fibra' THEN coalesce(acessos, 0) ELSE 0 END) AS fiber
      FROM cal WHERE cnpj IS NOT NULL GROUP BY cnpj, p),
b AS (SELECT cnpj, min(p) AS first_period, max(p) AS last_period FROM m GROUP BY cnpj),
s AS (SELECT b.cnpj, b.first_period::INTEGER AS first_period, b.last_period::INTEGER AS last_period,
             f.fiber / nullif(f.total, 0) AS first_fiber_share,
             l.fiber / nullif(l.total, 0) AS last_fiber_share
      FROM b JOIN m f ON f.cnpj = b.cnpj AND f.p = b.first_period
             JOIN m l ON l.cnpj = b.cnpj AND l.p = b.last_period)
SELECT *, last_fiber_share - first_fiber_share AS change FROM s""")


def run_technology_migration_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return technology_migration_by_provider(read_current(spark, data_dir))


# ------------------------------------------------------------ coverage


def fiber_coverage_gaps(current: DataFrame) -> DataFrame:
    """Per known state and month: municipalities served, those with fibre, and the gap.

    A municipality counts as served when it has subscriptions that month,
    and as fibre-served when some of them are over fibre.
    """
    acessos = F.coalesce(F.col("acessos"), F.lit(0))
    per_code = (
        known_states(current).where(F.col("codigo_ibge").isNotNull())
        .groupBy("uf", "ano", "mes", "codigo_ibge")
        .agg(
            F.sum(acessos).alias("_total"),
            F.sum(F.when(F.col("meio_de_acesso") == FIBRE_MEDIUM, acessos).otherwise(0)).alias("_fiber"),
        )
    )
    per_state = per_code.groupBy("uf", "ano", "mes").agg(
        F.count_if(F.col("_total") > 0).alias("served"),
        F.count_if(F.col("_fiber") > 0).alias("with_fiber"),
    )
    return per_state.withColumn("without_fiber", F.col("served") - F.col("with_fiber"))


FIBER_COVERAGE_GAPS_SQL = with_silver(""",
c AS (SELECT uf, ano, mes, codigo_ibge, sum(coalesce(acessos, 0)) AS t,
             sum(CASE WHEN meio_de_acesso = 'Fibra' THEN coalesce(acessos, 0) ELSE 0 END) AS f
      FROM cal WHERE regiao IS NOT NULL AND codigo_ibge IS NOT NULL GROUP BY ALL)
SELECT uf, ano, mes, count(*) FILTER (WHERE t > 0) AS served, count(*) FILTER (WHERE f > 0) AS with_fiber,
       count(*) FILTER (WHERE t > 0) - count(*) FILTER (WHERE f > 0) AS without_fiber
FROM c GROUP BY uf, ano, mes""")


def run_fiber_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiber_coverage_gaps(read_current(spark, data_dir))


def technology_net_adds(current: DataFrame) -> DataFrame:
    """National subscriptions per technology (as given) and month, with the change from the month before."""
    monthly = (
        current.groupBy("tecnologia", "ano", "mes")
        .agg(sum_or_zero("acessos").alias("subscriptions"))
        .withColumn("_m", month_index("ano", "mes"))
    )
    prev = monthly.select(
        F.col("tecnologia").alias("_t"), (F.col("_m") + 1).alias("_pm"),
        F.col("subscriptions").alias("prev_subscriptions"),
    )
    cond = F.col("tecnologia").eqNullSafe(F.col("_t")) & (F.col("_m") == F.col("_pm"))
    return monthly.join(prev, cond, "left").select(
        "tecnologia", "ano", "mes", "subscriptions", "prev_subscriptions",
        (F.col("subscriptions") - F.col("prev_subscriptions")).alias("net_adds"),
    )


TECHNOLOGY_NET_ADDS_SQL = with_silver(""",
m AS (SELECT tecnologia, ano, mes, sum(coalesce(acessos, 0))::BIGINT AS subscriptions, ano * 12 + mes AS k
      FROM cal GROUP BY tecnologia, ano, mes)
SELECT a.tecnologia, a.ano, a.mes, a.subscriptions, b.subscriptions AS prev_subscriptions,
       a.subscriptions - b.subscriptions AS net_adds
FROM m a LEFT JOIN m b ON a.tecnologia IS NOT DISTINCT FROM b.tecnologia AND b.k = a.k - 1""")


def run_technology_net_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    return technology_net_adds(read_current(spark, data_dir))
