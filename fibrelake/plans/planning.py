"""Planning views: subscription trends by state and municipality profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.operators.relational import sum_or_zero
from fibrelake.operators.trend import forecast_steps, linear_trend
from fibrelake.plans.broadband import read_current
from fibrelake.plans.expected_sql import with_silver
from fibrelake.sources.storage import checkpoint_root

# Month index origin of the trend: January 2022 is t = 0.
TREND_ORIGIN_YEAR = 2022


def state_trend_forecast(current: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Each known state's subscriptions for the next months from its linear trend."""
    t = (F.col("ano") - TREND_ORIGIN_YEAR) * 12 + (F.col("mes") - 1)
    monthly = (
        current.where(F.col("regiao").isNotNull())
        .groupBy("uf", "ano", "mes")
        .agg(sum_or_zero("acessos").alias("subscriptions"))
        .withColumn("t", t)
    )
    last_t = monthly.select(F.max("t")).scalar()
    ahead = forecast_steps(linear_trend(monthly, ["uf"], "t", "subscriptions"), last_t, months_ahead)
    return ahead.select(
        "uf",
        (F.floor(F.col("t") / 12) + TREND_ORIGIN_YEAR).cast("int").alias("ano"),
        (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int").alias("mes"),
        "forecast", "slope",
    )


def run_state_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_trend_forecast(read_current(spark, data_dir))


STATE_TREND_FORECAST_SQL = with_silver(""",
m AS (SELECT uf, (ano - 2022) * 12 + (mes - 1) AS t, sum(coalesce(acessos, 0)) AS y FROM cal
      WHERE regiao IS NOT NULL GROUP BY uf, ano, mes),
f AS (SELECT uf, regr_intercept(y, t) AS a, regr_slope(y, t) AS b FROM m GROUP BY uf HAVING count(*) >= 2),
s AS (SELECT unnest([1, 2, 3]) AS k),
l AS (SELECT max(t) AS lt FROM m)
SELECT uf, (2022 + (lt + k) // 12)::INTEGER AS ano, ((lt + k) % 12 + 1)::INTEGER AS mes,
       a + b * (lt + k) AS forecast, b AS slope
FROM f, s, l""")

# Technology families used for the municipality profiles, by access medium.
MEDIUM_FAMILIES = {
    "fiber": ["Fibra"],
    "coaxial": ["Cabo Coaxial"],
    "copper": ["Cabo Metálico"],
    "wireless": ["Rádio", "Satélite"],
}
PROFILE_FEATURES = [f"{name}_share" for name in MEDIUM_FAMILIES] + ["log_speed"]


def municipality_features(current: DataFrame) -> DataFrame:
    """Per municipality: share of subscriptions by access-medium family and mean speed."""
    acessos = F.coalesce(F.col("acessos"), F.lit(0))
    rows = current.where(F.col("codigo_ibge").isNotNull())
    speed_ok = F.col("velocidade").isNotNull() & ~F.isnan("velocidade") & (acessos > 0)
    aggs = [F.sum(acessos).alias("subscriptions")]
    for name, media in MEDIUM_FAMILIES.items():
        aggs.append(F.sum(F.when(F.col("meio_de_acesso").isin(media), acessos).otherwise(0)).alias(f"_{name}"))
    aggs.append(F.sum(F.when(speed_ok, F.col("velocidade").cast("double") * acessos)).alias("_speed_w"))
    aggs.append(F.sum(F.when(speed_ok, acessos)).alias("_speed_n"))
    per_code = rows.groupBy("codigo_ibge").agg(*aggs).where(F.col("subscriptions") > 0)
    shares = {
        f"{name}_share": F.col(f"_{name}") / F.col("subscriptions") for name in MEDIUM_FAMILIES
    }
    weighted = F.try_divide(F.col("_speed_w"), F.col("_speed_n"))
    return per_code.select(
        "codigo_ibge", "subscriptions", *[v.alias(k) for k, v in shares.items()],
        weighted.alias("weighted_speed"),
        F.log1p(F.greatest(F.coalesce(weighted, F.lit(0.0)), F.lit(0.0))).alias("log_speed"),
    )


def municipality_technology_clusters(current: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Municipalities grouped into ``k`` profiles by technology mix and speed.

    Features are standardised and clustered with Spark ML's k-means, which
    trains by distributed passes over the feature rows; only the ``k``
    centres live on the driver. The features, one row per municipality, are
    checkpointed, so the source is read once.
    """
    checkpoint_root(current.sparkSession)
    features = municipality_features(current).checkpoint()
    assembled = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled)
    prepared = scaled.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(prepared)
    out = model.transform(prepared)
    return out.select(
        "codigo_ibge", F.col("cluster").cast("int").alias("cluster"), "subscriptions",
        *[f"{name}_share" for name in MEDIUM_FAMILIES], "weighted_speed",
    )


def run_municipality_technology_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipality_technology_clusters(read_current(spark, data_dir))
