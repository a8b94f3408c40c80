"""Watches the landings for providers that stop reporting a municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.plans.broadband import in_calendar, silver
from fibrelake.sources import storage
from fibrelake.sources.tables import read_table, write_table
from fibrelake.streaming.landings import _run, landing_stream

WAIT_MONTHS = 3
PAIR = ["provider", "municipality"]
ALERT_SCHEMA = "provider string, municipality string, last_period int, alerted_at timestamp_ntz"


def last_reports(rows: DataFrame) -> DataFrame:
    """The last month, counted from year 0, in which each provider reports each municipality.

    Months after that of the landing are errors and do not count.
    """
    month = F.col("ano") * 12 + F.col("mes") - 1
    reported = in_calendar(silver(rows)).where(month <= F.year("loaded_at") * 12 + F.month("loaded_at") - 1)
    # Grouped as written first, so that each spelling of a pair is cleaned once and not in every row.
    # Rows whose cleaned provider or municipality would be empty are known without cleaning.
    named = reported.where("cnpj rlike '[0-9]' and codigo_ibge not in ('', '.0')")
    pairs = named.groupBy("cnpj", "codigo_ibge").agg(F.max(month).alias("last")).select(
        F.regexp_replace("cnpj", "[^0-9]", "").alias("provider"),
        F.regexp_replace("codigo_ibge", r"\.0$", "").alias("municipality"),
        "last",
    )
    return pairs.groupBy(*PAIR).agg(F.max("last").alias("last"))


def watch_landings(batch: DataFrame, folder: str, wait: int = WAIT_MONTHS) -> None:
    """Add a batch's reports to the stored ones and append the alerts that it shows.

    A pair is silent once others report ``wait`` months more than it does. Each
    load time of the batch is judged by itself, so a load time must come in one
    batch. Its alerts have a folder of their own, which a repeated batch
    replaces: no alert is lost or written twice.
    """
    spark = batch.sparkSession
    reports, alerts = storage.join(folder, "last_reports"), storage.join(folder, "alerts")
    for (moment,) in batch.select("loaded_at").distinct().orderBy("loaded_at").collect():
        seen = last_reports(batch.where(F.col("loaded_at") == F.lit(moment).cast("timestamp_ntz")))
        if storage.exists(reports):
            seen = seen.unionByName(read_table(spark, reports)).groupBy(*PAIR).agg(F.max("last").alias("last"))
        write_table(seen, reports)
        known = read_table(spark, reports)
        silent = known.where(F.col("last") <= known.select(F.max("last")).scalar() - wait).select(
            *PAIR,
            (F.floor(F.col("last") / 12) * 100 + F.col("last") % 12 + 1).cast("int").alias("last_period"),
            F.lit(moment).cast("timestamp_ntz").alias("alerted_at"),
        )
        if storage.exists(alerts):
            earlier = read_alerts(spark, folder).where(F.col("alerted_at") < F.lit(moment).cast("timestamp_ntz"))
            silent = silent.join(earlier, [*PAIR, "last_period"], "left_anti")
        silent.write.mode("overwrite").parquet(storage.join(alerts, f"moment={moment:%Y%m%d%H%M%S%f}"))


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far: pair, last month reported and the load time that showed it."""
    return spark.read.schema(f"{ALERT_SCHEMA}, moment string").parquet(storage.join(folder, "alerts")).drop("moment")


def stream_silent_providers(spark: SparkSession, source: str, folder: str, checkpoint: str, wait: int = WAIT_MONTHS) -> DataFrame:
    """Follow the landings under ``source``; returns the alerts."""
    storage.checkpoint_root(spark)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        watch_landings(batch, folder, wait)

    _run(landing_stream(spark, source).writeStream.foreachBatch(apply), checkpoint)
    return read_alerts(spark, folder)
