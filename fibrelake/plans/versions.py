"""Which landings were in force when data was asked for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelake.operators.relational import bounded_broadcast
from fibrelake.plans.broadband import read_landed_rows
from fibrelake.sources.tables import read_source

BIN_SECONDS = 7 * 24 * 3600


def in_force_periods(rows: DataFrame) -> DataFrame:
    """``source_file, loaded_at, replaced_at`` of every landing; the latest of a file is not replaced."""
    landings = rows.select("source_file", "loaded_at").distinct()
    after = Window.partitionBy("source_file").orderBy("loaded_at")
    return landings.withColumn("replaced_at", F.lead("loaded_at").over(after))


def points_in_periods(points: DataFrame, at: str, periods: DataFrame, begin: str, end: str, bin_seconds: int = BIN_SECONDS) -> DataFrame:
    """Every point with every period that holds it; a period without end goes on for ever.

    There is no equal key to join by, so time is cut into bins: a period is
    listed in each bin that it touches, up to the last point, and a point meets
    only the periods of its own bin. ``begin`` belongs to a period, ``end`` does not.
    """

    def bin_of(moment: Column) -> Column:
        return F.floor(F.unix_micros(moment.cast("timestamp")) / (bin_seconds * 1_000_000))

    last = points.select(F.max(bin_of(F.col(at)))).scalar()
    spread = periods.withColumn("_last", last).where(bin_of(F.col(begin)) <= F.col("_last"))
    stop = F.least(F.coalesce(bin_of(F.col(end)), F.col("_last")), F.col("_last"))
    spread = spread.withColumn("_bin", F.explode(F.sequence(bin_of(F.col(begin)), stop))).drop("_last")
    met = points.withColumn("_bin", bin_of(F.col(at))).join(bounded_broadcast(spread), "_bin")
    return met.where((F.col(at) >= F.col(begin)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))).drop("_bin")


def request_data_versions(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """For each data request, the landings its answer was based on and when they were replaced."""
    asked = requests.where((F.col("path") == "/query") | F.col("path").startswith("/query/")).select("request_id", "received_at")
    found = points_in_periods(asked, "received_at", in_force_periods(rows), "loaded_at", "replaced_at")
    return found.select("request_id", "source_file", "loaded_at", "replaced_at")


REQUEST_DATA_VERSIONS_SQL = """
WITH l AS (SELECT source_file, loaded_at, lead(loaded_at) OVER (PARTITION BY source_file ORDER BY loaded_at) AS replaced_at
           FROM (SELECT DISTINCT source_file, loaded_at FROM acessos_rows))
SELECT request_id, source_file, loaded_at, replaced_at FROM api_requests JOIN l
ON received_at >= loaded_at AND (replaced_at IS NULL OR received_at < replaced_at)
WHERE path = '/query' OR path LIKE '/query/%'"""


def run_request_data_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_data_versions(read_source(spark, data_dir, "api_requests"), read_landed_rows(spark, data_dir))
