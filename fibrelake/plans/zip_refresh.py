"""Refresh of a whole lake from the published ZIP archives themselves.

An archive is landed only if it opens, holds yearly files, no two of which
share a base name, and all of their bytes match its directory. Of a file that
several such archives hold, the one published last counts. The other archives
are listed with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.operators.relational import bounded_broadcast
from fibrelake.plans.broadband import DIMENSIONS, FACT_NAME, RAW_COLUMNS
from fibrelake.plans.lake import BRONZE_TABLE, SILVER_TABLE, Lake, write_gold, write_silver
from fibrelake.sources import storage
from fibrelake.sources.archives import SelectionError, base_name, passes_name_rule
from fibrelake.sources.csv import normalise_columns, read_delimited
from fibrelake.sources.tables import read_source, read_table, write_table
from fibrelake.sources.zip_contents import checked_members, land_members

ENCODINGS = ("UTF-8", "ISO-8859-1")
REPORT_SCHEMA = "table_name string, row_count bigint, subscriptions bigint"


def judged_archives(archives: DataFrame) -> DataFrame:
    """Each archive with its yearly files, and why it can't be landed (null if it can)."""
    checked = archives.select("zip_id", "path", "published_at", checked_members("content").alias("members"))
    entry = checked.select("zip_id", "path", "published_at", F.col("members").isNotNull().alias("opens"), F.explode_outer("members").alias("m"))
    picked = F.when(passes_name_rule(F.col("m.member")), F.struct(base_name(F.col("m.member")).alias("base_name"), "m.*"))
    files = entry.groupBy("zip_id", "path", "published_at", "opens").agg(F.collect_list(picked).alias("files"))
    reason = (
        F.when(~F.col("opens"), "not a ZIP archive")
        .when(F.size("files") == 0, "no yearly file")
        .when(F.size(F.array_distinct("files.base_name")) < F.size("files"), "two files share a name")
        .when(~F.forall("files", lambda f: f["intact"]), "bytes differ from the directory")
    )
    return files.select("zip_id", "path", "published_at", "files", reason.alias("reason"))


def land_archives(archives: DataFrame, lake: Lake) -> str:
    """Land the newest copy of every yearly file in a new folder; returns the folder.

    Files lie under their base names in one folder for each encoding. The
    archives that land nothing go to the table ``bronze/archives_not_landed``.
    """
    spark = archives.sparkSession
    judged_path = storage.join(lake.root, "bronze", "_judged_archives")
    write_table(judged_archives(archives), judged_path)
    judged = read_table(spark, judged_path)
    good = judged.where("reason IS NULL").select("zip_id", "published_at", F.explode("files").alias("file"))
    newest = good.groupBy("file.base_name").agg(
        F.max_by(F.struct("zip_id", "file"), F.struct("published_at", "zip_id")).alias("best")
    )
    folder = storage.join(lake.landing, storage.unique_name("release-"))
    encoding = F.when(F.col("best.file.utf8"), ENCODINGS[0]).otherwise(ENCODINGS[1])
    target = F.concat_ws("/", F.lit(folder), encoding, "base_name")
    wanted = newest.groupBy("best.zip_id").agg(
        F.collect_list(F.struct(F.col("best.file.member").alias("member"), target.alias("path"))).alias("wanted")
    )
    idle = judged.join(wanted, "zip_id", "left_anti")
    write_table(
        idle.select("zip_id", "path", F.coalesce("reason", F.lit("newer archives hold all its files")).alias("reason")),
        storage.join(lake.root, "bronze", "archives_not_landed"),
    )
    if judged.where("reason IS NULL").isEmpty():
        raise SelectionError("none of the archives can be landed")
    for name in ENCODINGS:
        storage.make_dirs(storage.join(folder, name))
    landed = archives.join(bounded_broadcast(wanted), "zip_id").select(
        "zip_id", F.explode(land_members("content", "wanted")).alias("file")
    )
    write_table(landed.select("zip_id", "file.*"), storage.join(lake.root, "bronze", "landed_files"))
    return folder


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all landed files as text, whatever their encoding."""
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    for encoding in ENCODINGS:
        part = read_delimited(spark, storage.join(folder, encoding), encoding=encoding)
        if part.columns:  # none if all files are empty
            rows = rows.unionByName(normalise_columns(part), allowMissingColumns=True)
    return rows


def zip_refresh(archives: DataFrame, lake: Lake) -> DataFrame:
    """Land the archives' files and rebuild bronze, silver and gold in the lake's format.

    Returns each written table's rows, and the subscriptions in silver and the
    fact. If no archive can be landed it fails and leaves those tables alone.
    """
    spark = archives.sparkSession
    bronze_count = write_table(read_landed(spark, land_archives(archives, lake)), lake.bronze, lake.fmt)
    silver_rows, silver_count = write_silver(lake, read_table(spark, lake.bronze, lake.fmt))
    star = write_gold(lake, silver_rows)
    report = [
        (f"bronze/{BRONZE_TABLE}", bronze_count, None),
        (f"silver/{SILVER_TABLE}", silver_count, silver_rows.agg(F.sum("acessos")).first()[0]),
        *[(f"gold/{d.name}", star.row_counts[d.name], None) for d in DIMENSIONS],
        (f"gold/{FACT_NAME}", star.row_counts[FACT_NAME], star[FACT_NAME].agg(F.sum("total_acessos")).first()[0]),
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def run_zip_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_refresh(read_source(spark, data_dir, "release_zips"), Lake(storage.workspace(spark, "zip-refresh")))
