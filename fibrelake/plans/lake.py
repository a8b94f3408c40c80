"""The lake layout and the batch refresh of its layers.

A lake is one root folder with three layers::

    <root>/bronze/landing/                    landed CSV files
    <root>/bronze/acessos_banda_larga_fixa    bronze table (text)
    <root>/silver/acessos                     silver table (typed)
    <root>/gold/<table>                       dimensions and fact

Each table is replaced atomically (see ``fibrelake.sources.tables``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fibrelake.plans.broadband import FACT_NAME, DIMENSIONS, Star, build_star, silver
from fibrelake.sources.tables import read_table, write_table

BRONZE_TABLE = "acessos_banda_larga_fixa"
SILVER_TABLE = "acessos"


@dataclass(frozen=True)
class Lake:
    """Paths of one lake root."""

    root: str
    fmt: str = "parquet"

    @property
    def landing(self) -> str:
        return f"{self.root}/bronze/landing"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/{BRONZE_TABLE}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{SILVER_TABLE}"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    def gold_table(self, name: str) -> str:
        return f"{self.gold}/{name}"


def row_counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A ``(table_name, row_count)`` report."""
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_silver(lake: Lake, bronze: DataFrame) -> tuple[DataFrame, int]:
    """Type bronze into the silver table; returns it read back and its rows."""
    rows = write_table(silver(bronze), lake.silver, lake.fmt)
    return read_table(bronze.sparkSession, lake.silver, lake.fmt), rows


def write_gold(lake: Lake, silver_rows: DataFrame) -> Star:
    """Write the four dimensions, then the fact joined to them."""
    return build_star(silver_rows, lake.gold, fmt=lake.fmt)


def refresh_from_bronze(
    spark: SparkSession, bronze: DataFrame, lake: Lake, silver_name: str = "silver"
) -> DataFrame:
    """Silver, the dimensions and the fact from bronze records.

    Returns one row per written table with its row count.
    """
    silver_rows, silver_count = write_silver(lake, bronze)
    star = write_gold(lake, silver_rows)
    counts = [(silver_name, silver_count)]
    counts += [(d.name, star.row_counts[d.name]) for d in DIMENSIONS]
    counts.append((FACT_NAME, star.row_counts[FACT_NAME]))
    return row_counts(spark, counts)
