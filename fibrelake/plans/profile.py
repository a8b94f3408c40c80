"""A profile of every column of the gold tables.

People and programs that write SQL against the gold layer need to know what
its columns hold: how many values, between which bounds, and which texts are
usual. Equal rows are counted once first, so the repeated rows of the fact cost
little, and everything else follows from one row per column and text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fibrelake.operators.relational import COPIES, top_k_per_group
from fibrelake.plans.broadband import GOLD_TABLES
from fibrelake.plans.gold import gold_lake
from fibrelake.sources.tables import read_counted


def column_profile(table: DataFrame, k: int = 10) -> DataFrame:
    """One row per column: type, rows, NULLs, distinct values, bounds and usual texts.

    Floating-point columns have no count of distinct values. ``common_values``
    holds the ``k`` texts found on most rows, ties in code-point order, and is
    NULL for numbers. ``table`` has string and numeric columns; a column
    ``COPIES`` is no column of the table but says how often a row occurs.
    """
    fields = [f for f in table.schema if f.name != COPIES]
    copies = F.sum(COPIES) if COPIES in table.columns else F.count(F.lit(1))
    cells = []
    for position, field in enumerate(fields, start=1):
        is_text = isinstance(field.dataType, T.StringType)
        is_float = isinstance(field.dataType, (T.FloatType, T.DoubleType))
        value = F.col(f"`{field.name}`")
        cells.append(
            F.struct(
                F.lit(position).alias("position"),
                value.isNull().alias("missing"),
                (F.lit(None) if is_float else value).cast("string").alias("value"),
                (F.lit(None) if is_text else value).cast("double").alias("number"),
            )
        )
    quoted = [F.col(f"`{f.name}`") for f in fields]
    rows = table.groupBy(*quoted).agg(copies.alias("_n"))
    counted = (
        rows.select("_n", F.explode(F.array(*cells)).alias("_cell"))
        .select("_n", "_cell.*")
        .groupBy("position", "missing", "value")
        .agg(F.sum("_n").alias("n"), F.min("number").alias("least"), F.max("number").alias("most"))
    )
    totals = counted.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("n_values"),
        F.min("least").alias("min_number"),
        F.max("most").alias("max_number"),
    )
    texts = [i for i, f in enumerate(fields, start=1) if isinstance(f.dataType, T.StringType)]
    usual = (
        top_k_per_group(
            counted.where(F.col("position").isin(texts) & F.col("value").isNotNull()),
            ["position"], [F.col("n").desc(), F.col("value")], k,
        )
        .groupBy("position")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("usual"))
    )
    columns = table.sparkSession.createDataFrame(
        [
            (f.name, i, f.dataType.simpleString(), i in texts, isinstance(f.dataType, (T.FloatType, T.DoubleType)))
            for i, f in enumerate(fields, start=1)
        ],
        "column_name string, position int, data_type string, is_text boolean, is_float boolean",
    )
    none = F.lit(0).cast("long")
    return columns.join(totals, "position", "left").join(usual, "position", "left").select(
        "column_name",
        "position",
        "data_type",
        F.coalesce("n_rows", none).alias("n_rows"),
        F.coalesce("nulls", none).alias("nulls"),
        F.when(~F.col("is_float"), F.coalesce("n_values", none)).alias("distinct_values"),
        "min_number",
        "max_number",
        F.when(F.col("is_text"), F.coalesce(F.col("usual.value"), F.array().cast("array<string>"))).alias("common_values"),
    )


def run_gold_column_profile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Profile every column of the four dimensions and the fact."""
    lake = gold_lake(spark, data_dir)
    parts = [
        column_profile(read_counted(spark, lake.gold_table(name)), k).select(F.lit(name).alias("table_name"), "*")
        for name in GOLD_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
