"""Documents tables and intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fibrelake.sources.storage import checkpoint_root


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder.

    The folder is the one ``spark.checkpoint.dir`` names, so later stages can
    be repeated on any executor without computing ``df`` again.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
