"""Tables addressed by path: read, replace atomically, list a layer.

A table written here is a folder. Each write goes to a new hidden version
folder inside it and is then published by replacing a one-line pointer file,
``_current``. Readers resolve the pointer, so they see either the old or the
new version, never an empty or half-written table, and a failed write leaves
the previous version in place. Earlier versions are kept as history.
Folders written by other tools (plain Parquet, no pointer) are read as they
are. With ``fmt="delta"`` the write is Delta's own atomic overwrite.

A table may store equal rows once, with their number in the column ``COPIES``;
``read_table`` gives every row, ``read_counted`` the rows as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fibrelake.operators.relational import COPIES, repeat_rows
from fibrelake.sources import storage

POINTER = "_current"
_VERSION_PREFIX = "_v"


def table_location(path: str) -> str:
    """The folder holding the table's current data."""
    pointer = storage.join(path, POINTER)
    if storage.exists(pointer):
        return storage.join(path, storage.read_text(pointer).strip())
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current state of the table at ``path``."""
    return repeat_rows(read_stored(spark, path, fmt))


def read_counted(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` with each row's number of occurrences in the column ``COPIES``."""
    rows = read_stored(spark, path, fmt)
    return rows if COPIES in rows.columns else rows.withColumn(COPIES, F.lit(1).cast("long"))


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` as stored, with ``COPIES`` only where it has that column."""
    return spark.read.format(fmt).load(path if fmt == "delta" else table_location(path))


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> int:
    """Replace the table at ``path`` with ``df``, data and schema.

    Returns the table's number of rows, observed during the write itself.
    """
    observation = Observation()
    rows = F.coalesce(F.sum(COPIES), F.lit(0)) if COPIES in df.columns else F.count(F.lit(1))
    observed = df.observe(observation, rows.alias("rows"))
    if fmt == "delta":
        writer = observed.write.format("delta").mode("overwrite").option("overwriteSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return observation.get["rows"]
    version = storage.unique_name(_VERSION_PREFIX)
    target = storage.join(path, version)
    writer = observed.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    storage.write_text_atomic(storage.join(path, POINTER), version)
    return observation.get["rows"]


# Most folders that one task writes side by side; for the rest Spark sorts the task's rows.
OPEN_FOLDERS = 128
# Most rows in one of its files. A file this small is read by one task, so many tasks share a folder's.
FILE_ROWS = 500_000
_OPEN_FOLDERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_folders(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``df`` under ``path``, with a folder for each value of ``columns``.

    Folders that get no rows stay as they are. A task keeps a file open in each of
    its folders and writes the rows as they come. By default Spark would first sort
    them by folder, which spills large tasks to disk.
    """
    settings = df.sparkSession.conf
    before = settings.get(_OPEN_FOLDERS_SETTING)
    settings.set(_OPEN_FOLDERS_SETTING, OPEN_FOLDERS)
    try:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", FILE_ROWS)
        writer.partitionBy(*columns).parquet(path)
    finally:
        settings.set(_OPEN_FOLDERS_SETTING, before)


def is_table_folder(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a table Spark can read."""
    if storage.exists(storage.join(path, POINTER)):
        return True
    if not any(not n.startswith((".", "_")) for n, _ in storage.list_dir(path)):
        return False
    try:
        read_table(spark, path, fmt).schema
        return True
    except Exception:
        return False


def list_layer(spark: SparkSession, layer: str, fmt: str = "parquet") -> list[str]:
    """Names of the tables in a layer folder, one level deep.

    Hidden and staging folders (leading ``.`` or ``_``), plain files and
    folders without a readable table are skipped. A missing layer has none.
    """
    names = []
    for name, is_folder in storage.list_dir(layer):
        if not is_folder or name.startswith((".", "_")):
            continue
        if is_table_folder(spark, storage.join(layer, name), fmt):
            names.append(name)
    return sorted(names)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A published source table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(storage.join(folder, f"{name}.parquet"))


def source_version(spark: SparkSession, folder: str, name: str) -> tuple[int, int]:
    """Number of files of a source table and a hash of their paths, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listed = files.load(storage.join(folder, f"{name}.parquet")).select("path", "length", "modificationTime")
    return tuple(listed.agg(F.count("path"), F.bit_xor(F.xxhash64(*listed.columns))).first())
