"""Delimited text files as string tables with normalised column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibrelake.functions.headers import normalise_header


class HeaderCollisionError(ValueError):
    """Two headers of one file normalise to the same column name."""


def read_delimited(
    spark: SparkSession, folder: str, sep: str = ";", **options: str
) -> DataFrame:
    """Every file of a folder as text columns named by the first file's header.

    Type inference is off, empty fields are NULL, short rows are padded with
    NULL and long rows cut, and files are combined by position. Inside quotes
    a doubled quote is one quote and a backslash is itself. Extra reader
    options (for example ``encoding`` or ``enforceSchema``) pass through.
    """
    given = {"sep": sep, "inferSchema": "false", "quote": '"', "escape": '"', **options}
    rows = spark.read.options(header="true", **given).csv(folder)
    # Spark numbers repeated headers to tell them apart; the line itself does not.
    header = spark.read.options(header="false", **given).csv(folder).first()
    if header is None or len(header) != len(rows.columns):
        return rows
    return rows.toDF(*[name if name is not None else f"_c{i}" for i, name in enumerate(header)])


def normalised_names(headers: list[str]) -> list[str]:
    """Column names for a header row; raises when two headers collide."""
    names = [normalise_header(h) for h in headers]
    seen: dict[str, str] = {}
    for header, name in zip(headers, names):
        if name in seen:
            raise HeaderCollisionError(
                f"headers {seen[name]!r} and {header!r} both become column {name!r}"
            )
        seen[name] = header
    return names


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename all columns at once by ``normalise_header`` (metadata only)."""
    return df.toDF(*normalised_names(df.columns))
