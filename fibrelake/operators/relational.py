"""General relational building blocks over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows and in bytes, that is broadcast to every task. Sides
# bigger than this are joined by shuffle, where adaptive execution can split skew.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: its texts' lengths and 8 for every other column."""
    texts = [f.name for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    size = F.lit(8 * len(df.columns)).cast("long")
    for name in texts:
        size += F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    return size


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only within ``max_rows`` and ``BROADCAST_BYTE_LIMIT``.

    Both are measured by a job that stops early once ``max_rows`` is
    exceeded. Callers with narrow rows who know their number (for example from
    a table just written) can pass ``known_rows`` instead. A larger side is
    returned unmarked, so Spark plans a shuffle join.
    """
    if known_rows is not None:
        return F.broadcast(df) if known_rows <= max_rows else df
    sizes = df.select(row_bytes(df).alias("_bytes")).limit(max_rows + 1)
    rows, size = sizes.agg(F.count("_bytes"), F.sum("_bytes")).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= BROADCAST_BYTE_LIMIT else df


# Largest side, in rows, that is brought to the driver and shipped to the
# tasks as local data (one job instead of a count plus a broadcast).
LOCAL_ROW_LIMIT = 100_000


def small_side(df: DataFrame, max_rows: int = LOCAL_ROW_LIMIT) -> DataFrame:
    """``df`` as a broadcast local table when it has at most ``max_rows`` rows.

    The rows are computed once; beyond the bound ``df`` is returned as it is,
    unmarked, and joins with it are planned as shuffles.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def materialized_side(df: DataFrame, max_rows: int = LOCAL_ROW_LIMIT) -> DataFrame:
    """``df`` computed now: shipped as local data when small, else checkpointed.

    Either way the result no longer reads its inputs, so a write may
    replace partitions of a table the side was computed from.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df.checkpoint()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL (NaN is kept)."""
    if not columns:
        return df
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_share(
    df: DataFrame, value: str, within: Sequence[str], name: str = "share"
) -> DataFrame:
    """Add ``value`` divided by its total over ``within``; NULL when that is 0.

    Meant for already aggregated inputs, where each ``within`` group holds a
    handful of rows, so the window's per-group sort stays small.
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), total))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered from 1.

    The limit runs first (a per-partition top-k merged once), so the window
    that numbers the rows sees at most ``k`` of them.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def sum_or_zero(c: str) -> Column:
    """Sum with NULL counted as 0 (so an all-NULL group sums to 0)."""
    return F.sum(F.coalesce(F.col(c), F.lit(0)))


# Column that says how often a row occurs, in tables that store equal rows once.
COPIES = "_copies"


def repeat_rows(df: DataFrame) -> DataFrame:
    """Each row as often as its ``COPIES`` column says, without that column; other tables as they are."""
    if COPIES not in df.columns:
        return df
    repeated = df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(COPIES))))
    return repeated.drop(COPIES, "_copy")


def weighted(df: DataFrame, value: str) -> Column:
    """``value`` times the row's ``COPIES``, so that a sum counts every repeat; other tables' as it is."""
    return F.col(value) * F.col(COPIES) if COPIES in df.columns else F.col(value)


def lookup_table(spark, pairs, key: str, value: str) -> DataFrame:
    """A literal mapping as a two-column relation."""
    return spark.createDataFrame(list(pairs), f"{key} string, {value} string")


def lookup_join(df: DataFrame, lookup: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Add the lookup's columns by exact match on ``on``; unmatched rows keep NULLs.

    The lookup side is broadcast after a row-count check, so the rows being
    enriched are never shuffled for a small table; a large lookup falls back
    to a shuffle join.
    """
    return df.join(bounded_broadcast(lookup), on, how)
