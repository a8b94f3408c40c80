"""Slowly changing dimensions (type 2) and as-of lookups.

A type-2 dimension keeps one version per run of unchanged attributes, with
the period it became valid and the period the next version took over.
Facts are labelled with the version in effect at their own period through
an equi-join on the business key plus a range condition; versions per key
are few, so the join stays narrow even for a key holding many facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibrelake.operators.relational import bounded_broadcast


def dominant_attributes(
    rows: DataFrame, key: str, period: str, attributes: Sequence[str]
) -> DataFrame:
    """Per key and period, the attribute combination found on most rows.

    Ties go to the smallest combination, field by field in code-point
    order with NULL lowest. Rows are first counted per combination
    (combined map-side), so the ranking window only sees the distinct
    combinations of one key and period.
    """
    counts = rows.groupBy(key, period, *attributes).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_n").desc()] + [F.col(a).asc_nulls_first() for a in attributes]
    w = Window.partitionBy(key, period).orderBy(*order)
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .drop("_r", "_n")
    )


def _same(attributes: Sequence[str], other: str) -> Column:
    cond = F.lit(True)
    for a in attributes:
        cond = cond & F.col(a).eqNullSafe(F.col(f"{other}{a}"))
    return cond


def scd2_versions(
    per_period: DataFrame, key: str, period: str, attributes: Sequence[str]
) -> DataFrame:
    """Versions from one attribute combination per key and period.

    A version starts at a key's first period and wherever the attributes
    differ from the previous period's; it is valid until the next version's
    first period (NULL for the current one).
    """
    w = Window.partitionBy(key).orderBy(period)
    prev = per_period.select(
        "*", *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attributes],
        F.row_number().over(w).alias("_i"),
    )
    starts = prev.where((F.col("_i") == 1) | ~_same(attributes, "_prev_")).select(key, period, *attributes)
    return starts.select(
        key,
        F.row_number().over(w).cast("int").alias("version"),
        *attributes,
        F.col(period).cast("int").alias("valid_from"),
        F.lead(period).over(w).cast("int").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def scd2_merge(history: DataFrame, versions: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Merge freshly derived versions into an existing history table.

    Versions equal in every column are kept as they are; a version whose
    validity ended since (a newer one arrived) is closed with the new
    ``valid_to``; new versions are added, and versions of a key whose past
    was restated are replaced. Returns the merged table with an ``action``
    column: ``kept``, ``closed``, ``added`` or ``replaced``.
    """
    cols = [key, "version", *attributes, "valid_from", "valid_to", "is_current"]
    old = history.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    joined = versions.join(
        old,
        (F.col(key) == F.col(f"_old_{key}")) & (F.col("version") == F.col("_old_version")),
        "left",
    )
    same_start = _same([*attributes, "valid_from"], "_old_")
    action = (
        F.when(F.col("_old_version").isNull(), "added")
        .when(same_start & F.col("valid_to").eqNullSafe(F.col("_old_valid_to")), "kept")
        .when(same_start & F.col("_old_valid_to").isNull(), "closed")
        .otherwise("replaced")
    )
    return joined.select(*cols, action.alias("action"))


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, period: str, attributes: Sequence[str]
) -> DataFrame:
    """Attach to each fact the attributes of the version valid at its period."""
    v = versions.select(
        F.col(key).alias("_k"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        *attributes,
    )
    cond = (
        (F.col(key) == F.col("_k"))
        & (F.col("_from") <= F.col(period))
        & (F.col("_to").isNull() | (F.col(period) < F.col("_to")))
    )
    return facts.join(bounded_broadcast(v), cond, "left").drop("_k", "_from", "_to")
