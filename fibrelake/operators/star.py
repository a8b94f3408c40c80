"""Dimension and fact builders for a star schema.

A dimension is a distinct projection of the conformed rows, filtered on its
required attributes, with derived columns such as a surrogate key. A fact is
an aggregation at a grain, keyed to its dimensions by inner joins.

Dimension keys need not be unique. An inner join then repeats a fact row
once per matching dimension row. Instead of joining the dimension rows
themselves, each dimension is reduced to ``(key, multiplicity)`` and the fact
row is repeated by the product of the multiplicities after the joins. The
result is the same multiset of rows, but the broadcast sides are the
distinct keys only and no wide dimension row crosses the network. A caller that
stores the fact can keep the product beside each row instead (``counted``), since
the repeated rows can be many times the aggregated ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrelake.operators.relational import COPIES, bounded_broadcast, filter_not_null, repeat_rows


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: attributes, the ones that must be present, derived columns."""

    name: str
    attributes: tuple[str, ...]
    required: tuple[str, ...]
    derived: tuple[tuple[str, Callable[[], Column]], ...] = ()
    key: str = ""


@dataclass(frozen=True)
class FactSpec:
    """A fact: grain, aggregate measures, derived keys, dimensions and output."""

    grain: tuple[str, ...]
    measures: tuple[tuple[str, Callable[[], Column]], ...]
    keys: tuple[tuple[str, Callable[[], Column]], ...]
    dimensions: tuple[tuple[str, str], ...]
    output: tuple[str, ...]
    options: Mapping[str, str] = field(default_factory=dict)


def build_dimension(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct attribute combinations having the required ones, plus derived columns."""
    dim = filter_not_null(rows.select(*spec.attributes), list(spec.required)).distinct()
    if spec.derived:
        dim = dim.withColumns({name: make() for name, make in spec.derived})
    return dim


def aggregate_grain(rows: DataFrame, spec: FactSpec) -> DataFrame:
    """One row per grain value (NULL is a value) with measures and keys.

    The grain is grouped as one struct: Spark compares and copies it as a whole,
    which is faster than many text columns.
    """
    measures = [make().alias(name) for name, make in spec.measures]
    groups = rows.groupBy(F.struct(*spec.grain).alias("_grain")).agg(*measures)
    groups = groups.select("_grain.*", *[name for name, _ in spec.measures])
    return groups.withColumns({name: make() for name, make in spec.keys})


def key_multiplicity(dim: DataFrame, key: str, name: str) -> DataFrame:
    """``(key, n)``: how many rows of a dimension carry each non-NULL key."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def star_join(
    groups: DataFrame,
    dimensions: Mapping[str, DataFrame],
    spec: FactSpec,
    fan_out: bool = True,
    dimension_rows: Mapping[str, int] | None = None,
    counted: bool = False,
) -> DataFrame:
    """Join aggregated groups to every dimension and keep the output columns.

    With ``fan_out`` each group row appears once per combination of matching
    dimension rows, as plain inner joins give. Without it each group row
    appears once if every dimension has its key, as semi joins give. NULL
    keys never match. ``dimension_rows`` bounds each key table for the
    broadcast check when the sizes are already known. With ``counted`` the
    number of repeats is left in the column ``COPIES``, one row per group.
    """
    dimension_rows = dimension_rows or {}
    out = groups
    factors = []
    for dim_name, key in spec.dimensions:
        n_col = f"_n_{dim_name}"
        keys = key_multiplicity(dimensions[dim_name], key, n_col)
        out = out.join(bounded_broadcast(keys, known_rows=dimension_rows.get(dim_name)), key, "inner")
        factors.append(F.col(n_col))
    if not fan_out:
        return out.select(*spec.output)
    copies = factors[0]
    for f in factors[1:]:
        copies = copies * f
    rows = out.select(*spec.output, copies.alias(COPIES))
    return rows if counted else repeat_rows(rows)
