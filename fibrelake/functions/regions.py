"""Brazilian states grouped into the five official macro-regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Macro-region of each two-letter state code (27 states, 5 regions).
REGION_STATES = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}


def region_pairs() -> list[tuple[str, str]]:
    """``(uf, regiao)`` pairs of the lookup, one per state."""
    return [(uf, region) for region, states in REGION_STATES.items() for uf in states]


def region_of(uf: Column | str) -> Column:
    """Region of a state code by exact match (case and spaces count).

    The 27-entry lookup is a literal map inside the expression, so adding
    the region costs no join and no broadcast. Unknown codes and NULL give
    NULL.
    """
    uf = F.col(uf) if isinstance(uf, str) else uf
    lookup = F.create_map(*[F.lit(v) for pair in region_pairs() for v in pair])
    return F.try_element_at(lookup, uf)
