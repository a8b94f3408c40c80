"""The fixed-broadband subscription dataset: schema, silver and star.

Bronze rows are the publisher's records as text. Silver types four columns
and adds the state's region, keeping every row. The gold star has four
dimensions (time, geography, company, technology) and a fact aggregated at
the monthly grain of the published records.
"""

from __future__ import annotations

import concurrent.futures
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.functions import (
    KNOWN_HEADERS,
    parse_decimal_comma,
    parse_int_lenient,
    period_key,
    quarter_of_month,
    region_of,
    round_measure,
    semester_of_month,
    surrogate_key,
)
from fibrelake.operators.relational import bounded_broadcast, small_side, weighted
from fibrelake.operators.star import (
    DimensionSpec,
    FactSpec,
    aggregate_grain,
    build_dimension,
    star_join,
)
from fibrelake.sources.tables import read_source, read_table, write_table

# Bronze columns in the publisher's order, then the landing columns.
RAW_COLUMNS = tuple(KNOWN_HEADERS.values())
LANDING_COLUMNS = ("source_file", "loaded_at")
INT_COLUMNS = ("ano", "mes", "acessos")
FLOAT_COLUMNS = ("velocidade",)

SOURCE_TABLE = "acessos_rows"

# ---------------------------------------------------------------- silver


def silver(bronze: DataFrame) -> DataFrame:
    """Type the bronze records and add ``regiao``; no row is dropped.

    ``uf`` comes first and ``regiao`` last; ``ano``, ``mes`` and
    ``acessos`` become ints and ``velocidade`` a float by the lenient rules
    of ``fibrelake.functions.parsing``; other columns pass through.
    """
    typed = {c: parse_int_lenient(c) for c in INT_COLUMNS}
    typed.update({c: parse_decimal_comma(c) for c in FLOAT_COLUMNS})
    rest = [c for c in bronze.columns if c != "uf"]
    return bronze.select(
        F.col("uf"),
        *[typed[c].alias(c) if c in typed else F.col(c) for c in rest],
        region_of("uf").alias("regiao"),
    )


def latest_landings(rows: DataFrame) -> DataFrame:
    """``(source_file, loaded_at)`` of the newest landing of every file."""
    return rows.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def current_landing(rows: DataFrame) -> DataFrame:
    """Rows of the newest landing of their file; earlier landings drop out.

    The newest landings form a table with one row per file. Within its
    size bound it is shipped to every task, so the semi join never shuffles
    the rows: a shuffle keyed by file would put each whole file in one task.
    """
    latest = small_side(latest_landings(rows))
    return rows.join(latest, ["source_file", "loaded_at"], "left_semi")


def silver_current(rows: DataFrame) -> DataFrame:
    """Silver over the newest landing of each file."""
    return silver(current_landing(rows))


def in_calendar(df: DataFrame) -> DataFrame:
    """Rows with a year and a month from 1 to 12."""
    return df.where(F.col("ano").isNotNull() & F.col("mes").between(1, 12))


def read_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed records table, every landing and repeat included."""
    return read_source(spark, data_dir, SOURCE_TABLE)


def read_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the newest landing of each file, in calendar months."""
    return in_calendar(silver_current(read_landed_rows(spark, data_dir)))


# ---------------------------------------------------------------- star

DIM_TEMPO = DimensionSpec(
    name="dim_tempo",
    attributes=("ano", "mes"),
    required=("ano", "mes"),
    derived=(
        ("trimestre", lambda: quarter_of_month("mes")),
        ("semestre", lambda: semester_of_month("mes")),
        ("sk_tempo", lambda: period_key("ano", "mes")),
    ),
    key="sk_tempo",
)
DIM_GEO = DimensionSpec(
    name="dim_geo",
    attributes=("codigo_ibge", "municipio", "uf", "regiao"),
    required=("uf",),
    key="codigo_ibge",
)
DIM_EMPRESA = DimensionSpec(
    name="dim_empresa",
    attributes=("cnpj", "empresa", "grupo_economico", "porte_prestadora"),
    required=("cnpj",),
    key="cnpj",
)
TECHNOLOGY_KEY_COLUMNS = ("tecnologia", "meio_de_acesso", "faixa_velocidade")
DIM_TECNOLOGIA = DimensionSpec(
    name="dim_tecnologia",
    attributes=TECHNOLOGY_KEY_COLUMNS,
    required=("tecnologia",),
    derived=(("sk_tecnologia", lambda: surrogate_key(*TECHNOLOGY_KEY_COLUMNS)),),
    key="sk_tecnologia",
)
DIMENSIONS = (DIM_TEMPO, DIM_GEO, DIM_EMPRESA, DIM_TECNOLOGIA)

FACT_GRAIN = (
    "ano", "mes", "codigo_ibge", "uf", "regiao", "cnpj", "empresa", "grupo_economico",
    "porte_prestadora", "tecnologia", "meio_de_acesso", "faixa_velocidade",
    "tipo_pessoa", "tipo_produto",
)
FACT_OUTPUT = (
    "sk_tempo", "codigo_ibge", "cnpj", "sk_tecnologia", "tipo_pessoa", "tipo_produto",
    "total_acessos", "velocidade_media", "velocidade_minima", "velocidade_maxima",
)
FATO_ACESSOS = FactSpec(
    grain=FACT_GRAIN,
    measures=(
        ("total_acessos", lambda: F.sum("acessos")),
        ("velocidade_media", lambda: round_measure(F.avg("velocidade"))),
        ("velocidade_minima", lambda: round_measure(F.min("velocidade"))),
        ("velocidade_maxima", lambda: round_measure(F.max("velocidade"))),
    ),
    keys=(
        ("sk_tempo", lambda: period_key("ano", "mes")),
        ("sk_tecnologia", lambda: surrogate_key(*TECHNOLOGY_KEY_COLUMNS)),
    ),
    dimensions=(
        ("dim_tempo", "sk_tempo"),
        ("dim_geo", "codigo_ibge"),
        ("dim_empresa", "cnpj"),
        ("dim_tecnologia", "sk_tecnologia"),
    ),
    output=FACT_OUTPUT,
)
FACT_NAME = "fato_acessos"
GOLD_TABLES = tuple(d.name for d in DIMENSIONS) + (FACT_NAME,)


def build_dimensions(silver_rows: DataFrame) -> dict[str, DataFrame]:
    """The four dimension DataFrames, by table name."""
    return {spec.name: build_dimension(silver_rows, spec) for spec in DIMENSIONS}


def fact_groups(silver_rows: DataFrame) -> DataFrame:
    """Silver aggregated at the fact grain, with both derived keys."""
    return aggregate_grain(silver_rows, FATO_ACESSOS)


def build_fact(
    silver_rows: DataFrame,
    dimensions: dict[str, DataFrame],
    fan_out: bool = True,
    dimension_rows: dict[str, int] | None = None,
    counted: bool = False,
) -> DataFrame:
    """The fact: aggregate, add keys, join all four dimensions as built.

    With ``fan_out`` (the published fact) a group is repeated once per
    matching row of each dimension; without it each group whose keys all
    exist is kept once. With ``counted`` repeats are a number beside the row.
    """
    return star_join(fact_groups(silver_rows), dimensions, FATO_ACESSOS, fan_out, dimension_rows, counted)


@dataclass
class Star:
    """Gold tables as DataFrames, with row counts when they were written."""

    tables: dict[str, DataFrame]
    row_counts: dict[str, int]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def build_star(
    silver_rows: DataFrame, gold_path: str | None = None, fan_out: bool = True, fmt: str = "parquet"
) -> Star:
    """Dimensions and fact from silver.

    With ``gold_path`` every table is written under it in ``fmt`` (each replaced
    atomically) and read back, which cuts the lineage and gives exact
    sizes for the fact's broadcast checks; the fact's repeated rows are stored
    once with their number. Without it the tables stay lazy DataFrames.
    """
    dims = build_dimensions(silver_rows)
    counts: dict[str, int] = {}
    spark = silver_rows.sparkSession
    if gold_path is not None:
        # The four dimension jobs are independent; submitted together they
        # share the executors instead of running one after another.
        with concurrent.futures.ThreadPoolExecutor(max_workers=len(dims)) as pool:
            written = pool.map(lambda item: (item[0], write_table(item[1], f"{gold_path}/{item[0]}", fmt)), dims.items())
            counts.update(dict(written))
        for name in dims:
            dims[name] = read_table(spark, f"{gold_path}/{name}", fmt)
    fact = build_fact(silver_rows, dims, fan_out, counts or None, counted=gold_path is not None)
    tables = dict(dims)
    if gold_path is not None:
        counts[FACT_NAME] = write_table(fact, f"{gold_path}/{FACT_NAME}", fmt)
        fact = read_table(spark, f"{gold_path}/{FACT_NAME}", fmt)
    tables[FACT_NAME] = fact
    return Star(tables, counts)


def region_quarter_totals(fact: DataFrame, dim_geo: DataFrame, dim_tempo: DataFrame) -> DataFrame:
    """Subscriptions per region, year and quarter on the star as built.

    Equivalent to joining every fact row to every matching geography and
    time row and summing ``total_acessos``. The fact is first summed per
    ``(codigo_ibge, sk_tempo)``, which is exact because a sum distributes
    over the repetition a join causes, so the joins see one row per
    municipality and month instead of one per fact row. ``fact`` may hold equal
    rows once, with their number in ``COPIES``.
    """
    pre = fact.groupBy("codigo_ibge", "sk_tempo").agg(F.sum(weighted(fact, "total_acessos")).alias("total"))
    geo = dim_geo.select("codigo_ibge", "regiao")
    tempo = dim_tempo.select("sk_tempo", "ano", "trimestre")
    joined = pre.join(bounded_broadcast(geo), "codigo_ibge").join(bounded_broadcast(tempo), "sk_tempo")
    return joined.groupBy("regiao", "ano", "trimestre").agg(F.sum("total").alias("total"))
