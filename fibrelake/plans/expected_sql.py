"""Shared pieces of the DuckDB statements that state what the Spark jobs return.

Each query module keeps its own expected-result statement beside its code; the
statements read the published tables as views under their own names
(``acessos_rows``, ``zip_members``, ...) and share the silver definitions
below, written independently of the Spark expressions.
"""

from __future__ import annotations

from fibrelake.functions.regions import REGION_STATES

# Space, control characters and DEL, as an RE2 character class.
_EDGE = r"[\x00-\x20\x7f]"


def duck_int(x: str) -> str:
    """Lenient text-to-int in DuckDB: sign, digits, fraction cut off."""
    return (
        f"CASE WHEN regexp_full_match({x}, '{_EDGE}*[+-]?(\\d+\\.?\\d*|\\.\\d*){_EDGE}*') "
        f"THEN TRY_CAST(regexp_replace({x}, '^{_EDGE}*([+-]?)(\\d*).*$', '\\10\\2', 's') AS INTEGER) END"
    )


def duck_float(x: str) -> str:
    return f"TRY_CAST(replace({x}, ',', '.') AS FLOAT)"


def duck_region(x: str) -> str:
    whens = " ".join(
        f"WHEN {x} IN ({', '.join(repr(s) for s in states)}) THEN '{region}'"
        for region, states in REGION_STATES.items()
    )
    return f"CASE {whens} END"


_SILVER_SELECT = f"""
  SELECT r.uf, {duck_int('r.ano')} AS ano, {duck_int('r.mes')} AS mes, r.grupo_economico,
         r.empresa, r.cnpj, r.porte_prestadora, r.municipio, r.codigo_ibge, r.faixa_velocidade,
         {duck_float('r.velocidade')} AS velocidade, r.tecnologia, r.meio_de_acesso,
         r.tipo_pessoa, r.tipo_produto, {duck_int('r.acessos')} AS acessos, r.source_file,
         r.loaded_at, {duck_region('r.uf')} AS regiao
  FROM acessos_rows r"""

# CTEs: ``silver`` (every landed row, typed), ``latest`` (newest landing of
# each file), ``cur`` (silver of the newest landings) and ``cal`` (``cur``
# rows with a year and a month from 1 to 12).
SILVER_CTES = f"""
silver AS ({_SILVER_SELECT}),
latest AS (SELECT source_file, max(loaded_at) AS loaded_at FROM acessos_rows GROUP BY source_file),
cur AS (SELECT s.* FROM silver s SEMI JOIN latest l USING (source_file, loaded_at)),
cal AS (SELECT * FROM cur WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12)"""


def with_silver(body: str) -> str:
    """A statement over the silver CTEs."""
    return f"WITH {SILVER_CTES}\n{body}"

# Gold CTEs over ``silver`` (every landed row): the four dimensions and the
# fact as built. DuckDB has no Spark hash, so the technology key is stood in
# by the list of the tuple's non-NULL values, which matches exactly when
# Spark's NULL-skipping hash does (barring 32-bit collisions); columns that
# show the hash value itself are left out of these statements.
GOLD_CTES = """
dim_tempo AS (
  SELECT ano, mes, ceil(mes / 3)::BIGINT AS trimestre, ceil(mes / 6)::BIGINT AS semestre,
         TRY_CAST(ano::VARCHAR || lpad(mes::VARCHAR, 2, '0') AS INTEGER) AS sk_tempo
  FROM (SELECT DISTINCT ano, mes FROM silver WHERE ano IS NOT NULL AND mes IS NOT NULL)),
dim_geo AS (SELECT DISTINCT codigo_ibge, municipio, uf, regiao FROM silver WHERE uf IS NOT NULL),
dim_empresa AS (
  SELECT DISTINCT cnpj, empresa, grupo_economico, porte_prestadora FROM silver WHERE cnpj IS NOT NULL),
dim_tec AS (
  SELECT DISTINCT tecnologia, meio_de_acesso, faixa_velocidade,
         list_filter([tecnologia, meio_de_acesso, faixa_velocidade], lambda x: x IS NOT NULL) AS tk
  FROM silver WHERE tecnologia IS NOT NULL),
grp AS (
  SELECT ano, mes, codigo_ibge, uf, regiao, cnpj, empresa, grupo_economico, porte_prestadora,
         tecnologia, meio_de_acesso, faixa_velocidade, tipo_pessoa, tipo_produto,
         sum(acessos)::BIGINT AS total_acessos,
         TRY_CAST(ano::VARCHAR || lpad(mes::VARCHAR, 2, '0') AS INTEGER) AS sk_tempo,
         list_filter([tecnologia, meio_de_acesso, faixa_velocidade], lambda x: x IS NOT NULL) AS tk
  FROM silver GROUP BY ALL),
fato_acessos AS (
  SELECT g.sk_tempo, g.codigo_ibge, g.cnpj, g.tk, g.tipo_pessoa, g.tipo_produto, g.total_acessos
  FROM grp g JOIN dim_tempo t ON t.sk_tempo = g.sk_tempo
             JOIN dim_geo ge ON ge.codigo_ibge = g.codigo_ibge
             JOIN dim_empresa e ON e.cnpj = g.cnpj
             JOIN dim_tec k ON k.tk = g.tk)"""


def with_gold(body: str) -> str:
    """A statement over the silver and gold CTEs."""
    return f"WITH {SILVER_CTES},\n{GOLD_CTES}\n{body}"
