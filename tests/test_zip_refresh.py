import csv
import io
import os
import zipfile
from collections import Counter

import pandas as pd
import pytest

from fibrelake.plans.broadband import RAW_COLUMNS
from fibrelake.plans.lake import Lake
from fibrelake.plans.zip_refresh import zip_refresh
from fibrelake.sources.tables import read_source, read_table

ARCHIVES = "zip_id bigint, path string, published_at timestamp_ntz, content binary"
HEADER = (
    "Ano;Mês;Grupo Econômico;Empresa;CNPJ;Porte da Prestadora;UF;Município;Código IBGE Município;"
    "Faixa de Velocidade;Velocidade;Tecnologia;Meio de Acesso;Tipo de Pessoa;Tipo de Produto;Acessos"
)
ROW = "2024;1;OUTROS;Rede Ficção;1;Pequeno Porte;SP;São Paulo;3550308;x;10,5;FTTH;Fibra;Física;INTERNET;"


def zipped(files: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return out.getvalue()


def newest_files(archives: pd.DataFrame) -> dict[str, bytes]:
    """What has to be landed, found one archive after the other."""
    landed = {}
    for row in archives.sort_values(["published_at", "zip_id"]).itertuples():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content))
            names = [n for n in archive.namelist() if n.lower().endswith(".csv")]
            bases = [(n.split("/")[-1], n) for n in names]
            bases = [
                (b, n) for b, n in bases
                if b.startswith("Acessos_Banda_Larga_Fixa_") and "_colunas" not in b.lower() and "total" not in b.lower()
            ]
            if len({b for b, _ in bases}) == len(bases):
                landed |= {b: archive.read(n) for b, n in bases}
        except Exception:
            continue
    return landed


def records(content: bytes) -> list[tuple]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    lines = [line.removesuffix("\r") for line in text.split("\n")]
    rows = list(csv.reader([line for line in lines if line], delimiter=";"))[1:]
    return [tuple(v or None for v in (r + [""] * 16)[:16]) for r in rows]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_refresh_lands_the_newest_good_files(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    lake = Lake(str(tmp_path), fmt="orc")
    report = {r.table_name: r for r in zip_refresh(read_source(spark, data_dir, "release_zips"), lake).collect()}
    files = newest_files(pd.read_parquet(os.path.join(data_dir, "release_zips.parquet")))
    want = Counter(r for content in files.values() for r in records(content))
    bronze = read_table(spark, lake.bronze, "orc")
    assert tuple(bronze.columns) == RAW_COLUMNS
    assert Counter(tuple(r) for r in bronze.collect()) == want
    landed = {p.name: p.read_bytes() for p in (tmp_path / "bronze" / "landing").rglob("Acessos*")}
    assert landed == files
    assert report["bronze/acessos_banda_larga_fixa"].row_count == report["silver/acessos"].row_count == want.total()
    assert len(report) == 7
