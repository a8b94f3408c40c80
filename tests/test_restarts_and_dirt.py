"""Odd files, unsafe statements, split landings and stopped refreshes; all rows are made up."""

import datetime as dt

import pytest

from fibrelake.functions.parsing import parse_decimal_comma
from fibrelake.plans.broadband import silver_current
from fibrelake.sources.csv import HeaderCollisionError, normalise_columns, read_delimited
from fibrelake.sources.tables import read_table

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)


@pytest.mark.parametrize("header", ["Ano;Ano", "Mês;MÊS"])
def test_repeated_headers_fail(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text(f"{header}\n1;2\n")
    with pytest.raises(HeaderCollisionError):
        normalise_columns(read_delimited(spark, str(tmp_path)))


def test_quotes_and_backslashes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Ano;Empresa;UF\n1;"x ""y"" z";a\n2;"ends in \\";b\n')
    rows = read_delimited(spark, str(tmp_path)).orderBy("Ano").collect()
    assert [tuple(r) for r in rows] == [("1", 'x "y" z', "a"), ("2", "ends in \\", "b")]


def test_speeds_are_plain_numbers(spark):
    texts = ["10f", "10d", "0x1p3", "inf", "-Infinity", "0,5", "1e2", " 7 ", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal_comma("t")).collect()
    assert [r[0] for r in rows] == [None] * 5 + [0.5, 100.0, 7.0, None, None]


def totals(spark, path):
    return {(r.ano, r.mes): (r.subscriptions, r.providers) for r in read_table(spark, path).collect()}
