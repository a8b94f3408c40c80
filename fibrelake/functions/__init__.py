"""Column expressions used across the pipeline.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation and behaves the
same whether ANSI mode is on or off.
"""
from fibrelake.functions.keys import (
    month_index,
    period_key,
    period_number,
    quarter_of_month,
    round_measure,
    semester_of_month,
    surrogate_key,
)
from fibrelake.functions.parsing import parse_decimal_comma, parse_int_lenient
from fibrelake.functions.regions import REGION_STATES, region_of

__all__ = [
    "REGION_STATES",
    "month_index",
    "parse_decimal_comma",
    "parse_int_lenient",
    "period_key",
    "period_number",
    "quarter_of_month",
    "region_of",
    "round_measure",
    "semester_of_month",
    "surrogate_key",
]
