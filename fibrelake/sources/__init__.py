"""Sources and sinks: storage paths, tables, delimited files and archives."""

from fibrelake.sources.csv import normalise_columns, read_delimited
from fibrelake.sources.tables import (
    list_layer,
    read_source,
    read_table,
    write_table,
)

__all__ = [
    "list_layer",
    "normalise_columns",
    "read_delimited",
    "read_source",
    "read_table",
    "write_table",
]
