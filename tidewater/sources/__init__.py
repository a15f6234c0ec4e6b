"""Sources and sinks: declared schemas, readers, writers, staging and views."""

from tidewater.sources.schemas import CANDLES, DEATHS, FILLS, HOUSING, SCHEMAS, TICKS, VACCINATIONS
from tidewater.sources.sinks import (
    append_bucketed,
    cast_to_schema,
    create_view,
    drop_temp_table,
    read_published,
    register_tables,
    temp_table,
    write_table,
)
from tidewater.sources.tables import load, read_stream, read_table, read_ticks, table_path

__all__ = [
    "CANDLES", "DEATHS", "FILLS", "HOUSING", "SCHEMAS", "TICKS", "VACCINATIONS",
    "append_bucketed", "cast_to_schema", "create_view", "drop_temp_table", "load", "read_stream",
    "read_published", "read_table", "read_ticks", "register_tables", "table_path", "temp_table",
    "write_table",
]
