"""Readers and writers for the Parquet tables of a data folder."""

from sightline.sources.tables import read_table, register_tables, table_names
from sightline.sources.sinks import write_table, write_replacing_partitions

__all__ = ["read_table", "register_tables", "table_names", "write_table",
           "write_replacing_partitions"]
