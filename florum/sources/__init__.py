"""Reading and writing tables: Parquet tables, CSV files, saved results and sinks."""

from florum.sources.tables import read_csv, read_results, read_table, write_csv, write_parquet

__all__ = ["read_csv", "read_results", "read_table", "write_csv", "write_parquet"]
