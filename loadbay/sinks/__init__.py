"""Data sinks: Parquet tables with atomic writes, named text files and databases."""
