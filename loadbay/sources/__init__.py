"""Data sources: the staging area as Parquet tables or as folders of raw files."""
