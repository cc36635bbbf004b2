"""Readers and writers for PGN dumps, CSV files, Parquet directories and the JDBC warehouse."""
