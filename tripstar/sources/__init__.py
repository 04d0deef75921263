"""Readers: Parquet tables and trip files, partner CSV exports, dimension folders, JDBC."""
