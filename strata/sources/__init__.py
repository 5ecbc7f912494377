"""Typed extract scans, lineage, JDBC, delivered-file parsing and the layered Parquet store."""
