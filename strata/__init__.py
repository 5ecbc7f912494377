"""strata: a Spark-native bronze, silver and gold warehouse for CRM and ERP extracts.

Subpackages:

- ``functions``: column expressions that cleanse raw values.
- ``operators``: general DataFrame operators (latest row per key, validity ranges,
  dense surrogate keys, size-checked lookup joins, quality primitives, top-k).
- ``sources``: typed extract scans, lineage, JDBC, delivered-file parsing and the
  layered Parquet store.
- ``plans``: the warehouse model built from them, its checks and reports.
- ``streaming``: continuous ingestion of delivered files.
- ``jobs``: one runnable ``(spark, source_dir)`` function per job or report.
"""

__version__ = "0.1.0"
