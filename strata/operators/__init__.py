"""General DataFrame operators: dedup, validity ranges, dense keys, lookup joins, quality primitives, top-k."""
