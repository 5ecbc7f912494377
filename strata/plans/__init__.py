"""The warehouse model: schemas, layer builders, checks, reports, audits, incremental loads and refresh."""
