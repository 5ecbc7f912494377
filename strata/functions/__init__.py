"""Column expressions that cleanse raw values."""
