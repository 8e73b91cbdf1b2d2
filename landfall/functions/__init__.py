"""Column expressions that build object URIs and daily file names."""
