"""Operators over DataFrames: projection, inspection and the pre-load audit."""
