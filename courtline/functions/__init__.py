"""Column functions: payload parsing, flattening, schema inference, set tallies."""
