"""DataFrame operators: chunked ordered passes, global positions, indicator encodings."""
