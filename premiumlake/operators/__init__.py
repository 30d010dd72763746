"""DataFrame-to-DataFrame operators: first rows, surrogate keys, deduplication, fees, quality."""
