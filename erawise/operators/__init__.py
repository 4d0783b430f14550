"""DataFrame operators: parsing lines, choosing keys, per-key means, co-grouping."""
