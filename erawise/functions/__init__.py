"""Column expressions: the dataset line rule, number and report text, path globs."""
