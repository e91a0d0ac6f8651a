"""Generic DataFrame operators: keyed merges, upserts, type-2 history, key checks."""
