"""Generic DataFrame operators: deduplication, dense keys, lookups, windows."""
