"""DataFrame -> DataFrame operators: routing, rolling aggregates, windows, word counts."""
