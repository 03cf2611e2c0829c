"""Jobs: each reads landed tables, runs stage operators and writes stage tables."""
