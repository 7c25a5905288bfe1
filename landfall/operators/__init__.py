"""Relational operators: cleaning, joins, aggregation, keyed merges and sketches."""
