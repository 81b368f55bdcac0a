"""Reusable DataFrame operators: ordered merges, top-k, joins, quality checks and graph algorithms."""
