"""Reusable DataFrame operators: dedup, ranking, top-k, sketches, graphs, itemsets."""
