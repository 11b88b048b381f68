"""Reusable DataFrame -> DataFrame operators (dedup, running sums, folds, sketches)."""
