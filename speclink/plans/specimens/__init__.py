"""Aggregate lab rows into specimens: test runs, final results and reportability."""
