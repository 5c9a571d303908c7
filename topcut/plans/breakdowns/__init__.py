"""Variants of the quadrant report for different result subsets, entities and thresholds."""
