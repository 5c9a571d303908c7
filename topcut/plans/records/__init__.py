"""Detailed analysis of each deck's record: statistical confidence and contributing factors."""
