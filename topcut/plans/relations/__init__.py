"""Deck relationships: head-to-head results, switches, aliases and shared players."""
