"""Audits for data quality issues in the source tables that silently distort the report."""
