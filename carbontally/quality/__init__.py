"""Data quality checks, source validation, and reconciliations that explain discrepancies."""
