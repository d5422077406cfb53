"""Data quality checks for constraint violations in stored and staged rows."""
