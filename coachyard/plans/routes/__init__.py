"""Route performance, fare and connectivity analysis."""
