"""Readers and writers for the station's tables and feeds."""
