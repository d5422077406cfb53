"""Periodic reports on company revenue and route fares."""
