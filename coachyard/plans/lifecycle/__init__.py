"""Batch jobs that cancel trips, issue tickets and change trip statuses."""
