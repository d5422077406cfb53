"""Batch jobs, grouped by domain.

A job is a function of ``(spark, source)`` that returns a DataFrame. Jobs that write data also take
an ``output`` directory. Jobs that can be expressed in SQL have an equivalent ``<job>.sql`` alongside.
"""
