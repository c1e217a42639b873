"""Batch jobs, organized into one package per domain.

In each package, ``queries`` runs the jobs on a directory of Parquet tables, and the ``.sql`` files are
independent reference implementations used by the tests.
"""
