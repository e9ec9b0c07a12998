"""Batch jobs and analyses, with one package per subject area.

In each package, ``queries.py`` runs the jobs against a data directory, and ``sql/`` holds the
equivalent DuckDB SQL queries that the tests use as a reference.
"""
