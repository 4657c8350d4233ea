"""Data pipelines, one package per business domain.

In each package, ``queries`` runs the pipeline on a folder of Parquet tables, ``commands`` exposes
the jobs on the command line and ``sql`` provides plain SQL reference queries for the tests.
"""
