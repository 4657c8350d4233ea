"""Readers and writers for files, partitioned tables, catalogs and databases."""
