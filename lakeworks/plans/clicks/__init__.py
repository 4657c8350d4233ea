"""Ride app clickstream pipelines: ingestion, behavioural analytics, streaming tables and models."""
