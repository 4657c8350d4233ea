"""Cab ride pipelines, from bookings ingestion to published tables, reports and models."""
