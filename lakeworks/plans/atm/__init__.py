"""ATM pipeline: from source transactions to a star schema, reports and models."""
