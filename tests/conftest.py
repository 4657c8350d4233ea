"""Expose the shared fixtures to all tests."""

from tests.support.fixtures import data, many_tasks, no_broadcasts, spark

__all__ = ["data", "many_tasks", "no_broadcasts", "spark"]
