"""Tests for temporary Spark config overrides."""

import pytest

from lakeworks.session import setting

NAME = "spark.lakeworks.example"


def test_nested_override_restores_outer_value_after_exception(spark):
    with setting(spark, NAME, "outer"):
        with pytest.raises(KeyError), setting(spark, NAME, "inner"):
            assert spark.conf.get(NAME) == "inner"
            raise KeyError
        assert spark.conf.get(NAME) == "outer"
    assert spark.conf.get(NAME, None) is None


def test_overrides_exited_out_of_order_leave_config_unset(spark):
    first = setting(spark, NAME, 1)
    second = setting(spark, NAME, 2)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(NAME) == "2"
    assert spark.conf.get(NAME, None) is None
