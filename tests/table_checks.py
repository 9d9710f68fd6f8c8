"""Helpers of the tests: table folders, and rows in a form that two engines share."""

from __future__ import annotations

import os
from decimal import Decimal


def table_set(name: str) -> str:
    """Path of one table set (``sf0.001``, ``sf0.01``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def normalise(value):
    """Make Spark and DuckDB values comparable: decimals by value, floats rounded."""
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 6)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
