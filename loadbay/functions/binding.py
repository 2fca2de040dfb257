"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column] | str) -> Column:
    """Apply `func`, a Python callable or SQL lambda, to `value`, evaluating `value` only once."""
    if isinstance(func, str):
        return F.get(F.call_function("transform", F.array(value), F.expr(func)), 0)
    return F.get(F.transform(F.array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so downstream filters don't recompute it. Use only as a top-level column."""
    return F.explode(F.array(value))
