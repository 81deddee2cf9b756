"""Small helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may copy an expression into every place that names it. Inside
    a lambda function that would compute a whole array again for each element.
    """
    return F.get(F.transform(F.array(value), body), 0)
