"""Small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added while a column already has it."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name
