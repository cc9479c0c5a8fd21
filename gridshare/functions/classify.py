"""Predicates shared by jobs that select plays outside the metric catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exactly_one(a: Column, b: Column) -> Column:
    """``a + b = 1``: exactly one of two 0/1 flags set; NULL fails."""
    return F.coalesce((a + b) == 1, F.lit(False))
