"""The category share: the operator behind every metric.

A share counts eligible plays per output group (one category of one team
against one opponent in one week) and divides by the eligible plays of the
group's denominator (for example all of the offence's plays that week).

The plan aggregates first (partial + final hash aggregate, so a hot team or
key is combined map-side before any shuffle) and only then puts the
denominator on each aggregated row with a window.  The window sees at most
opponents × categories rows per denominator group, never raw plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def category_share(rows: DataFrame, keys: Sequence[str], denominator: Sequence[str],
                   weight: str | None = None, plays: str = "plays",
                   rate: str = "rate") -> DataFrame:
    """Count ``rows`` per ``keys`` and divide by the total of ``denominator``.

    ``rows`` holds one row per eligible play, or one row per distinct play with
    a ``weight`` column giving how many times it counts.  ``denominator`` must
    be a subset of ``keys`` so that output groups partition each denominator
    group; NULL is an ordinary group value throughout.
    """
    missing = set(denominator) - set(keys)
    if missing:
        raise ValueError(f"denominator keys {sorted(missing)} are not output keys")
    count = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")
    counted = rows.groupBy(*keys).agg(count.alias(plays))
    total = F.sum(plays).over(Window.partitionBy(*denominator))
    return counted.withColumn(rate, F.col(plays) / total)



def exact_sum(column: str, window: WindowSpec | None = None) -> Column:
    """Sum of rates that does not depend on row order: each rate is rounded to
    12 decimals and summed as a decimal, then returned as a double.  Ranks and
    stack bounds built on it are the same however the rows are partitioned."""
    total = F.sum(F.col(column).cast("decimal(18,12)"))
    return (total if window is None else total.over(window)).cast("double")


def exact_mean(column: Column | str) -> Column:
    """Mean that does not depend on row order: values are summed as
    DECIMAL(38,18) (exact for measures below 10^20) and divided as doubles."""
    value = F.col(column) if isinstance(column, str) else column
    return F.sum(value.cast("decimal(38,18)")).cast("double") / F.count(value)
