"""Joins of the charting feed.

Charted snaps join feed plays on (gid, pid) and feed games on gid, as left
joins where NULL keys match NULL keys and every matching pair yields a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str],
                        suffix: str = "_y") -> DataFrame:
    """Left join on ``keys`` where NULL equals NULL; colliding right columns get ``suffix``.

    The left side keeps its column names and key columns; right-side columns
    that collide with a left column are renamed before the join.
    """
    renamed = right.select(
        *[F.col(f"`{k}`").alias(f"__key_{k}") for k in keys],
        *[F.col(f"`{n}`").alias(f"{n}{suffix}" if n in left.columns else n)
          for n in right.columns if n not in keys],
    )
    condition = None
    for k in keys:
        term = F.col(f"`{k}`").eqNullSafe(F.col(f"__key_{k}"))
        condition = term if condition is None else condition & term
    joined = left.join(renamed, condition, "left")
    return joined.drop(*[f"__key_{k}" for k in keys])


def key_multiplicity(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row per distinct key (NULL a key value) with its row count as ``name``.

    Joining to this instead of ``df`` turns a many-to-many join into a
    many-to-one join whose row weight is the fan-out the full join would have
    produced; the count is combined map-side, so a hot key costs nothing.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
