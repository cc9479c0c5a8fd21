"""Display colours of category labels, made by rule from the metric catalogue.

Every metric starts at a hue of its own, a golden section apart from the one
before.  Ordered categories run from dark to light in that hue; unordered ones
spread around the colour wheel from it.  A label that several metrics use has
the colour of the first.
"""

from __future__ import annotations

import colorsys
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridshare.plans.catalogue import COVER_SHELLS, METRICS, RUN_CONCEPTS, Metric

# Colour of labels outside the palette, and of a NULL category.
DEFAULT_COLOR = "#808080"
GOLDEN_SECTION = 0.618034


def category_labels(metric: Metric) -> list[str]:
    """The labels a metric can give, in display order where it has one."""
    if metric.levels:
        return list(metric.levels)
    unchanged = {"Run Concepts": list(RUN_CONCEPTS), "Shell Coverages": [f"Cover {shell}" for shell in COVER_SHELLS]}
    return unchanged.get(metric.name, []) + re.findall(r"(?:THEN|ELSE) '([^']*)'", metric.category_sql)


def default_palette() -> dict[str, str]:
    """Label → '#rrggbb', by exact label (trailing spaces count)."""
    colors: dict[str, str] = {}
    for number, metric in enumerate(METRICS):
        labels = category_labels(metric)
        for place, label in enumerate(labels):
            part = place / max(len(labels), 2)
            hue, light = number * GOLDEN_SECTION, 0.55
            if metric.levels:
                light = 0.35 + 0.5 * part
            else:
                hue += part
            rgb = colorsys.hls_to_rgb(hue % 1, light, 0.6)
            colors.setdefault(label, "#" + "".join(f"{round(255 * c):02x}" for c in rgb))
    return colors


def palette_frame(spark: SparkSession, colors: dict[str, str] | None = None) -> DataFrame:
    """The palette as a small ``category, color`` table, unique on category."""
    schema = T.StructType([T.StructField("category", T.StringType(), False),
                           T.StructField("color", T.StringType(), False)])
    return spark.createDataFrame(list((colors or default_palette()).items()), schema)
