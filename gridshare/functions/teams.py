"""Team codes: the charting feed spells four teams its own way."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Charting-feed team codes and the league codes they stand for.
FEED_TEAM_CODES = {"ARZ": "ARI", "BLT": "BAL", "CLV": "CLE", "HST": "HOU"}


def league_code(column: Column) -> Column:
    """Recode a charting-feed team code; every other value (NULL too) passes."""
    mapping = F.create_map(*[F.lit(x) for kv in FEED_TEAM_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, column), column)
