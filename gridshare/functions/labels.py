"""Display labels and annotations of the weekly share chart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colours of the result annotation under each week's bar.
WIN_COLOR = "#0072B2"
LOSS_OR_TIE_COLOR = "#D55E00"


def percent_label(rate: Column) -> Column:
    """``rate`` in percent, rounded half to even, as integer text plus '%'."""
    return F.concat(F.rint(rate * 100).cast("long").cast("string"), F.lit("%"))


def game_result(team_score: Column, opponent_score: Column) -> Column:
    """'W' or 'L' by score; 'T' on equal scores and when either score is missing."""
    return (F.when(team_score > opponent_score, "W")
            .when(team_score < opponent_score, "L")
            .otherwise("T"))


def score_text(home_score: Column, away_score: Column) -> Column:
    """'<home>-<away>', home first whichever side the team is; NULL reads 'NA'."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("NA"))
    return F.concat(text(home_score), F.lit("-"), text(away_score))


def result_color(result: Column) -> Column:
    """Annotation colour: blue for a win, orange for a loss or tie, else NULL."""
    return (F.when(result == "W", WIN_COLOR)
            .when(result.isin("L", "T"), LOSS_OR_TIE_COLOR))


def label_size(week_span: Column, rate: Column) -> Column:
    """Text size of a segment label: a scale by the week span times a step by rate."""
    scale = (F.when(week_span <= 5, 1.0).when(week_span <= 10, 0.8)
             .when(week_span <= 15, 0.7).otherwise(0.6))
    step = (F.when(rate >= 0.30, 5.0).when(rate >= 0.15, 4.0)
            .when(rate >= 0.02, 3.0).otherwise(2.0))
    return scale * step


def metric_slug(metric_type: Column) -> Column:
    """Metric name with spaces turned into underscores (file and folder names)."""
    return F.translate(metric_type, " ", "_")


def chart_title(custom: str | None, team_name: Column, metric_type: Column) -> Column:
    """The custom title when it is non-empty, else '<team name> <metric>'."""
    if custom:
        return F.lit(custom)
    return F.concat(team_name, F.lit(" "), metric_type)
