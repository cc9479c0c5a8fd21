"""The metric catalogue.

A metric is a value: which plays are eligible, how an eligible play is
classified, which side is the reported team and whose plays form the
denominator.  Every metric runs through the one category-share operator.

Play-by-play metrics read ``pbp`` (offence ``posteam``, defence ``defteam``);
feed metrics read charted snaps joined to the feed's plays and games.  Both
families expose the columns ``seas week off def`` plus their attributes.
Labels are compared and stored exactly, trailing spaces included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PBP, FEED = "pbp", "feed"


@dataclass(frozen=True)
class Metric:
    key: str                                  # job name, e.g. metric_air_yards
    name: str                                 # metric_type stored with its rows
    source: str                               # PBP or FEED
    team: str                                 # column reported as team: "off" or "def"
    denominator: str                          # "off" or "def": whose plays divide
    eligible_sql: str                         # SQL predicate over the family's columns
    category_sql: str                         # SQL expression giving the category
    levels: tuple[str, ...] | None = None     # display order of ordinal metrics
    stored: bool = True                       # part of the stored share tables

    def eligible(self) -> Column:
        """Eligibility as a Column; NULL counts as not eligible."""
        return F.coalesce(F.expr(self.eligible_sql), F.lit(False))

    def category(self) -> Column:
        return F.expr(self.category_sql)

    @property
    def opp(self) -> str:
        return "def" if self.team == "off" else "off"

    @property
    def denominator_output(self) -> str:
        """Output column (team or opp) that holds the denominator side."""
        return "team" if self.denominator == self.team else "opp"


# Run concepts reported under their own name, and the two grouped as WR/FB Run.
RUN_CONCEPTS = ("Inside Zone", "Outside Zone", "Man/Duo", "Power", "Counter", "Trap",
                "Draw", "QB Sneak")
WR_FB_RUNS = ("Fullback Run", "Trick/WR Run")
# Coverage shells reported as 'Cover <shell>'.
COVER_SHELLS = ("0", "1", "2", "3", "4", "6", "9")
# Targeted-route codes and their labels.
ROUTES = {
    "0 - Screen": "Screen",
    "1 - Slant": "Slant",
    "2 - Quick Out": "Quick Out",
    "3 - Hitch/Curl": "Hitch/Curl",
    "4 - Deep Out": "Deep Out",
    "5 - In/Dig": "In/Dig",
    "6 - Corner": "Corner",
    "7 - Post": "Post",
    "8 - Shallow Cross/Drag": "Shallow Cross",
    "9 - Go": "Go",
    "10 - Swing": "Swing",
    "11 - Texas/Angle": "Texas/Angle",
    "12 - Wheel": "Wheel",
}
# Quarterback alignment codes and their labels.
QB_POSITIONS = {"U": "Under Center", "S": "Shotgun", "P": "Pistol"}
# Run direction and gap labels.
RUN_GAPS = {
    ("left", "end"): "Left End",
    ("left", "tackle"): "Left Tackle",
    ("left", "guard"): "Left Guard",
    ("right", "end"): "Right End",
    ("right", "tackle"): "Right Tackle",
    ("right", "guard"): "Right Guard",
}


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _list(values) -> str:
    return ", ".join(_quote(v) for v in values)


def rules(*branches: tuple[str, str], default: str | None = None) -> str:
    """``CASE WHEN``: the first true condition wins; no match and no default gives NULL.

    Labels are SQL expressions, so literal labels are passed quoted.
    """
    whens = " ".join(f"WHEN {cond} THEN {label}" for cond, label in branches)
    return f"CASE {whens}" + (f" ELSE {default}" if default is not None else "") + " END"


def label(text: str) -> str:
    return _quote(text)


# Eligibility shared by most play-by-play metrics: exactly one of pass/rush set.
PASS_OR_RUSH = "`pass` + `rush` = 1"


METRICS: tuple[Metric, ...] = (
    Metric(
        "metric_run_concepts", "Run Concepts", FEED, "off", "off",
        "concept IS NOT NULL AND concept <> '' AND concept <> 'Kneel'",
        rules((f"concept IN ({_list(RUN_CONCEPTS)})", "concept"),
              (f"concept IN ({_list(WR_FB_RUNS)})", label("WR/FB Run")), default=label("Other")),
    ),
    Metric(
        "metric_shell_coverages", "Shell Coverages", FEED, "def", "off",
        "shell IS NOT NULL AND shell <> ''",
        rules((f"shell IN ({_list(COVER_SHELLS)})", "concat('Cover ', shell)"),
              ("shell = '2M'", label("Cover 2 Man")), default=label("Other")),
    ),
    Metric(
        "metric_air_yards", "Air Yards", PBP, "off", "off",
        "`pass` = 1 AND air_yards IS NOT NULL",
        rules(("air_yards <= 0", label("Behind LOS")),
              ("air_yards >= 1 AND air_yards <= 5", label("1-5")),
              ("air_yards >= 6 AND air_yards <= 10", label("6-10")),
              ("air_yards >= 11 AND air_yards <= 15", label("11-15")),
              ("air_yards >= 16 AND air_yards <= 20", label("16-20")),
              ("air_yards >= 21", label("21+"))),
        levels=("21+", "16-20", "11-15", "6-10", "1-5", "Behind LOS"),
    ),
    Metric(
        "metric_targeted_routes", "Targeted Routes", FEED, "off", "off",
        "rte IS NOT NULL AND rte <> ''",
        rules(*[(f"rte = {_quote(code)}", label(name)) for code, name in ROUTES.items()]),
    ),
    Metric(
        "metric_time_to_pass", "Time to Pass", FEED, "off", "off",
        "ttp IS NOT NULL AND NOT isnan(ttp)",
        rules(("ttp < 1", label("Less than 1s")), ("ttp <= 1.5", label("1s-1.5s")),
              ("ttp <= 2", label("1.6s-2s")), ("ttp <= 3", label("2.1s-3s")),
              ("ttp <= 4", label("3.1s-4s")), ("ttp > 4", label("Longer than 4s"))),
        levels=("Longer than 4s", "3.1s-4s", "2.1s-3s", "1.6s-2s", "1s-1.5s", "Less than 1s"),
    ),
    Metric(
        "metric_time_to_pressure", "Time to Pressure", FEED, "off", "off",
        "ttpr IS NOT NULL AND NOT isnan(ttpr)",
        rules(("ttpr < 1.5", label("Less than 1.5s")), ("ttpr <= 2", label("1.5s-2.0s")),
              ("ttpr <= 2.5", label("2.1s-2.5s")), ("ttpr <= 3", label("2.5s-3s")),
              ("ttpr <= 4", label("3.1s-4s")), ("ttpr > 4", label("Longer than 4s"))),
        levels=("Longer than 4s", "3.1s-4s", "2.5s-3s", "2.1s-2.5s", "1.5s-2.0s",
                "Less than 1.5s"),
    ),
    Metric(
        "metric_downs", "Downs", PBP, "off", "off",
        PASS_OR_RUSH,
        rules(("down = 1", label("1st")), ("down = 2", label("2nd")),
              ("down = 3", label("3rd")), ("down = 4", label("4th"))),
    ),
    Metric(
        "metric_yards_to_go", "Yards to Go", PBP, "off", "off",
        PASS_OR_RUSH,
        rules(("ydstogo <= 3", label("1-3 yards")),
              ("ydstogo >= 4 AND ydstogo <= 7", label("4-7 yards")),
              ("ydstogo >= 8 AND ydstogo <= 10", label("8-10 yards")),
              ("ydstogo >= 11", label("11+ yards"))),
        levels=("11+ yards", "8-10 yards", "4-7 yards", "1-3 yards"),
    ),
    Metric(
        "metric_run_gap", "Run Gap", PBP, "off", "off",
        "rush = 1",
        rules(*[(f"run_location = {_quote(loc)} AND run_gap = {_quote(gap)}", label(name))
                for (loc, gap), name in RUN_GAPS.items()], default=label("Middle")),
    ),
    Metric(
        "metric_play_action", "Play Action", FEED, "off", "off",
        "type = 'PASS'",
        rules(("pap = 1", label("Yes")), default=label("No")),
    ),
    Metric(
        "metric_pressure_allowed", "Pressure Allowed", FEED, "off", "off",
        "type = 'PASS'",
        rules(("qbp = 1", label("Yes")), default=label("No")),
    ),
    Metric(
        "metric_pass_rushers", "Pass Rushers", FEED, "def", "def",
        "type = 'PASS'",
        rules(("pru <= 3", label("3 or Fewer")), ("pru = 4", label("4")), ("pru = 5", label("5")),
              ("pru = 6", label("6")), ("pru >= 7", label("7 or More"))),
        levels=("7 or More", "6", "5", "4", "3 or Fewer"),
    ),
    Metric(
        "metric_men_in_box", "Men in Box", FEED, "def", "def",
        "type IN ('PASS', 'RUSH')",
        rules(("box <= 5", label("5 or Fewer ")), ("box = 6", label("6 ")), ("box = 7", label("7 ")),
              ("box = 8", label("8 ")), ("box >= 9", label("9 or More "))),
        levels=("9 or More ", "8 ", "7 ", "6 ", "5 or Fewer "),
    ),
    Metric(
        "metric_qb_position", "QB Position", FEED, "off", "off",
        "type IN ('PASS', 'RUSH') AND qb_pos IS NOT NULL AND qb_pos <> ''",
        rules(*[(f"qb_pos = {_quote(code)}", label(name)) for code, name in QB_POSITIONS.items()]),
    ),
    Metric(
        "metric_win_probability", "Win Probability", PBP, "off", "off",
        PASS_OR_RUSH,
        rules(("wp < 0.2", label("Less than 20%")), ("wp < 0.4", label("20%-40%")),
              ("wp < 0.6", label("40%-60%")), ("wp < 0.8", label("60%-80%")),
              ("wp >= 0.8", label("More than 80%"))),
        levels=("More than 80%", "60%-80%", "40%-60%", "20%-40%", "Less than 20%"),
    ),
    Metric(
        "metric_yards_gained", "Yards Gained", PBP, "off", "off",
        f"{PASS_OR_RUSH} AND yards_gained IS NOT NULL",
        rules(("yards_gained < 0", label("Loss of yards ")), ("yards_gained = 0", label("No Gain ")),
              ("yards_gained <= 3", label("1-3 yards ")), ("yards_gained <= 8", label("4-8 yards ")),
              ("yards_gained <= 12", label("9-12 yards ")),
              ("yards_gained <= 19", label("13-19 yards ")),
              ("yards_gained > 19", label("20+ yards "))),
        levels=("20+ yards ", "13-19 yards ", "9-12 yards ", "4-8 yards ", "1-3 yards ",
                "No Gain ", "Loss of yards "),
    ),
    Metric(
        "metric_field_position", "Field Position", PBP, "off", "off",
        f"{PASS_OR_RUSH} AND yardline_100 IS NOT NULL",
        rules(("yardline_100 <= 20", label("Red Zone")),
              ("yardline_100 <= 40", label("Opponent 21-40 yard line")),
              ("yardline_100 <= 60", label("Middle of the Field (40-60)")),
              ("yardline_100 <= 80", label("Own 21-40 yard line")),
              ("yardline_100 > 80", label("Own Red Zone (1-20 yard line)"))),
    ),
    Metric(
        "metric_run_vs_pass", "Run vs Pass", PBP, "off", "off",
        f"{PASS_OR_RUSH} AND yardline_100 IS NOT NULL",
        rules(("rush = 1", label("Designed Run")), ("`pass` = 1", label("Dropback"))),
    ),
    Metric(
        "metric_dropback_result", "Dropback Result", PBP, "off", "off",
        "`pass` = 1",
        rules(("sack = 1", label("Sack")), ("interception = 1", label("Interception")),
              ("complete_pass = 1", label("Complete Pass")),
              ("incomplete_pass = 1", label("Incomplete Pass")),
              ("qb_scramble = 1", label("QB Scramble")), default=label("Other")),
    ),
    Metric(
        "metric_no_huddle", "No Huddle", PBP, "off", "off",
        PASS_OR_RUSH,
        rules(("no_huddle = 1", label("Yes")), ("no_huddle = 0", label("No"))),
    ),
    Metric(
        "metric_distance_to_sticks", "Distance to Sticks", PBP, "off", "off",
        PASS_OR_RUSH,
        rules(("ydstogo >= 11", label("11+ yards to go")), ("ydstogo = 10", label("10 yards to go")),
              ("ydstogo >= 7 AND ydstogo <= 9", label("6-9 yards to go")),
              ("ydstogo >= 4 AND ydstogo <= 6", label("4-6 yards to go")),
              ("ydstogo <= 3", label("1-3 yards to go"))),
        stored=False,
    ),
)

BY_KEY = {m.key: m for m in METRICS}
BY_NAME = {m.name: m for m in METRICS}
STORED = tuple(m for m in METRICS if m.stored)
STORED_PBP = tuple(m for m in STORED if m.source == PBP)
STORED_FEED = tuple(m for m in STORED if m.source == FEED)


def metric(name_or_key: str) -> Metric:
    """Look a metric up by its job name or its metric_type."""
    found = BY_KEY.get(name_or_key) or BY_NAME.get(name_or_key)
    if found is None:
        raise KeyError(f"unknown metric {name_or_key!r}")
    return found
