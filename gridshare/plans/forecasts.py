"""What mix of categories to expect from a team in its coming weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.plans.catalogue import STORED
from gridshare.plans.reports import results_of
from gridshare.plans.shares import share_tables
from gridshare.sources.tables import Tables

#: Bounds of the league's weight in a forecast, in plays.
LEAST_PRIOR, MOST_PRIOR = 1.0, 10_000.0
#: The league's weight while only one team has played.
FIRST_PRIOR = 50.0


def forecast_shares_of(shares: DataFrame, results: DataFrame) -> DataFrame:
    """Expected share of every category for each scheduled team and week.

    A forecast is the team's mix so far, drawn towards the league's mix so far.
    The league counts like a number of plays that the earlier weeks themselves
    give: the more the teams differ beyond chance, the fewer.  It comes from the
    analysis of variance between and within teams.
    """
    weekly = (shares.where("team IS NOT NULL AND week IS NOT NULL")
              .groupBy("metric_type", "seas", "team", "category", "week").agg(F.sum("plays").alias("n")))
    coming = results.select(F.col("season").alias("seas"), "team", F.col("week").alias("coming")).distinct()
    earlier = F.col("week") < F.col("coming")
    week = ["metric_type", "seas", "coming"]

    own = (weekly.join(coming, ["seas", "team"]).where(earlier)
           .groupBy(*week, "team", "category").agg(F.sum("n").alias("n")))
    league = (weekly.groupBy("metric_type", "seas", "category", "week").agg(F.sum("n").alias("n"))
              .join(coming.select("seas", "coming").distinct(), "seas").where(earlier)
              .groupBy(*week, "category").agg(F.sum("n").alias("league_n")))

    teams = own.groupBy(*week, "team").agg(F.sum("n").alias("team_n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    spread = teams.groupBy(*week).agg(
        F.count(F.lit(1)).alias("t"), F.sum("team_n").alias("all"), F.sum(F.col("team_n") * F.col("team_n")).alias("sizes"),
        F.sum(F.col("squares") / F.col("team_n")).alias("within"))
    pooled = (own.groupBy(*week, "category").agg(F.sum("n").alias("n"))
              .groupBy(*week).agg(F.sum(F.col("n") * F.col("n")).alias("pooled")))
    between = (F.col("within") - F.col("pooled") / F.col("all")) / (F.col("t") - 1)
    chance = (F.col("all") - F.col("within")) / (F.col("all") - F.col("t"))
    size = (F.col("all") - F.col("sizes") / F.col("all")) / (F.col("t") - 1)
    prior = (F.when((F.col("t") < 2) | (F.col("all") <= F.col("t")), FIRST_PRIOR)
             .when(between <= chance, MOST_PRIOR)
             .otherwise(F.greatest(F.lit(LEAST_PRIOR), F.least(F.lit(MOST_PRIOR), size * chance / (between - chance)))))
    priors = spread.join(pooled, week).select(*week, prior.alias("prior"))

    # Categories may be NULL: own and league counts meet in an aggregation, not in a join.
    expected = teams.select(*week, "team").join(league, week).withColumn("n", F.lit(0).cast("long"))
    counts = (expected.unionByName(own.withColumn("league_n", F.lit(0).cast("long")))
              .groupBy(*week, "team", "category").agg(F.sum("n").alias("n"), F.sum("league_n").alias("league_n")))
    totals = league.groupBy(*week).agg(F.sum("league_n").alias("league_all")).join(priors, week)
    drawn = F.col("n") + F.col("prior") * F.col("league_n") / F.col("league_all")
    return (counts.join(teams.drop("squares"), [*week, "team"]).join(totals, week)
            .select("metric_type", "seas", "team", F.col("coming").alias("week"), "category",
                    (drawn / (F.col("team_n") + F.col("prior"))).alias("forecast")))


def forecast_shares(spark: SparkSession, root: str) -> DataFrame:
    """The mix of categories each team will show in its coming weeks, from earlier weeks only."""
    t = Tables(spark, root)
    return forecast_shares_of(share_tables(t, STORED), results_of(t.schedule))
