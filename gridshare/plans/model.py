"""Pass-tendency model: the probability that an offence passes, from the
game situation alone.

Plays are the current version of each play (after corrections) with ``epa``
and ``down`` present and exactly one of pass/rush set.  The model trains on
every season before the latest one and scores every play of the latest season.
Features are situation only (down, distance, field position, win
probability, quarter, formation, tempo); nothing decided by the play's
outcome is used.  Training is Spark ML logistic regression: distributed
gradient aggregation over the partitions, with the training set persisted for
the iterations.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.classify import exactly_one
from gridshare.plans.corrections import PLAY_KEY, latest_versions
from gridshare.sources.tables import Tables


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def situation_features(plays: DataFrame) -> DataFrame:
    """Numeric situation features; a missing value gets its own indicator."""
    cols = {}
    for down in (1, 2, 3, 4):
        cols[f"down_{down}"] = _indicator(F.col("down") == down)
    for qtr in (1, 2, 3, 4, 5):
        cols[f"qtr_{qtr}"] = _indicator(F.col("qtr") == qtr)
    for flag in ("shotgun", "no_huddle"):
        cols[f"{flag}_on"] = _indicator(F.col(flag) == 1)
        cols[f"{flag}_missing"] = _indicator(F.col(flag).isNull())
    distance = F.log1p(F.coalesce(F.col("ydstogo"), F.lit(10)).cast("double"))
    cols["distance"] = distance
    cols["short"] = _indicator(F.col("ydstogo") <= 2)
    cols["long"] = _indicator(F.col("ydstogo") >= 10)
    cols["field"] = F.coalesce(F.col("yardline_100"), F.lit(50)).cast("double") / 100
    cols["red_zone"] = _indicator(F.col("yardline_100") <= 20)
    wp = F.coalesce(F.col("wp"), F.lit(0.5))
    cols["wp"] = wp
    cols["wp_sq"] = wp * wp
    cols["wp_missing"] = _indicator(F.col("wp").isNull())
    for down in (3, 4):
        cols[f"distance_down_{down}"] = cols[f"down_{down}"] * distance
    return plays.select("*", *[expr.alias(f"f_{name}") for name, expr in cols.items()])


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


MODEL_COLUMNS = [*PLAY_KEY, "updated_at", "season", "epa", "pass", "rush", "down", "qtr", "shotgun",
                 "no_huddle", "ydstogo", "yardline_100", "wp"]


def modelling_plays(pbp: DataFrame) -> DataFrame:
    """Current plays eligible for the model, labelled ``label`` = pass."""
    return (latest_versions(pbp.select(*MODEL_COLUMNS))
            .where(F.col("epa").isNotNull() & F.col("down").isNotNull()
                   & exactly_one(F.col("pass"), F.col("rush")))
            .withColumn("label", F.col("pass").cast("double")))


def fit_pass_model(train: DataFrame) -> PipelineModel:
    featured = situation_features(train)
    assembler = VectorAssembler(inputCols=feature_names(featured), outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=1e-4, elasticNetParam=0.0)
    persisted = featured.persist()
    try:
        return Pipeline(stages=[assembler, lr]).fit(persisted)
    finally:
        persisted.unpersist()


def score(model: PipelineModel, plays: DataFrame) -> DataFrame:
    scored = model.transform(situation_features(plays))
    return scored.select("game_id", "play_id",
                         vector_to_array(F.col("probability"))[1].alias("p_pass"))


def save_pass_model(model: PipelineModel, path: str, training_seasons: list[int]) -> None:
    """Store the fitted pipeline with the seasons it was trained on."""
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spark = SparkSession.getActiveSession()
    meta = json.dumps({"training_seasons": sorted(int(s) for s in training_seasons)})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite") \
        .text(os.path.join(path, "training"))


def load_pass_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[int]]:
    """A stored pass model and the seasons it was trained on."""
    model = PipelineModel.load(os.path.join(path, "pipeline"))
    meta = spark.read.text(os.path.join(path, "training")).first()[0]
    return model, json.loads(meta)["training_seasons"]


def score_plays(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Score every modelling play of the tables at ``root`` with a stored model."""
    model, _ = load_pass_model(spark, path)
    return score(model, modelling_plays(Tables(spark, root).pbp))


def pass_tendency_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Learn pass probability from the situation; score the latest season's plays.

    With ``model_path`` the fitted model and its training seasons are stored.
    """
    pbp = Tables(spark, root).pbp
    # Versions of a play share its season, so the season can be chosen first.
    latest = modelling_plays(pbp).agg(F.max("season")).first()[0]
    train = modelling_plays(pbp.where(F.col("season") < latest))
    test = modelling_plays(pbp.where(F.col("season") == latest))
    model = fit_pass_model(train)
    if model_path:
        seasons = [r.season for r in train.select("season").distinct().collect()]
        save_pass_model(model, model_path, seasons)
    return score(model, test)
