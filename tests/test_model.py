"""The pass-tendency model must beat the per-down pass rate on held-out plays."""

import os

import numpy as np

from gridshare.plans import model
from tests.support import duckdb_query


def test_model_beats_down_baseline(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    path = os.path.join(scratch, "pass-model")
    scored = model.pass_tendency_model(spark, root, model_path=path).toPandas()
    plays = duckdb_query(root, """
        SELECT game_id, play_id, season, down, "pass" AS y FROM pbp
        WHERE true QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1""")
    plays = plays.dropna(subset=["down"])
    merged = scored.merge(plays, on=["game_id", "play_id"])
    assert len(merged) == len(scored) and scored.game_id.notna().all()
    latest = merged.season.max()
    assert (merged.season == latest).all()
    train = duckdb_query(root, f"""
        SELECT down, avg("pass") AS r FROM (SELECT * FROM pbp WHERE true QUALIFY row_number()
          OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1)
        WHERE epa IS NOT NULL AND down IS NOT NULL AND "pass" + rush = 1 AND season < {latest}
        GROUP BY down""").set_index("down").r
    y = merged.y.to_numpy()

    def logloss(p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    assert ((scored.p_pass >= 0) & (scored.p_pass <= 1)).all()
    assert logloss(merged.p_pass.to_numpy()) <= logloss(merged.down.map(train).to_numpy()) - 0.01
    assert os.path.exists(os.path.join(path, "pipeline")) and os.path.exists(os.path.join(path, "training"))


def test_stored_model_scores_the_same(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(scratch, "pass-model-reload")
    scored = model.pass_tendency_model(spark, root, model_path=path)
    loaded, seasons = model.load_pass_model(spark, path)
    latest = scored.join(model.modelling_plays(spark.read.parquet(os.path.join(root, "pbp.parquet")))
                         .select("game_id", "play_id", "season"), ["game_id", "play_id"])
    assert seasons and max(seasons) < latest.agg({"season": "max"}).first()[0]
    again = model.score(loaded, model.modelling_plays(spark.read.parquet(os.path.join(root, "pbp.parquet"))))
    joined = scored.join(again.withColumnRenamed("p_pass", "p2"), ["game_id", "play_id"])
    assert joined.count() == scored.count()
    assert joined.where("abs(p_pass - p2) > 1e-12").count() == 0
