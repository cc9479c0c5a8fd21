"""Links between the charting feed and the league's plays, and what builds on them."""

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from gridshare.plans import links
from gridshare.plans.corrections import upsert_pbp_corrections
from gridshare.sources.tables import Tables


def best_by_trying_all(feed, league):
    for size in range(min(len(feed), len(league)), -1, -1):
        fits = [(js, rows) for js in combinations(range(len(league)), size) for rows in combinations(range(len(feed)), size)
                if all(feed[i] == league[j] for i, j in zip(rows, js))]
        if fits:
            js, rows = min(fits)
            return [dict(zip(rows, js)).get(i) for i in range(len(feed))]


def test_alignment_equals_trying_all_sets():
    rng = random.Random(5)
    for _ in range(300):
        feed = [rng.choice("abc") for _ in range(rng.randint(0, 6))]
        league = [rng.choice("abcd") for _ in range(rng.randint(0, 6))]
        assert links.longest_alignment(feed, league) == best_by_trying_all(feed, league), (feed, league)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def matched(tables):
    return links.matched_plays(tables.plays, tables.pbp, tables.game_links).toPandas()


def test_links_agree_and_every_feed_play_is_accounted_for(spark, tables, matched):
    plays = {tuple(r) for r in tables.plays.select("gid", "pid", "off", "type", "qtr", "clock", "down", "dist").collect()
             if None not in tuple(r) and r.type in ("PASS", "RUSH")}
    assert len(matched) == len(plays)
    linked = matched.dropna(subset=["play_id"])
    assert 0 < len(linked) < len(matched) and not linked.duplicated(["gid", "play_id"]).any()
    league = {(r.game_id, r.play_id): (r.posteam, "PASS" if r["pass"] == 1 else "RUSH", r.qtr, r.down, r.ydstogo)
              for r in upsert_pbp_corrections(spark, tables.root).collect()}
    feed = defaultdict(set)
    for gid, pid, off, call, qtr, _, down, dist in plays:
        feed[gid, pid].add((off, call, qtr, down, dist))
    assert all(league[r.game_id, int(r.play_id)] in feed[r.gid, r.pid] for r in linked.itertuples())
    report = links.unlinked_feed_plays(links.matched_plays(tables.plays, tables.pbp, tables.game_links)).toPandas()
    assert report.feed_plays.sum() == len(matched) and report.unlinked.sum() == len(matched) - len(linked)
    assert all(len(r.unlinked_pids) == r.unlinked for r in report.itertuples())


def test_charted_epa_counts_every_league_play_once(spark, tables, matched):
    outcomes = defaultdict(set)
    for r in matched.dropna(subset=["play_id", "epa"]).itertuples():
        outcomes[r.gid, r.pid].add((r.game_id, r.play_id, int(r.season), r.epa))
    codes = {"ARZ": "ARI", "BLT": "BAL", "CLV": "CLE", "HST": "HOU"}
    teams, league = defaultdict(set), defaultdict(set)
    for c in tables.charts.collect():
        if c.off is None or c["def"] is None:
            continue
        charted = []
        if c.type == "PASS":
            charted.append(("Play Action", c.off, "Yes" if c.pap == 1 else "No"))
            charted.append(("Pass Rushers", c["def"], None if c.pru is None else {3: "3 or Fewer", 7: "7 or More"}.get(
                min(max(c.pru, 3), 7), str(c.pru))))
        for metric, team, category in charted:
            for game, play, season, epa in outcomes[c.gid, c.pid]:
                teams[metric, season, codes.get(team, team), category].add((game, play, epa))
                league[metric, season, category].add((game, play, epa))
    got = {(r.metric_type, r.season, r.team, r.category): (r.plays, r.mean_epa, r.league_epa)
           for r in links.charted_epa(spark, tables.root).collect() if r.metric_type in ("Play Action", "Pass Rushers")}
    assert got.keys() == teams.keys()
    for (metric, season, team, category), found in teams.items():
        everyone = league[metric, season, category]
        assert got[metric, season, team, category] == pytest.approx(
            (len(found), sum(e for *_, e in found) / len(found), sum(e for *_, e in everyone) / len(everyone)), abs=1e-9)
