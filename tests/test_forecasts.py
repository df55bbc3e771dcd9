"""Forecasts against plain Python over the same rows."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from faceoff import jobs
from pyspark.sql import functions as F

from faceoff.operators import forecasts, pregame
from faceoff.operators import stats as stats_operators
from faceoff.schemas import GAMES, ODDS, TEAM_DIRECTORY
from faceoff.sources.schedules import scan_schedule_json
from faceoff.sources.tables import Tables


def schedule(spark, rows):
    """Scanned schedule elements with the columns that forecasts read."""
    return spark.createDataFrame(
        rows, "id long, season long, gameType int, gameState string, gameDate string, home_abbrev string, away_abbrev string"
    )


def test_title_odds_match_all_possible_endings(spark):
    # A made-up league of four teams with six games left, and a league that has ended.
    directory = [(i, t, t, league, "E", 1900) for i, (t, league) in enumerate(zip("ABCDXY", ["L", "L", "L", "L", None, None]))]
    directory.append((9, "X", "X", "L", "E", 1900))  # a later row for the same team
    day = dt.date(2025, 10, 1)
    won = [("A", "B"), ("A", "C"), ("B", "D"), ("X", "Y")]
    games = [(f"g{i}", "20252026", day, h, a, 2, 1, True, False) for i, (h, a) in enumerate(won)]
    games += [("7", "20252026", day, "C", "D", None, None, None, None), ("8", "20252026", day, "A", "B", 1, 2, False, False)]
    left = {1: ("A", "B"), 2: ("B", "C"), 3: ("C", "A"), 4: ("D", "A"), 5: ("B", "D"), 7: ("C", "D")}
    rows = [(i, 20252026, 2, "FUT", "2026-03-01", h, a) for i, (h, a) in left.items()]
    rows += [(1, 20252026, 2, "FUT", "2026-03-01", None, "B"), (8, 20252026, 2, "OFF", "2025-10-01", "A", "B"),
             (11, 20252026, 2, "FUT", "2026-03-01", None, "B"), (12, 20242025, 2, "FUT", "2025-03-01", "A", "B"),
             (13, 20252026, 3, "FUT", "2026-05-01", "A", "B"), (None, 20252026, 2, "FUT", "2026-03-01", "A", "B")]
    p = {1: 0.8, 2: 0.3, 3: 0.5, 4: 0.25, 5: 0.5, 7: 0.6}
    odds = [(str(i), "M", None, None, 1.1 * q, 1.1 * (1 - q), None) for i, q in p.items() if i not in (3, 5)]
    odds.append(("3", "M", None, None, 0.0, 0.0, None))
    got = forecasts.season_title_odds(
        spark.createDataFrame(games, GAMES), schedule(spark, rows), spark.createDataFrame(directory, TEAM_DIRECTORY),
        spark.createDataFrame(odds, ODDS),
    )
    got = {r.team: r for r in got.collect()}
    wins = {"A": 2, "B": 2, "C": 0, "D": 0}
    title, expected = defaultdict(float), defaultdict(float)
    for ends in itertools.product([True, False], repeat=len(left)):
        total, chance = dict(wins), 1.0
        for (i, (h, a)), home in zip(left.items(), ends):
            total[h if home else a] += 1
            chance *= p[i] if home else 1 - p[i]
        for t in total:
            expected[t] += chance * total[t]
            title[t] += chance * (total[t] == max(total.values()))
    assert set(got) == set("ABCDXY")
    for t in "ABCD":
        assert got[t].wins == wins[t] and got[t].remaining == sum(t in g for g in left.values()) and got[t].league == "L"
        assert got[t].expected_wins == pytest.approx(expected[t]) and got[t].title_prob == pytest.approx(title[t], abs=0.03)
    assert [(got[t].league, got[t].title_prob, got[t].expected_wins) for t in "XY"] == [(None, 1.0, 1.0), (None, 0.0, 0.0)]


def test_forecast_form_is_that_of_the_last_games_before(spark, tables_sf001):
    t = Tables(spark, tables_sf001)
    log = defaultdict(list)
    for g in t.games.where("home_win is not null").collect():
        log[g.home_team].append((g.date, g.game_id, "home", int(g.home_win), g.home_score, g.away_score))
        log[g.away_team].append((g.date, g.game_id, "away", 1 - int(g.home_win), g.away_score, g.home_score))
    got = jobs.upcoming_game_forecasts(spark, tables_sf001).collect()
    assert len({r.game_id for r in got}) == len(got) > 10
    for r in got:
        assert 0 < r.home_win_prob < 1
        for side in ("home", "away"):
            last = sorted(x for x in log[r[f"{side}_team"]] if x[0] < r.date)[-10:]
            assert r[f"{side}_rolling_games_available"] == len(last)
            for column, i in (("win_pct", 3), ("gf_per_game", 4), ("ga_per_game", 5)):
                values = [x[i] for x in last if x[i] is not None]
                expected = sum(values) / len(values) if values else None
                assert r[f"{side}_rolling_{column}"] == (expected if expected is None else pytest.approx(expected))


def test_upcoming_games_take_the_last_usable_copy(spark):
    day = dt.date(2025, 10, 1)
    games = spark.createDataFrame([("4", "20252026", day, "A", "B", 1, 0, True, False)], GAMES)
    rows = [
        (1, 1, 2, "FUT", "2026-3-1", "A", "B"), (1, 1, 2, "FUT", "2026-03-05", "A", "B"), (1, 1, 2, "FUT", "2026-09-31", "C", "B"),
        (1, 1, 2, "FUT", "2026-03-09", None, "B"), (2, 1, 2, "FUT", "2026-03-01", "A", "B"), (2, 1, 2, "FINAL", "2026-03-01", "A", "B"),
        (3, 1, 1, "FUT", "2026-03-01", "A", "B"), (4, 1, 2, "FUT", "2026-03-01", "A", "B"), (5, 1, 2, None, "2026-03-01", "B", "A"),
    ]
    got = sorted(map(tuple, forecasts.upcoming_games(games, schedule(spark, rows)).collect()))
    assert got == [("1", dt.date(2026, 3, 5), "A", "B"), ("5", dt.date(2026, 3, 1), "B", "A")]
    # One result is not enough to learn from.
    odds = spark.createDataFrame([], ODDS)
    assert {r.home_win_prob for r in forecasts.upcoming_game_forecasts(games, schedule(spark, rows), odds).collect()} == {0.5}


def test_calibration_is_the_best_monotone_fit_of_earlier_seasons(spark, tables_sf001):
    t = Tables(spark, tables_sf001)
    scored = [(r.season, round(r.book_home_prob, 3), r.home_win) for r in forecasts.pregame_book_prob(t.games, t.odds).collect()]
    got = forecasts.calibrated_consensus(t.games, t.odds).collect()
    first = min(s for s, _, _ in scored)
    assert len(got) == sum(s != first for s, _, _ in scored) > 100
    for season in sorted({r.season for r in got}):
        known = defaultdict(list)
        for s, p, y in scored:
            if s < season:
                known[p].append(y)
        at = sorted(known)
        total, n = np.cumsum([0] + [sum(known[p]) for p in at]), np.cumsum([0] + [len(known[p]) for p in at])
        # The largest, over all starts before a point, of the smallest mean up to any end after it.
        mean = lambda i, j: (total[j] - total[i]) / (n[j] - n[i])
        fit = [max(min(mean(i, j) for j in range(k + 1, len(at) + 1)) for i in range(k + 1)) for k in range(len(at))]
        for r in (r for r in got if r.season == season):
            assert r.trained_games == n[-1] and r.calibrated_prob == pytest.approx(np.interp(r.consensus_prob, at, fit))


def test_pregame_table_knows_nothing_from_the_game_date_on(spark, tables_sf001, tmp_path):
    t = Tables(spark, tables_sf001)
    table = {r.game_id: r for r in jobs.pregame_feature_table(spark, tables_sf001, str(tmp_path / "by-season")).collect()}
    assert (tmp_path / "by-season" / "season=20242025").is_dir()
    games = {g.game_id: g for g in t.games.where("home_win is not null").collect()}
    assert set(table) == set(games) and all(r.home_win == games[i].home_win for i, r in table.items())
    cut = sorted(g.date for g in games.values())[len(games) // 2]
    # Made-up changes: every result and price from a date on is turned around.
    turn = F.col("date") >= F.lit(cut)
    changed = t.games.withColumn("home_win", F.when(turn, ~F.col("home_win")).otherwise(F.col("home_win"))).withColumn(
        "home_score", F.when(turn, F.col("home_score") + 5).otherwise(F.col("home_score")))
    odds = t.odds.where(F.col("fetched_at") < F.lit(cut).cast("timestamp_ntz"))
    markets = t.market_odds.where(F.col("fetched_at") < F.lit(cut).cast("timestamp_ntz"))
    again = pregame.pregame_feature_table(changed, t.team_game_stats, t.team_directory, odds, markets)
    same = [c for c in again.columns if c != "home_win"]
    checked = 0
    for r in again.where(F.col("date") <= F.lit(cut)).collect():
        assert [r[c] for c in same] == [table[r.game_id][c] for c in same]
        checked += r.home_last_season_cf_pct is not None and r.book_home_prob is not None and r.market_home_prob is not None
    assert checked > 10
    stats = {(s.season, s.team): s for s in stats_operators.reconcile_team_codes(t.team_game_stats, t.team_directory).collect()}
    for r in table.values():
        before = stats.get((f"{int(r.season[:4]) - 1}{r.season[:4]}", r.away_team))
        assert r.away_last_season_xgf_pct == (before.xgf_pct if before else None)
