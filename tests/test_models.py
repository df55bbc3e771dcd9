"""Ratings against a brute-force minimum-norm solve; the model against a constant baseline."""

import numpy as np
import pandas as pd
import pytest

from faceoff.operators.model import TRAIN_SEASONS, home_win_model
from faceoff.operators.ratings import season_goal_ratings
from faceoff.schemas import GAMES


def _min_norm(games: pd.DataFrame) -> dict:
    out = {}
    for season, gs in games.groupby("season"):
        teams = sorted(set(gs.home_team) | set(gs.away_team))
        idx = {t: i + 1 for i, t in enumerate(teams)}
        a = np.zeros((len(gs), len(teams) + 1))
        a[:, 0] = 1
        for k, (h, w) in enumerate(zip(gs.home_team, gs.away_team)):
            a[k, idx[h]] += 1
            a[k, idx[w]] -= 1
        x = np.linalg.pinv(a) @ (gs.home_score - gs.away_score).to_numpy(float)
        out[season] = (x[0], {t: x[i] for t, i in idx.items()})
    return out


def test_ratings_match_min_norm_least_squares(spark):
    # Made-up games: two separate groups in one season (A-B-C and D-E), a tie,
    # a game without a result, one without scores and a team playing itself.
    rows = [
        ("1", "s1", "2024-01-01", "A", "B", 3, 1, True, False),
        ("2", "s1", "2024-01-02", "B", "C", 2, 2, False, True),
        ("3", "s1", "2024-01-03", "C", "A", 0, 4, False, False),
        ("4", "s1", "2024-01-04", "A", "C", 5, 2, True, False),
        ("5", "s1", "2024-01-05", "D", "E", 1, 0, True, False),
        ("6", "s1", "2024-01-06", "E", "D", 2, 1, True, False),
        ("7", "s1", "2024-01-07", "A", "B", None, None, None, False),
        ("8", "s1", "2024-01-08", "A", "A", 2, 1, True, False),
        ("9", "s2", "2024-02-01", "A", "B", 1, 2, False, False),
    ]
    df = spark.createDataFrame(
        [(r[0], r[1], pd.Timestamp(r[2]).date(), *r[3:]) for r in rows], GAMES
    )
    got = season_goal_ratings(df).toPandas()
    pdf = df.toPandas()
    pdf = pdf[pdf.home_win.notna() & pdf.home_score.notna() & (pdf.home_team != pdf.away_team)]
    want = _min_norm(pdf)
    assert len(got) == sum(len(v[1]) for v in want.values())
    for r in got.itertuples():
        h, ratings = want[r.season]
        assert abs(r.home_edge - h) < 1e-9
        assert abs(r.rating - ratings[r.team]) < 1e-9
    assert got.set_index(["season", "team"]).loc[("s1", "A"), "games"] == 3
    s1 = got[got.season == "s1"].set_index("team")
    assert abs(s1.loc[["A", "B", "C"], "rating"].sum()) < 1e-9
    assert abs(s1.loc[["D", "E"], "rating"].sum()) < 1e-9
    with pytest.raises(RuntimeError, match="did not converge"):
        season_goal_ratings(df, max_iter=2)


def test_league_ratings_are_those_of_each_league_alone(spark):
    from faceoff.operators.ratings import league_goal_ratings

    day = pd.Timestamp("2024-01-01").date()
    inside = {"L1": [("A", "B", 4, 1), ("B", "A", 2, 1)], "L2": [("C", "D", 0, 5), ("D", "C", 1, 1)]}
    other = [("A", "C", 9, 0), ("E", "A", 7, 0)]  # between leagues, and of a team without one
    row = lambda i, g: (str(i), "s", day, *g, g[2] > g[3], False)
    games = [row(i, g) for i, g in enumerate([*inside["L1"], *inside["L2"], *other])]
    teams = [(1, "A", None, "L1", None, None), (2, "B", None, "L1", None, None), (3, "C", None, "L2", None, None),
             (4, "D", None, "L2", None, None), (5, "A", None, "L2", None, None), (6, "E", None, None, None, None)]
    got = league_goal_ratings(
        spark.createDataFrame(games, GAMES), spark.createDataFrame(teams, "team_pos long, abbr string, full_name string, league string, conference string, founded int")
    ).collect()
    alone = {
        league: season_goal_ratings(spark.createDataFrame([row(i, g) for i, g in enumerate(gs)], GAMES)).collect()
        for league, gs in inside.items()
    }
    expected = {(league, r.team): (r.rating, r.home_edge, r.games) for league, rows in alone.items() for r in rows}
    assert {(r.league, r.team) for r in got} == set(expected) and {r.season for r in got} == {"s"}
    for r in got:
        assert (r.rating, r.home_edge, r.games) == pytest.approx(expected[r.league, r.team], abs=1e-9)


def test_home_win_model_beats_constant_rate(spark, tables_sf01):
    games = spark.read.schema(GAMES).parquet(f"{tables_sf01}/games.parquet")
    scored = home_win_model(games).toPandas()
    assert scored.home_win_prob.between(0, 1).all()
    train = games.where(games.season.isin(*TRAIN_SEASONS) & games.home_win.isNotNull()).toPandas()
    base = train.home_win.astype(float).mean()
    y = scored.home_win.to_numpy(float)
    p = np.clip(scored.home_win_prob.to_numpy(float), 1e-15, 1 - 1e-15)
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base_loss = -np.mean(y * np.log(base) + (1 - y) * np.log(1 - base))
    assert loss < base_loss


def test_form_model_and_market_scored_on_same_games(spark, tables_sf001):
    from faceoff.operators.model import team_form_vs_market
    from faceoff.operators.odds import consensus_odds
    from faceoff.sources.tables import Tables

    t = Tables(spark, tables_sf001)
    got = team_form_vs_market(t.games, consensus_odds(t.odds)).toPandas()
    scored = home_win_model(t.games).toPandas()
    assert set(got.season) <= set(scored.season)
    assert got.games.sum() <= len(scored)
    assert (got.model_log_loss > 0).all() and (got.market_log_loss > 0).all()
