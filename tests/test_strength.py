"""Elo ratings, win-network scores and stored daily coverage against plain Python."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from faceoff import jobs
from faceoff.functions.components import linked_groups
from faceoff.operators import strength
from faceoff.plans import daily_coverage
from faceoff.schemas import GAMES
from faceoff.sources.tables import Tables


def contested(spark, tables_dir):
    rows = Tables(spark, tables_dir).games.where("home_win is not null and home_team <> away_team").collect()
    return sorted(rows, key=lambda g: (g.date, g.game_id))


@pytest.mark.parametrize("dataset", ["tables_sf001", "tables_odd"])
def test_elo_matches_one_pass_over_all_games(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    rating, days, expected = defaultdict(lambda: 1500.0), defaultdict(list), {}
    for g in contested(spark, tables_dir):
        days[g.date].append(g)
    for date in sorted(days):
        change = defaultdict(float)
        for g in days[date]:
            e = 1 / (1 + 10 ** ((rating[g.away_team] - rating[g.home_team]) / 400))
            change[g.home_team] += 20 * (g.home_win - e)
            change[g.away_team] -= 20 * (g.home_win - e)
            expected[g.game_id, g.home_team] = [e, rating[g.home_team]]
            expected[g.game_id, g.away_team] = [1 - e, rating[g.away_team]]
        for t, c in change.items():
            rating[t] += c
        for g in days[date]:
            for t in (g.home_team, g.away_team):
                expected[g.game_id, t].append(rating[t])
    got = jobs.team_elo_history(spark, tables_dir).collect()
    assert len(got) == len(expected) > 100
    for r in got:
        assert [r.expected_win, r.rating_before, r.rating_after] == pytest.approx(expected[r.game_id, r.team])


def test_win_network_solves_its_equations(spark, tables_sf001):
    got = jobs.win_network_scores(spark, tables_sf001).collect()
    for season in {r.season for r in got}:
        rows = [r for r in got if r.season == season]
        place = {r.team: i for i, r in enumerate(rows)}
        n, votes = len(rows), np.zeros((len(rows), len(rows)))
        for g in contested(spark, tables_sf001):
            if g.season == season:
                winner, loser = (g.home_team, g.away_team) if g.home_win else (g.away_team, g.home_team)
                votes[place[winner], place[loser]] += 1
        cast = votes.sum(axis=0)
        passed = np.where(cast > 0, votes / np.maximum(cast, 1), 1 / n)
        score = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
        assert np.allclose([r.score for r in rows], score, rtol=1e-9)
        assert [(r.wins, r.losses) for r in rows] == list(zip(votes.sum(axis=1), cast))


def test_undefeated_teams_and_teams_that_never_met(spark):
    day = dt.date(2025, 1, 1)
    pairs = [("A", "B", True), ("B", "C", True), ("X", "Y", False), ("Z", "Z", True)]
    games = [(str(i), "s", day, h, a, 1, 0, w, False) for i, (h, a, w) in enumerate(pairs)]
    got = {r.team: r for r in strength.win_network_scores(spark.createDataFrame(games, GAMES)).collect()}
    assert set(got) == set("ABCXY") and sum(r.score for r in got.values()) == pytest.approx(1)
    assert got["A"].score > got["B"].score > got["C"].score == pytest.approx(got["X"].score)
    assert strength.team_elo_history(spark.createDataFrame([], GAMES)).count() == 0
    assert strength.win_network_scores(spark.createDataFrame([], GAMES)).count() == 0


def test_linked_groups_follow_long_chains(spark):
    links = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(40) if i != 20] + [("x", "x")]
    got = {r.member: r.linked_group for r in linked_groups(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()}
    assert got == {f"n{i:02d}": "n00" if i <= 20 else "n21" for i in range(41)} | {"x": "x"}


def test_daily_summaries_answer_without_the_quotes(spark, tables_sf001, tmp_path):
    odds = Tables(spark, tables_sf001).odds
    seen, quotes = defaultdict(set), defaultdict(int)
    for r in odds.where("fetched_at is not null").collect():
        seen[r.bookmaker, r.fetched_at.date()].add(r.game_id)
        quotes[r.bookmaker, r.fetched_at.date()] += 1
    store = daily_coverage.coverage_store(spark, str(tmp_path))
    for part in odds.randomSplit([0.3, 0.4, 0.3], seed=1):  # in any order and portions
        daily_coverage.add_quotes(store, part)
    for days in (1, 30):
        got = daily_coverage.rolling_games_quoted(store, days).collect()
        assert {(r.bookmaker, r.day): r.quotes for r in got} == quotes and len(got) == len(quotes)
        for r in got[:: 1 if days == 1 else 7]:
            span = [seen.get((r.bookmaker, r.day - dt.timedelta(d)), set()) for d in range(days)]
            exact = len(set().union(*span))
            assert abs(r.approx_games - exact) <= max(2, 0.05 * exact)
