"""Team strength from results alone: Elo ratings through time, and scores from the network of wins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.functions.components import linked_groups
from faceoff.operators.games import completed_games
from faceoff.session import materialize

START, STEP, SPREAD = 1500.0, 20.0, 400.0
PASSED_ON = 0.85  # share of a team's score that goes to the teams that beat it

ELO = "game_id string, team string, season string, date date, expected_win double, rating_before double, rating_after double"


def _contested(games: DataFrame) -> DataFrame:
    """Completed games between two different teams."""
    return completed_games(games).where(F.col("home_team") != F.col("away_team"))


class _Ratings:
    """Current ratings by team, brought forward one date at a time."""

    def __init__(self):
        self.of: dict[str, float] = {}

    def play(self, day: pd.DataFrame) -> pd.DataFrame:
        """Both sides' rows of one date's games; all changes take effect after the date."""
        home, away = ([self.of.get(t, START) for t in day[side]] for side in ("home_team", "away_team"))
        home, away = np.array(home), np.array(away)
        expected = 1 / (1 + 10 ** ((away - home) / SPREAD))
        change = STEP * (day["home_win"].to_numpy() - expected)
        for teams, sign in ((day["home_team"], 1), (day["away_team"], -1)):
            for team, c in zip(teams, change):
                self.of[team] = self.of.get(team, START) + sign * c
        sides = [(day["home_team"], expected, home), (day["away_team"], 1 - expected, away)]
        return pd.concat([
            pd.DataFrame({
                "game_id": day["game_id"], "team": team, "season": day["season"], "date": day["date"],
                "expected_win": e, "rating_before": before, "rating_after": [self.of[t] for t in team],
            })
            for team, e, before in sides
        ])


def _play_in_order(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Elo rows of games sorted by group and date; a date may be spread over several batches."""
    group, ratings, waiting = None, _Ratings(), None

    def finish(day: pd.DataFrame) -> pd.DataFrame:
        nonlocal group, ratings
        if day["linked_group"].iloc[0] != group:
            group, ratings = day["linked_group"].iloc[0], _Ratings()
        return ratings.play(day)

    for batch in batches:
        if waiting is not None:
            batch = pd.concat([waiting, batch], ignore_index=True)
        days = [day for _, day in batch.groupby(["linked_group", "date"], sort=False)]
        out = [finish(day) for day in days[:-1]]
        waiting = days[-1] if days else None
        if out:
            yield pd.concat(out)
    if waiting is not None:
        yield finish(waiting)


def team_elo_history(games: DataFrame) -> DataFrame:
    """Every team's Elo rating before and after each of its completed games.

    A rating builds on all earlier results of both sides, so games of teams that are
    linked through opponents, such as a league's, can only be rated in order of date.
    Groups of teams that never met run in parallel. A task streams through its
    games and keeps nothing but the current ratings. All games of one date are
    rated from the ratings before it, so their order doesn't matter. A game of a
    team against itself is left out.
    """
    g = _contested(games)
    groups = linked_groups(g, "home_team", "away_team").withColumnRenamed("member", "home_team")
    ordered = (
        g.select("game_id", "season", "date", "home_team", "away_team", "home_win")
        .join(groups, "home_team")
        .repartition("linked_group")
        .sortWithinPartitions("linked_group", "date", "game_id")
    )
    return ordered.mapInPandas(_play_in_order, ELO)


def _network_scores(rows: pd.DataFrame) -> pd.DataFrame:
    """Unscaled scores of one group of linked teams: x = 1 + PASSED_ON * votes @ x."""
    teams = pd.Index(sorted({*rows["winner"], *rows["loser"]}))
    winner, loser, n = teams.get_indexer(rows["winner"]), teams.get_indexer(rows["loser"]), rows["n"].to_numpy(float)
    wins, losses = np.bincount(winner, n, len(teams)), np.bincount(loser, n, len(teams))
    share, x = PASSED_ON * n / losses[loser], np.ones(len(teams))
    while True:
        further = 1 + np.bincount(winner, share * x[loser], len(teams))
        if np.abs(further - x).max() <= 1e-14 * further.max():
            break
        x = further
    return pd.DataFrame({
        "season": rows["season"].iloc[0], "team": teams, "wins": wins.astype(np.int64), "losses": losses.astype(np.int64), "x": further
    })


def win_network_scores(games: DataFrame) -> DataFrame:
    """Per season, teams scored by whom they beat: each loser passes most of its score to its winners.

    A team's score is shared out over the games it lost. What undefeated teams
    would pass on goes to all teams alike, as does a fixed share of every score. Both
    only scale the scores within a season, so groups of teams that never met, such
    as leagues, are solved on their own and scaled together at the end. Games are
    first counted per pair of teams; a task holds the pairs of one group.
    """
    won = F.col("home_win") == 1
    pairs = materialize(
        _contested(games)
        .select(
            "season",
            F.when(won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
            F.when(won, F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        )
        .groupBy("season", "winner", "loser")
        .agg(F.count(F.lit(1)).alias("n")),
        "win-pairs",
    )
    groups = linked_groups(pairs, "winner", "loser").withColumnRenamed("member", "winner")
    solved = materialize(
        pairs.join(groups, "winner")
        .groupBy("season", "linked_group")
        .applyInPandas(_network_scores, "season string, team string, wins long, losses long, x double"),
        "network-scores",
    )
    total = solved.groupBy("season").agg(F.sum("x").alias("total"))
    return solved.join(total, "season").select("season", "team", "wins", "losses", (F.col("x") / F.col("total")).alias("score"))
