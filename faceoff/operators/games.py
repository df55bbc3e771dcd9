"""Views over the stored games table: completed games, per-team logs, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.functions.columns import flag_as_int
from faceoff.schemas import GAME_COLUMNS

# Columns of a per-team game log row, after the nine game columns.
LOG_COLUMNS = ["team", "perspective", "goals_for", "goals_against", "team_win"]


def completed(games: DataFrame) -> DataFrame:
    """Games with a result (home_win not null), columns unchanged."""
    return games.where(F.col("home_win").isNotNull())


def completed_games(games: DataFrame) -> DataFrame:
    """Completed games with the nine game columns and home_win as 1 / 0 (a tie is 0)."""
    return completed(games).select(
        *[flag_as_int(c).alias(c) if c == "home_win" else F.col(c) for c in GAME_COLUMNS]
    )


def team_game_log(games: DataFrame) -> DataFrame:
    """Every team's completed games from its own side.

    Two rows per completed game, produced by one generator over a single scan:
    the home side (goals as stored, team_win = home_win) and the away side
    (scores swapped, team_win = 1 - home_win, so a tie is an away win).
    """
    g = completed_games(games)
    home = F.struct(
        F.col("home_team").alias("team"),
        F.lit("home").alias("perspective"),
        F.col("home_score").alias("goals_for"),
        F.col("away_score").alias("goals_against"),
        F.col("home_win").alias("team_win"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.lit("away").alias("perspective"),
        F.col("away_score").alias("goals_for"),
        F.col("home_score").alias("goals_against"),
        (F.lit(1) - F.col("home_win")).alias("team_win"),
    )
    return g.select(*GAME_COLUMNS, F.inline(F.array(home, away)))


def games_for_team(games: DataFrame, team: str | None = None) -> DataFrame:
    """One team's completed games from its own side.

    `team` is matched as a bound literal value, never as query text. Without it,
    the home team of the game with the smallest game_id is used; that default is
    a one-row aggregate joined back, so nothing is collected to the driver.
    """
    if team is not None:
        t = F.lit(team)
        own = games.where((F.col("home_team") == t) | (F.col("away_team") == t))
        return team_game_log(own).where(F.col("team") == t).select(
            *GAME_COLUMNS, *LOG_COLUMNS[1:]
        )
    default = games.agg(F.min_by("home_team", "game_id").alias("team")).where(
        F.col("team").isNotNull()
    )
    return team_game_log(games).join(default, "team", "left_semi").select(
        *GAME_COLUMNS, *LOG_COLUMNS[1:]
    )


def lookup_game(games: DataFrame, game_id: str | None = None) -> DataFrame:
    """The stored game with the given game_id (exact text), or no rows.

    game_id is the table key, so at most one row matches. Without an id, the
    smallest game_id in text order is looked up.
    """
    if game_id is not None:
        return games.where(F.col("game_id") == F.lit(game_id))
    first = games.agg(F.min("game_id").alias("game_id"))
    return games.join(first, "game_id", "left_semi").select(*GAME_COLUMNS)


def all_teams(games: DataFrame) -> DataFrame:
    """Every distinct team code on either side of any stored game, results or not."""
    return (
        games.select(F.explode(F.array("home_team", "away_team")).alias("team"))
        .where(F.col("team").isNotNull())
        .distinct()
    )
