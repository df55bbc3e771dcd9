"""Season records, head-to-head records and league-wide outcome rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.operators.games import completed, team_game_log
from faceoff.operators.rolling import days_since_last_game


def team_season_records(games: DataFrame) -> DataFrame:
    """Per (season, team): games, wins, losses, overtime games, goals for and against."""
    return (
        team_game_log(games)
        .groupBy("season", "team")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("team_win") == 1).alias("wins"),
            F.count_if(F.coalesce("went_to_ot", F.lit(False))).alias("ot_games"),
            F.coalesce(F.sum("goals_for"), F.lit(0)).cast("bigint").alias("goals_for"),
            F.coalesce(F.sum("goals_against"), F.lit(0)).cast("bigint").alias("goals_against"),
        )
        .select(
            "season",
            "team",
            "games",
            "wins",
            (F.col("games") - F.col("wins")).alias("losses"),
            "ot_games",
            "goals_for",
            "goals_against",
            (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        )
    )


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Per unordered pair of teams that met: meetings and each side's wins, all seasons.

    team_a is the smaller code in byte order. A home win needs home_win true;
    anything else, a tie included, is an away win.
    """
    g = completed(games).where(F.col("home_team") != F.col("away_team"))
    home_won = F.coalesce(F.col("home_win"), F.lit(False))
    winner = F.when(home_won, F.col("home_team")).otherwise(F.col("away_team"))
    team_a = F.least("home_team", "away_team")
    return (
        g.select(
            team_a.alias("team_a"),
            F.greatest("home_team", "away_team").alias("team_b"),
            (winner == team_a).alias("a_won"),
        )
        .groupBy("team_a", "team_b")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("a_won").alias("team_a_wins"))
        .withColumn("team_b_wins", F.col("games") - F.col("team_a_wins"))
    )


def season_outcome_rates(games: DataFrame) -> DataFrame:
    """Per season: completed games, home-win and overtime rates, mean total goals."""
    return (
        completed(games)
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if("home_win").alias("home_wins"),
            F.count_if(F.coalesce("went_to_ot", F.lit(False))).alias("ot_games"),
            F.avg(F.col("home_score") + F.col("away_score")).alias("avg_total_goals"),
        )
        .select(
            "season",
            "games",
            "home_wins",
            (F.col("home_wins") / F.col("games")).alias("home_win_rate"),
            "ot_games",
            (F.col("ot_games") / F.col("games")).alias("ot_rate"),
            "avg_total_goals",
        )
    )


def rest_advantage_outcomes(games: DataFrame) -> DataFrame:
    """Home results of completed games split by whether each side plays on consecutive days.

    Per (home_back_to_back, away_back_to_back): games, home wins, home-win rate
    and mean home-minus-away goal difference (games with both scores).
    """
    rest = days_since_last_game(games)

    def side(p: str):
        return rest.where(F.col("perspective") == p).select(
            "game_id", F.col("back_to_back").alias(f"{p}_back_to_back")
        )

    g = completed(games).select("game_id", "home_win", (F.col("home_score") - F.col("away_score")).alias("diff"))
    return (
        g.join(side("home"), "game_id")
        .join(side("away"), "game_id")
        .groupBy("home_back_to_back", "away_back_to_back")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if("home_win").alias("home_wins"),
            F.avg("diff").alias("avg_goal_diff"),
        )
        .withColumn("home_win_rate", F.col("home_wins") / F.col("games"))
        .select("home_back_to_back", "away_back_to_back", "games", "home_wins", "home_win_rate", "avg_goal_diff")
    )
