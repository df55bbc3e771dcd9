"""Season features per completed game: home and away team-season metrics side by side.

Whole-season statistics are attached to every game of that season, including
games played before most of those statistics existed, so these features look
ahead and suit description, not prediction. `faceoff.operators.rolling` gives
the prediction-safe form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.operators.games import completed_games
from faceoff.operators.stats import season_metrics
from faceoff.schemas import FEATURE_COLUMNS, GAME_COLUMNS, SEASON_METRICS

HOME_AWAY_COLUMNS = FEATURE_COLUMNS[:10]
DIFF_COLUMNS = FEATURE_COLUMNS[10:]


def _side(metrics: DataFrame, side: str) -> DataFrame:
    return metrics.select(
        F.col("season"),
        F.col("team").alias(f"{side}_team"),
        *[F.col(m).alias(f"{side}_{m}") for m in SEASON_METRICS],
    )


def matchup_join(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Each completed game with its home and away team-season metrics.

    Matches on (season, team code) exactly. A side without stats keeps the game
    with null metrics; repeated stats rows for a team-season multiply the game.
    The metrics side is one row per team-season, so the planner broadcasts it
    while it fits the broadcast threshold and falls back to a sort-merge join.
    """
    metrics = season_metrics(stats, games)
    return (
        completed_games(games)
        .join(_side(metrics, "home"), ["season", "home_team"], "left")
        .join(_side(metrics, "away"), ["season", "away_team"], "left")
        .select(*GAME_COLUMNS, *HOME_AWAY_COLUMNS)
    )


def _diffs() -> list:
    return [(F.col(f"home_{m}") - F.col(f"away_{m}")).alias(f"{m}_diff") for m in SEASON_METRICS]


def matchup_diffs(games: DataFrame, stats: DataFrame) -> DataFrame:
    """game_id and the five home-minus-away metric differences per matched game."""
    return matchup_join(games, stats).select("game_id", *_diffs())


def team_season_features(games: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per completed game: nine game columns and the fifteen season features."""
    return matchup_join(games, stats).select(*GAME_COLUMNS, *HOME_AWAY_COLUMNS, *_diffs())


def feature_matrix(games: DataFrame, stats: DataFrame) -> DataFrame:
    """game_id and the fifteen feature columns in their fixed order."""
    return team_season_features(games, stats).select("game_id", *FEATURE_COLUMNS)


def feature_null_audit(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count per listed feature column, for the columns that have any.

    One aggregation pass counts every column; the one-row result is unpivoted.
    """
    columns = list(columns or FEATURE_COLUMNS)
    counts = features.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    return counts.unpivot([], columns, "column_name", "null_count").where(
        F.col("null_count") > 0
    )


def game_features_with_odds(features: DataFrame, consensus: DataFrame) -> DataFrame:
    """Season-feature differences per completed game beside the bookmaker consensus.

    A game without quotes keeps its row with null probabilities and 0 bookmakers.
    """
    market = consensus.select(
        "game_id",
        F.col("home_implied_prob").alias("consensus_home_prob"),
        F.col("away_implied_prob").alias("consensus_away_prob"),
        F.col("num_bookmakers"),
    )
    return features.join(market, "game_id", "left").select(
        "game_id",
        "season",
        "home_win",
        *DIFF_COLUMNS,
        "consensus_home_prob",
        "consensus_away_prob",
        F.coalesce("num_bookmakers", F.lit(0).cast("bigint")).alias("num_bookmakers"),
    )
