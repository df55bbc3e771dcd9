"""Data-quality reports over the stored tables and the landed schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.operators.games import completed, team_game_log


def _measures(table: str, df: DataFrame, measures: dict) -> DataFrame:
    """One global aggregate (always exactly one row) unpivoted to (table_name, measure, value)."""
    row = df.agg(*[expr.cast("bigint").alias(name) for name, expr in measures.items()])
    return row.unpivot([], list(measures), "measure", "value").select(
        F.lit(table).alias("table_name"), "measure", "value"
    )


def load_summary(games: DataFrame, stats: DataFrame, odds: DataFrame) -> DataFrame:
    """Six counts describing the loaded tables; every row is present, 0 for an empty table."""
    return (
        _measures(
            "games",
            completed(games),
            {
                "completed_rows": F.count(F.lit(1)),
                "completed_seasons": F.count_distinct("season"),
            },
        )
        .unionByName(
            _measures(
                "team_game_stats",
                stats,
                {
                    "rows": F.count(F.lit(1)),
                    "seasons": F.count_distinct("season"),
                    "teams": F.count_distinct("team"),
                },
            )
        )
        .unionByName(_measures("odds", odds, {"games": F.count_distinct("game_id")}))
    )


def stats_team_code_mismatches(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Per season, codes in completed games without stats rows, and stats rows without games.

    Codes compare exactly, so a differently spelled code shows up on both sides.
    """
    played = team_game_log(games).groupBy("season", "team").agg(F.count(F.lit(1)).alias("games"))
    stat_keys = stats.select("season", "team").distinct()
    games_only = played.join(stat_keys, ["season", "team"], "left_anti").select(
        "season", "team", F.lit("games_only").alias("side"), "games"
    )
    stats_only = stat_keys.join(played, ["season", "team"], "left_anti").select(
        "season", "team", F.lit("stats_only").alias("side"), F.lit(0).cast("bigint").alias("games")
    )
    return games_only.unionByName(stats_only)


def duplicate_team_season_stats(stats: DataFrame) -> DataFrame:
    """Team-seasons with two or more stats rows, and how many distinct game_ids they carry."""
    return (
        stats.groupBy("season", "team")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("game_id").alias("distinct_game_ids"))
        .where(F.col("rows") >= 2)
    )


def schedule_copy_conflicts(schedule_rows: DataFrame) -> DataFrame:
    """Rows of regular-season games whose copies disagree on state or scores.

    A group conflicts when the least and greatest (gameState, home_score,
    away_score) differ; struct comparison treats null as equal to null and
    lower than any value, so a null score differs from any score. The least
    and greatest come from a mergeable aggregate, and only the conflicting keys
    are joined back to the rows, so a game copied into many files is never
    gathered in one task.
    """
    reported = ["gameState", "home_score", "away_score"]
    copy = F.struct(*reported)
    rows = schedule_rows.where(F.col("gameType") == 2).select(
        "request_season", "id", "request_team", "game_pos", *reported
    )
    conflicting = (
        rows.groupBy("request_season", "id")
        .agg(F.min(copy).alias("_lo"), F.max(copy).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("request_season", "id")
    )
    return rows.join(conflicting, ["request_season", "id"], "left_semi")
