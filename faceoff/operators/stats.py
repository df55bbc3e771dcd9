"""Team-season statistics: high-danger share, games played and per-game rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.columns import safe_divide, share
from faceoff.operators.games import completed
from faceoff.schemas import TEAM_GAME_STATS

STATS_COLUMNS = [f.name for f in TEAM_GAME_STATS.fields]


def team_stats(stats: DataFrame) -> DataFrame:
    """Stats rows without game_id, plus hdcf_pct = hdcf / (hdcf + hdca), null on a zero sum."""
    return stats.select(
        *[c for c in STATS_COLUMNS if c != "game_id"],
        share("hdcf", "hdca").alias("hdcf_pct"),
    )


def _sides(games: DataFrame) -> DataFrame:
    """(season, team, side) once per completed game and side, from a single scan."""
    return completed(games).select(
        "season",
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.lit("home").alias("side")),
                F.struct(F.col("away_team").alias("team"), F.lit("away").alias("side")),
            )
        ),
    )


def home_away_counts(games: DataFrame) -> DataFrame:
    """Completed games per (season, team, side); sides with no game give no row."""
    return _sides(games).groupBy("season", "team", "side").agg(F.count(F.lit(1)).alias("games"))


def games_played(games: DataFrame) -> DataFrame:
    """Completed games per (season, team): home count, away count and their sum.

    One aggregation over both sides replaces a full outer join of two counts;
    partial aggregation runs before the shuffle, so a busy team is pre-summed.
    """
    return (
        _sides(games)
        .groupBy("season", "team")
        .agg(
            F.count_if(F.col("side") == "home").alias("home_games"),
            F.count_if(F.col("side") == "away").alias("away_games"),
        )
        .withColumn("games_played", F.col("home_games") + F.col("away_games"))
    )


def stats_with_games_played(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Every stats row with games_played attached by exact (season, team); null when unmatched."""
    counts = games_played(games).select("season", "team", "games_played")
    return stats.join(counts, ["season", "team"], "left").select(*STATS_COLUMNS, "games_played")


def per_game_rates(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Season goals for and against divided by loaded completed games; null on 0 or null."""
    return stats_with_games_played(stats, games).select(
        "game_id",
        "team",
        "season",
        "games_played",
        safe_divide("goals_for", "games_played").alias("gf_per_game"),
        safe_divide("goals_against", "games_played").alias("ga_per_game"),
    )


def season_metrics(stats: DataFrame, games: DataFrame) -> DataFrame:
    """The five season metrics per stats row, keyed by (season, team)."""
    return stats_with_games_played(stats, games).select(
        "season",
        "team",
        "cf_pct",
        "xgf_pct",
        share("hdcf", "hdca").alias("hdcf_pct"),
        safe_divide("goals_for", "games_played").alias("gf_per_game"),
        safe_divide("goals_against", "games_played").alias("ga_per_game"),
    )


def reconcile_team_codes(stats: DataFrame, directory: DataFrame) -> DataFrame:
    """Team statistics under the directory's team codes, with the stored code and a status.

    A code that the directory lists is 'same'. Another one is compared by its
    ASCII letters and digits, in any case: if exactly one listed code matches, the
    row is 'repaired' and takes that team and the game_id that belongs to it. It
    is a 'conflict', and stays as it is, when another row has or would get that
    team in the same season or under the same game_id. What matches no code or
    several is 'unmatched'. No row is lost, and a second run repairs nothing.
    """
    plain = lambda code: F.upper(F.regexp_replace(code, "[^A-Za-z0-9]", ""))
    listed = directory.select(F.col("abbr").alias("_abbr")).distinct()
    by_plain = listed.groupBy(plain("_abbr").alias("_plain")).agg(
        F.count(F.lit(1)).alias("_codes"), F.min("_abbr").alias("_match")
    ).where("_codes = 1 and _plain <> ''")
    rows = (
        stats.join(listed, stats.team == listed["_abbr"], "left")
        .withColumn("_plain", F.when(F.col("_abbr").isNull(), plain("team")))
        .join(by_plain.drop("_codes"), "_plain", "left")
    )
    # Which team and game_id every row has or would get.
    rows = rows.withColumn("_team", F.coalesce("_match", "team")).withColumn(
        "_game_id", F.when(F.col("_match").isNull(), F.col("game_id")).otherwise(F.concat_ws("_", "season", "_match"))
    )
    claims = [F.count(F.lit(1)).over(Window.partitionBy("_team", c)) for c in ("season", "_game_id")]
    status = (
        F.when(F.col("_abbr").isNotNull(), "same")
        .when(F.col("_match").isNull(), "unmatched")
        .when((claims[0] > 1) | (claims[1] > 1), "conflict")
        .otherwise("repaired")
    )
    repaired = F.col("status") == "repaired"
    new = {"team": F.col("_team"), "game_id": F.col("_game_id")}
    return rows.withColumn("status", status).select(
        *[F.when(repaired, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in stats.columns],
        F.col("team").alias("source_team"),
        "status",
    )
