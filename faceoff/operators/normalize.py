"""From raw schedule elements and summary lines to rows of the stored tables.

Duplicate copies resolve by carried order columns, never by arrival order:
within a requested season the copy from the team first in the directory wins,
then the earlier array position; across requested seasons the later season
wins; within a summary file the later line wins.

Malformed kept rows fail the job through `raise_error` inside a filter, so the
failure happens while the rows are computed and before any write is committed;
the lazy plan needs no separate validation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faceoff.functions.columns import parse_game_date, text_to_double, truncated_count
from faceoff.schemas import (
    FINAL_STATES,
    GAME_COLUMNS,
    OVERTIME_PERIODS,
    REGULAR_SEASON,
    SUMMARY_MEASURES,
    TEAM_GAME_STATS,
)
from faceoff.sources.directory import directory_positions

SCHEDULE_ROW_COLUMNS = [
    "request_season",
    "request_team",
    "game_pos",
    "id",
    "season",
    "gameDate",
    "gameType",
    "gameState",
    "home_abbrev",
    "home_score",
    "away_abbrev",
    "away_score",
    "last_period_type",
]


def final_regular_games(schedule_rows: DataFrame) -> DataFrame:
    """Schedule elements of regular-season games in a final state; nulls drop the row."""
    return schedule_rows.where(
        (F.col("gameType") == REGULAR_SEASON) & F.col("gameState").isin(*FINAL_STATES)
    )


def dedup_games(final_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """One copy per (request_season, id): first team in directory order, then array order.

    Teams missing from the directory sort after all listed teams, by code. The
    choice is one `min_by` aggregate, which combines map-side before the
    shuffle, so a game repeated in many files does not pile up in one task.
    """
    positions = directory_positions(directory).withColumnRenamed("abbr", "request_team")
    rows = final_rows.join(positions, "request_team", "left")
    order = F.struct(
        F.col("team_pos").isNull(), F.col("team_pos"), F.col("request_team"), F.col("game_pos")
    )
    kept = [c for c in SCHEDULE_ROW_COLUMNS if c not in ("request_season", "id")]
    return (
        rows.groupBy("request_season", "id")
        .agg(F.min_by(F.struct(*kept), order).alias("r"))
        .select("request_season", "id", *[F.col(f"r.{c}").alias(c) for c in kept])
    )


def _fail_on(rows: DataFrame, problem: Column) -> DataFrame:
    """`rows`, or a failed job if `problem` is not null for one of them.

    The check is a filter: unlike a column, it runs whatever the reader selects.
    """
    return rows.where(F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(F.lit(True)))


def checked_games(final_rows: DataFrame) -> DataFrame:
    """Kept schedule elements; one with an impossible date or without id, season or team fails the job.

    This looks at every copy of a game, also those that another copy replaces.
    """
    game = F.concat(F.lit("schedule game "), F.coalesce(F.col("id").cast("string"), F.lit("?")))
    wrong = F.when(F.col("id").isNull(), F.lit("schedule game without id"))
    for column, what in (("season", "season"), ("home_abbrev", "home team"), ("away_abbrev", "away team")):
        wrong = wrong.when(F.col(column).isNull(), F.concat(game, F.lit(f" has no {what}")))
    date = F.concat(game, F.lit(" has an impossible date: "), F.coalesce("gameDate", F.lit("null")))
    return _fail_on(final_rows, wrong.when(parse_game_date("gameDate").isNull(), date))


def normalize_games(deduped: DataFrame, season_order: list[str] | None = None) -> DataFrame:
    """Map deduplicated schedule games to the games schema, one row per id.

    Across requested seasons the latest season wins: by text order, or by
    position in `season_order` when given. home_win is home_score > away_score
    (null when a score is missing); went_to_ot is true only for OT or SO.
    An impossible date or a missing id or team code fails the job.
    """
    if season_order is None:
        rank = F.col("request_season")
    else:
        rank = F.array_position(F.array(*[F.lit(s) for s in season_order]), F.col("request_season"))
    cols = [c for c in SCHEDULE_ROW_COLUMNS if c != "id"]
    latest = (
        deduped.groupBy("id")
        .agg(F.max_by(F.struct(*cols), rank).alias("r"))
        .select("id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )
    home_score, away_score = F.col("home_score"), F.col("away_score")
    return checked_games(latest).select(
        F.col("id").cast("string").alias("game_id"),
        F.col("season").cast("string").alias("season"),
        parse_game_date("gameDate").alias("date"),
        F.col("home_abbrev").alias("home_team"),
        F.col("away_abbrev").alias("away_team"),
        home_score.alias("home_score"),
        away_score.alias("away_score"),
        (home_score > away_score).alias("home_win"),
        F.coalesce(F.col("last_period_type").isin(*OVERTIME_PERIODS), F.lit(False)).alias("went_to_ot"),
    ).select(*GAME_COLUMNS)


def games_batch(
    schedule_rows: DataFrame, directory: DataFrame, seasons: list[str] | None = None
) -> DataFrame:
    """Normalized games from scanned schedule elements, for the listed request seasons.

    Without `seasons`, every request season takes part and the latest by text
    wins. With `seasons`, repeats count once, at their first place, and the
    later listed season wins.
    """
    order = None
    rows = schedule_rows
    if seasons is not None:
        order = list(dict.fromkeys(seasons))
        rows = rows.where(F.col("request_season").isin(*order))
    return normalize_games(dedup_games(checked_games(final_regular_games(rows)), directory), order)


# ---------------------------------------------------------------- team summaries

_COUNTS = {
    "goals_for": "goalsFor",
    "goals_against": "goalsAgainst",
    "shots_for": "shotsOnGoalFor",
    "shots_against": "shotsOnGoalAgainst",
}
_MEASURES = {
    "cf_pct": "corsiPercentage",
    "xgf_pct": "xGoalsPercentage",
    "hdcf": "highDangerShotsFor",
    "hdca": "highDangerShotsAgainst",
}


def latest_summary_rows(all_rows: DataFrame) -> DataFrame:
    """Per (request_season, team), the line with the greatest (source_file, file_row)."""
    cols = ["source_file", "file_row", *SUMMARY_MEASURES]
    return (
        all_rows.groupBy("request_season", "team")
        .agg(F.max_by(F.struct(*cols), F.struct("source_file", "file_row")).alias("r"))
        .select("request_season", "team", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def normalize_team_stats(all_rows: DataFrame) -> DataFrame:
    """team_game_stats rows from all-situation summary lines, the last line per key winning.

    Counts are decimal text truncated toward zero; a blank or non-numeric count
    fails the job. Percentages and chance counts are doubles, blank or NaN
    giving null, not rescaled. season is the requested season from the path.
    """
    latest = latest_summary_rows(all_rows)
    where = F.concat(
        F.lit("summary line "), F.col("file_row").cast("string"), F.lit(" of "), F.col("source_file")
    )
    no_team = F.col("team").isNull() | (F.trim("team") == "")
    wrong = F.when(no_team, F.concat(where, F.lit(" has no team")))
    for source in _COUNTS.values():
        shown = F.concat(where, F.lit(f": {source} is not a number: "), F.coalesce(source, F.lit("null")))
        wrong = wrong.when(truncated_count(source).isNull(), shown)
    out = _fail_on(latest, wrong).select(
        F.concat("request_season", F.lit("_"), "team").alias("game_id"),
        "team",
        F.col("request_season").alias("season"),
        F.lit(None).cast("boolean").alias("is_home"),
        *[truncated_count(source).alias(target) for target, source in _COUNTS.items()],
        *[text_to_double(source).alias(target) for target, source in _MEASURES.items()],
    )
    return out.select(*[f.name for f in TEAM_GAME_STATS.fields])


def team_stats_batch(summaries: DataFrame, seasons: list[str] | None = None) -> DataFrame:
    """Normalized stats rows from summary lines of the listed request seasons (all when None)."""
    rows = summaries
    if seasons is not None:
        rows = rows.where(F.col("request_season").isin(*dict.fromkeys(seasons)))
    rows = rows.where(F.col("situation") == "all")
    return normalize_team_stats(rows)
