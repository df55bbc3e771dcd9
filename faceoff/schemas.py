"""Declared schemas, keys and column lists for the stored and landed tables.

Every read goes through these schemas, so an empty table, a table written by
another tool, or a landed file with extra fields all come back with the same
types. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- stored tables

GAMES = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_win", T.BooleanType()),
        T.StructField("went_to_ot", T.BooleanType()),
    ]
)

TEAM_GAME_STATS = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("is_home", T.BooleanType()),
        T.StructField("goals_for", T.IntegerType()),
        T.StructField("goals_against", T.IntegerType()),
        T.StructField("shots_for", T.IntegerType()),
        T.StructField("shots_against", T.IntegerType()),
        T.StructField("cf_pct", T.DoubleType()),
        T.StructField("xgf_pct", T.DoubleType()),
        T.StructField("hdcf", T.DoubleType()),
        T.StructField("hdca", T.DoubleType()),
    ]
)

ODDS = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("bookmaker", T.StringType()),
        T.StructField("home_ml", T.IntegerType()),
        T.StructField("away_ml", T.IntegerType()),
        T.StructField("home_implied_prob", T.DoubleType()),
        T.StructField("away_implied_prob", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

MARKET_ODDS = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("home_prob", T.DoubleType()),
        T.StructField("away_prob", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# ---------------------------------------------------------------- raw inputs

TEAM_DIRECTORY = T.StructType(
    [
        T.StructField("team_pos", T.LongType()),
        T.StructField("abbr", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("conference", T.StringType()),
        T.StructField("founded", T.IntegerType()),
    ]
)

_SIDE = T.StructType(
    [T.StructField("abbrev", T.StringType()), T.StructField("score", T.IntegerType())]
)

# One element of a schedule document's `games` array. Only the fields the load
# uses, plus the start time for the late-quote report; other fields are ignored.
SCHEDULE_GAME = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("season", T.LongType()),
        T.StructField("gameDate", T.StringType()),
        T.StructField("gameType", T.IntegerType()),
        T.StructField("gameState", T.StringType()),
        T.StructField("startTimeUTC", T.StringType()),
        T.StructField("homeTeam", _SIDE),
        T.StructField("awayTeam", _SIDE),
        T.StructField(
            "gameOutcome",
            T.StructType([T.StructField("lastPeriodType", T.StringType())]),
        ),
    ]
)

# The body of one landed schedule JSON document.
SCHEDULE_DOCUMENT = T.StructType(
    [T.StructField("games", T.ArrayType(SCHEDULE_GAME))]
)

# Landed schedules as a table: one row per (request season, team) file.
SCHEDULES = T.StructType(
    [
        T.StructField("request_season", T.StringType()),
        T.StructField("request_team", T.StringType()),
        T.StructField("corrupt_record", T.StringType()),
        T.StructField("games", T.ArrayType(SCHEDULE_GAME)),
    ]
)

# The summary CSV columns the load reads, matched by header name.
SUMMARY_MEASURES = [
    "goalsFor",
    "goalsAgainst",
    "shotsOnGoalFor",
    "shotsOnGoalAgainst",
    "corsiPercentage",
    "xGoalsPercentage",
    "highDangerShotsFor",
    "highDangerShotsAgainst",
]

TEAM_SUMMARIES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("request_season", T.StringType()),
        T.StructField("file_row", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("situation", T.StringType()),
        T.StructField("games_played", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SUMMARY_MEASURES]
)

# ---------------------------------------------------------------- table metadata

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "games": GAMES,
    "team_game_stats": TEAM_GAME_STATS,
    "odds": ODDS,
    "market_odds": MARKET_ODDS,
    "team_directory": TEAM_DIRECTORY,
    "schedules": SCHEDULES,
    "team_summaries": TEAM_SUMMARIES,
}

# The four keyed tables the loads maintain, with their keys and the non-key
# columns that may not be null.
STORED_TABLES = ["games", "team_game_stats", "odds", "market_odds"]

TABLE_KEYS: dict[str, list[str]] = {
    "games": ["game_id"],
    "team_game_stats": ["game_id", "team"],
    "odds": ["game_id", "bookmaker"],
    "market_odds": ["game_id", "source"],
}

REQUIRED_COLUMNS: dict[str, list[str]] = {
    "games": ["season", "date", "home_team", "away_team"],
    "team_game_stats": ["season"],
    "odds": ["fetched_at"],
    "market_odds": ["fetched_at"],
}

GAME_COLUMNS = [f.name for f in GAMES.fields]

# The five team-season metrics, in feature order.
SEASON_METRICS = ["cf_pct", "xgf_pct", "hdcf_pct", "gf_per_game", "ga_per_game"]

# The fifteen season-feature columns, in their fixed order: five home metrics,
# five away metrics, five home-minus-away differences.
FEATURE_COLUMNS = (
    [f"home_{m}" for m in SEASON_METRICS]
    + [f"away_{m}" for m in SEASON_METRICS]
    + [f"{m}_diff" for m in SEASON_METRICS]
)

# The thirteen-column audit list that skips the first two home metrics.
LEGACY_AUDIT_COLUMNS = FEATURE_COLUMNS[2:]

# Seasons loaded by default. The current season is listed again at the end, as
# the schedule load refreshes it after the historical pass.
HISTORICAL_SEASONS = ["20212022", "20222023", "20232024", "20242025", "20252026"]
CURRENT_SEASON = "20252026"
SCHEDULE_SEASONS = HISTORICAL_SEASONS + [CURRENT_SEASON]

# Schedule gameType for the regular season, and the final game states.
REGULAR_SEASON = 2
FINAL_STATES = ["OFF", "FINAL"]
OVERTIME_PERIODS = ["OT", "SO"]

DEFAULT_ROLLING_WINDOW = 10
