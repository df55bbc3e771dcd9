"""What was known before each game: the table that win-probability models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.functions.columns import share
from faceoff.operators.games import completed_games
from faceoff.operators.odds import latest_market_odds, latest_odds
from faceoff.operators.rolling import ROLLING_COLUMNS, days_since_last_game, matchup_rolling_form
from faceoff.operators.stats import reconcile_team_codes
from faceoff.session import materialize

LAST_SEASON = ["cf_pct", "xgf_pct", "hdcf_pct"]
SIDE_COLUMNS = [*ROLLING_COLUMNS, "rest_days", *[f"last_season_{c}" for c in LAST_SEASON]]


def season_after(season: str) -> F.Column:
    """The season that follows, such as 20242025 after 20232024; null for other text."""
    years = [(F.substring(season, at, 4).try_cast("int") + 1).cast("string") for at in (1, 5)]
    return F.when(F.length(season) == 8, F.concat(*years))


def last_season_metrics(stats: DataFrame, directory: DataFrame) -> DataFrame:
    """(season, team, last_season_...): each team's shares of the season before, under the directory's codes."""
    rows = reconcile_team_codes(stats, directory).withColumn("hdcf_pct", share("hdcf", "hdca"))
    last = F.max_by(F.struct(*LAST_SEASON), "game_id")
    return (
        rows.groupBy("season", "team").agg(last.alias("m"))
        .select(season_after("season").alias("season"), "team", *[F.col(f"m.{c}").alias(f"last_season_{c}") for c in LAST_SEASON])
        .where("season is not null")
    )


def closing_share(games: DataFrame, latest, quotes: DataFrame, home: str, away: str, name: str) -> DataFrame:
    """(game_id, name): mean margin-free home probability of the last quotes from before each game's date."""
    dates = completed_games(games).select("game_id", "date")
    early = quotes.join(dates, "game_id").where(F.col("fetched_at") < F.col("date").cast("timestamp_ntz"))
    total = F.col(home) + F.col(away)
    return latest(early).where(total > 0).groupBy("game_id").agg(F.avg(F.col(home) / total).alias(name))


def pregame_feature_table(
    games: DataFrame, stats: DataFrame, directory: DataFrame, odds: DataFrame, market_odds: DataFrame
) -> DataFrame:
    """One row per completed game: both teams' form, rest and last season, the odds, and who won.

    Everything but home_win was known before the game's date. Missing values are
    null, and no game is lost.
    """
    form = matchup_rolling_form(games)
    rest = days_since_last_game(games).groupBy("game_id").agg(
        *[F.max(F.when(F.col("perspective") == side, F.col("rest_days"))).alias(f"{side}_rest_days") for side in ("home", "away")]
    )
    out = form.join(rest, "game_id", "left")
    past = materialize(last_season_metrics(stats, directory), "last-season")
    for side in ("home", "away"):
        own = past.select("season", F.col("team").alias(f"{side}_team"), *[F.col(f"last_season_{c}").alias(f"{side}_last_season_{c}") for c in LAST_SEASON])
        out = out.join(own, ["season", f"{side}_team"], "left")
    book = closing_share(games, latest_odds, odds, "home_implied_prob", "away_implied_prob", "book_home_prob")
    market = closing_share(games, latest_market_odds, market_odds, "home_prob", "away_prob", "market_home_prob")
    return out.join(book, "game_id", "left").join(market, "game_id", "left").select(
        "game_id", "season", "date", "home_team", "away_team", "home_win",
        *[f"{side}_{c}" for side in ("home", "away") for c in SIDE_COLUMNS], "book_home_prob", "market_home_prob",
    )
