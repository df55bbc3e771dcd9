"""Runnable jobs: each takes a session and a folder of `<table>.parquet` inputs.

Each job reads the tables it needs with their declared schemas and returns a
lazy DataFrame; nothing runs until the caller acts on it. Jobs that write
tables work in a fresh folder under spark.checkpoint.dir and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faceoff.operators import features, forecasts, games, model, normalize, odds, quality, ratings, records
from faceoff.operators import pregame, quote_times, rolling, stats, strength
from faceoff.plans import daily_coverage, ingest, landing
from faceoff.plans.store import TableStore, delete_games, insert_checked, upsert_rows
from faceoff.schemas import HISTORICAL_SEASONS, SCHEDULE_SEASONS, STORED_TABLES, TABLE_KEYS
from faceoff.session import checkpoint_root, fresh_dir, materialize
from faceoff.sources import coverage, directory, schedules, summaries
from faceoff.sources.sql import parameterized_scan as run_sql
from faceoff.sources.tables import Tables, table_path


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- games views


def completed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games with a result, home_win as 1 / 0."""
    return games.completed_games(_t(spark, tables_dir).games)


def team_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's completed games from its own side."""
    return games.team_game_log(_t(spark, tables_dir).games)


def games_for_team(spark: SparkSession, tables_dir: str, team: str | None = None) -> DataFrame:
    """One team's completed games; default team: home team of the smallest game_id."""
    return games.games_for_team(_t(spark, tables_dir).games, team)


def lookup_game(spark: SparkSession, tables_dir: str, game_id: str | None = None) -> DataFrame:
    """The stored game with a given id; default: the smallest game_id."""
    return games.lookup_game(_t(spark, tables_dir).games, game_id)


def all_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct team code on either side of any stored game."""
    return games.all_teams(_t(spark, tables_dir).games)


# Completed games of one season, with the season bound as a parameter.
SEASON_GAMES_SQL = """
SELECT game_id, season, date, home_team, away_team, home_score, away_score,
       CAST(home_win AS INT) AS home_win, went_to_ot
FROM {games}
WHERE season = :season AND home_win IS NOT NULL
"""


def parameterized_scan(
    spark: SparkSession,
    tables_dir: str,
    sql: str = SEASON_GAMES_SQL,
    params: dict | None = None,
) -> DataFrame:
    """SQL over the stored tables with named bind parameters (default: one season's games).

    Tables are referenced as {games}, {team_game_stats}, {odds} and
    {market_odds}; parameter values are bound, never spliced into the text.
    """
    t = _t(spark, tables_dir)
    tables = {n: getattr(t, n) for n in STORED_TABLES}
    return run_sql(spark, sql, params or {"season": "20242025"}, **tables)


# ---------------------------------------------------------------- team-season stats


def team_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored team-season stats with the high-danger share."""
    return stats.team_stats(_t(spark, tables_dir).team_game_stats)


def home_away_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed games per season, team and side."""
    return stats.home_away_counts(_t(spark, tables_dir).games)


def games_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed games per season and team, home, away and total."""
    return stats.games_played(_t(spark, tables_dir).games)


def stats_with_games_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stats rows with the number of loaded completed games."""
    t = _t(spark, tables_dir)
    return stats.stats_with_games_played(t.team_game_stats, t.games)


def per_game_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season goals per loaded completed game."""
    t = _t(spark, tables_dir)
    return stats.per_game_rates(t.team_game_stats, t.games)


# ---------------------------------------------------------------- season features


def matchup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed games with home and away season metrics."""
    t = _t(spark, tables_dir)
    return features.matchup_join(t.games, t.team_game_stats)


def matchup_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-minus-away season metric differences."""
    t = _t(spark, tables_dir)
    return features.matchup_diffs(t.games, t.team_game_stats)


def team_season_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per completed game with fifteen season features."""
    t = _t(spark, tables_dir)
    return features.team_season_features(t.games, t.team_game_stats)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """game_id and the fifteen features in fixed order."""
    t = _t(spark, tables_dir)
    return features.feature_matrix(t.games, t.team_game_stats)


def feature_null_audit(
    spark: SparkSession, tables_dir: str, columns: list[str] | None = None
) -> DataFrame:
    """Null counts of the season-feature columns that have any."""
    t = _t(spark, tables_dir)
    return features.feature_null_audit(
        features.team_season_features(t.games, t.team_game_stats), columns
    )


def game_features_with_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-feature differences beside the bookmaker consensus per game."""
    t = _t(spark, tables_dir)
    return features.game_features_with_odds(
        features.team_season_features(t.games, t.team_game_stats), odds.consensus_odds(t.odds)
    )


# ---------------------------------------------------------------- rolling form


def rolling_team_form(
    spark: SparkSession, tables_dir: str, window: int = 10, team: str | None = None
) -> DataFrame:
    """Rolling form over each team's last `window` games on earlier dates."""
    return rolling.rolling_team_form(_t(spark, tables_dir).games, window, team)


def matchup_rolling_form(spark: SparkSession, tables_dir: str, window: int = 10) -> DataFrame:
    """Home and away rolling form per completed game."""
    return rolling.matchup_rolling_form(_t(spark, tables_dir).games, window)


def days_since_last_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rest days before each team game."""
    return rolling.days_since_last_game(_t(spark, tables_dir).games)


def team_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest win streak per team and season."""
    return rolling.team_win_streaks(_t(spark, tables_dir).games)


# ---------------------------------------------------------------- records


def team_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and season: games, wins, losses, overtime, goals."""
    return records.team_season_records(_t(spark, tables_dir).games)


def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings and wins per pair of teams."""
    return records.head_to_head_records(_t(spark, tables_dir).games)


def season_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: home-win and overtime rates, mean total goals."""
    return records.season_outcome_rates(_t(spark, tables_dir).games)


def rest_advantage_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home results split by back-to-back games on either side."""
    return records.rest_advantage_outcomes(_t(spark, tables_dir).games)


def season_goal_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares team ratings and home edge per season."""
    checkpoint_root(spark)
    return ratings.season_goal_ratings(_t(spark, tables_dir).games)


def home_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-win probability from rolling form, trained on earlier seasons."""
    return model.home_win_model(_t(spark, tables_dir).games)


def team_form_vs_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling-form model against the bookmaker consensus, log loss per season."""
    t = _t(spark, tables_dir)
    return model.team_form_vs_market(t.games, odds.consensus_odds(t.odds))


# ---------------------------------------------------------------- odds


def consensus_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game bookmaker consensus."""
    return odds.consensus_odds(_t(spark, tables_dir).odds)


def market_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game prediction-market consensus."""
    return odds.market_consensus(_t(spark, tables_dir).market_odds)


def book_vs_market_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookmaker against market consensus per game."""
    t = _t(spark, tables_dir)
    return odds.book_vs_market_gap(t.odds, t.market_odds)


def latest_odds_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest quote per game and bookmaker, not written anywhere."""
    return odds.latest_odds(_t(spark, tables_dir).odds)


def dedup_odds_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct quotes with their delivery counts."""
    return odds.dedup_odds_quotes(_t(spark, tables_dir).odds)


def moneyline_implied_prob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moneylines as implied probabilities and overround."""
    return odds.moneyline_implied_prob(_t(spark, tables_dir).odds)


def closing_consensus_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus of the last pre-game-day quotes per completed game."""
    t = _t(spark, tables_dir)
    return odds.closing_consensus_odds(t.games, t.odds)


def bookmaker_accuracy_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score and log loss of each bookmaker's closing line per season."""
    t = _t(spark, tables_dir)
    return odds.bookmaker_accuracy_by_season(t.games, t.odds)


def market_vs_book_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, bookmaker against prediction-market consensus accuracy."""
    t = _t(spark, tables_dir)
    return odds.market_vs_book_accuracy(t.games, t.odds, t.market_odds)


def closing_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bookmaker, opening home probability against the closing consensus."""
    t = _t(spark, tables_dir)
    return odds.closing_line_value(t.games, t.odds)


def favourite_longshot_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realised home-win rate against the consensus, per probability band."""
    t = _t(spark, tables_dir)
    return odds.favourite_longshot_bias(t.games, t.odds)


def odds_line_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing home probability per game and bookmaker."""
    return odds.odds_line_movement(_t(spark, tables_dir).odds)


def bookmaker_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreement among bookmakers' latest home probabilities."""
    return odds.bookmaker_spread(_t(spark, tables_dir).odds)


def orphan_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes for game ids that match no stored game."""
    t = _t(spark, tables_dir)
    return odds.orphan_odds(t.odds, t.games)


def games_without_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed games that no bookmaker quoted."""
    t = _t(spark, tables_dir)
    return odds.games_without_odds(t.games, t.odds)


def bookmaker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bookmaker and season coverage and margin."""
    t = _t(spark, tables_dir)
    return odds.bookmaker_coverage(t.odds, t.games)


def median_consensus_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median consensus per game."""
    return odds.median_consensus_odds(_t(spark, tables_dir).odds)


def approx_games_quoted_per_bookmaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch count of games per bookmaker."""
    return odds.approx_games_quoted_per_bookmaker(_t(spark, tables_dir).odds)


def overround_quantiles_by_bookmaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate margin percentiles per bookmaker."""
    return odds.overround_quantiles_by_bookmaker(_t(spark, tables_dir).odds)


def consensus_accuracy_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score and log loss of the consensus per season."""
    t = _t(spark, tables_dir)
    return odds.consensus_accuracy_by_season(t.games, t.odds)


# ---------------------------------------------------------------- quality


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts describing the loaded tables."""
    t = _t(spark, tables_dir)
    return quality.load_summary(t.games, t.team_game_stats, t.odds)


def stats_team_code_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team codes present on one side only, per season."""
    t = _t(spark, tables_dir)
    return quality.stats_team_code_mismatches(t.games, t.team_game_stats)


def duplicate_team_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-seasons with more than one stats row."""
    return quality.duplicate_team_season_stats(_t(spark, tables_dir).team_game_stats)


# ---------------------------------------------------------------- raw inputs


def scan_schedule_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per game element of the landed schedules."""
    return schedules.scan_schedule_json(_t(spark, tables_dir).schedules)


def scan_team_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team codes in directory order."""
    return directory.scan_team_directory(_t(spark, tables_dir).team_directory)


def scan_team_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed team-summary lines as text."""
    return summaries.scan_team_summary_csv(_t(spark, tables_dir).team_summaries)


def final_regular_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule elements of final regular-season games."""
    return normalize.final_regular_games(scan_schedule_json(spark, tables_dir))


def dedup_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One schedule copy per request season and game id."""
    t = _t(spark, tables_dir)
    return normalize.dedup_games(final_regular_games(spark, tables_dir), t.team_directory)


def normalize_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated schedule games mapped to the games schema."""
    return normalize.normalize_games(dedup_games(spark, tables_dir))


def all_situation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary lines for the all-situations split."""
    return summaries.all_situation_rows(_t(spark, tables_dir).team_summaries)


def normalize_team_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-situation summary lines mapped to team_game_stats rows."""
    return normalize.normalize_team_stats(all_situation_rows(spark, tables_dir))


def schedule_copy_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular-season games whose schedule copies disagree."""
    return quality.schedule_copy_conflicts(scan_schedule_json(spark, tables_dir))


def late_odds_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bookmaker, quotes taken at or after the scheduled start."""
    t = _t(spark, tables_dir)
    return odds.late_odds_quotes(t.odds, schedules.scan_schedule_json(t.schedules, with_start_time=True))


def consensus_by_hours_to_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quoted home probability by whole hours before the scheduled start, per season."""
    t = _t(spark, tables_dir)
    return odds.consensus_by_hours_to_start(
        t.games, t.odds, schedules.scan_schedule_json(t.schedules, with_start_time=True)
    )


def source_coverage(
    spark: SparkSession, tables_dir: str, seasons: list[str] | None = None
) -> DataFrame:
    """Expected landed inputs that are missing or unreadable."""
    t = _t(spark, tables_dir)
    return coverage.source_coverage(t.team_directory, t.schedules, t.team_summaries, seasons)


def upsert_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games a load of the landed schedules would insert or change."""
    return ingest.upsert_change_report(_t(spark, tables_dir).games, normalize_games(spark, tables_dir))


# ---------------------------------------------------------------- writing jobs


def _store(spark: SparkSession, tables_dir: str, label: str, tables: list[str]) -> TableStore:
    """A fresh store whose listed tables start as the given input tables."""
    return TableStore(
        spark, fresh_dir(spark, label), {n: table_path(tables_dir, n) for n in tables}
    )


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the four stored tables where absent; report rows per table."""
    store = _store(spark, tables_dir, "create_tables", ["games", "team_game_stats"])
    return store.create_tables()


def upsert_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all normalized schedule games into the given games; the new table."""
    store = _store(spark, tables_dir, "upsert_games", ["games"])
    batch = normalize_games(spark, tables_dir)
    store.write("games", upsert_rows(store.read("games"), batch, TABLE_KEYS["games"]))
    return store.read("games")


def upsert_team_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all normalized summary rows into the given team_game_stats; the new table."""
    store = _store(spark, tables_dir, "upsert_team_stats", ["team_game_stats"])
    batch = normalize_team_stats(spark, tables_dir)
    store.write(
        "team_game_stats",
        upsert_rows(store.read("team_game_stats"), batch, TABLE_KEYS["team_game_stats"]),
    )
    return store.read("team_game_stats")


def ingest_games(
    spark: SparkSession, tables_dir: str, seasons: list[str] | None = None
) -> DataFrame:
    """Load landed schedules into the given games table; the new table."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir, "ingest_games", ["games"])
    ingest.ingest_games(store, t.schedules, t.team_directory, seasons or SCHEDULE_SEASONS)
    return store.read("games")


def ingest_team_stats(
    spark: SparkSession, tables_dir: str, seasons: list[str] | None = None
) -> DataFrame:
    """Load landed team summaries into the given team_game_stats; the new table."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir, "ingest_team_stats", ["team_game_stats"])
    ingest.ingest_team_stats(store, t.team_summaries, seasons or HISTORICAL_SEASONS)
    return store.read("team_game_stats")


def run_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create tables, load summaries then schedules; rows per table and season."""
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir, "run_ingestion", ["games", "team_game_stats"])
    return ingest.run_ingestion(store, t.team_directory, t.schedules, t.team_summaries)


def delete_by_game(
    spark: SparkSession, tables_dir: str, game_ids: list[str] | None = None
) -> DataFrame:
    """Delete the given game ids from all four tables; rows deleted and left per table.

    Default ids: every game of season 20212022.
    """
    t = _t(spark, tables_dir)
    store = _store(spark, tables_dir, "delete_by_game", STORED_TABLES)
    if game_ids is None:
        ids = t.games.where(F.col("season") == "20212022").select("game_id")
    else:
        ids = spark.createDataFrame([(g,) for g in game_ids], "game_id string")
    before = {n: store.read(n) for n in STORED_TABLES}
    for n in STORED_TABLES:
        delete_games(store, n, ids)
    parts = []
    for n in STORED_TABLES:
        tagged = before[n].select(F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
            store.read(n).select(F.lit(0).alias("_before"), F.lit(1).alias("_after"))
        )
        parts.append(
            tagged.agg(
                (F.sum("_before") - F.sum("_after")).cast("bigint").alias("rows_deleted"),
                F.sum("_after").cast("bigint").alias("rows_left"),
            ).select(
                F.lit(n).alias("table_name"),
                F.coalesce("rows_deleted", F.lit(0)).alias("rows_deleted"),
                F.coalesce("rows_left", F.lit(0)).alias("rows_left"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _insert_checked(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    store = TableStore(spark, fresh_dir(spark, f"insert_checked_{table}"))
    store.create_tables([table])
    return insert_checked(store, table, getattr(_t(spark, tables_dir), table))


def insert_checked_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the normalized schedule games against the given games table.

    Every violation is reported and, when there is any, nothing is appended.
    """
    store = _store(spark, tables_dir, "insert_checked_games", ["games"])
    return insert_checked(store, "games", normalize_games(spark, tables_dir))


def insert_checked_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the odds rows against an empty odds table; violations, appended when none."""
    return _insert_checked(spark, tables_dir, "odds")


def insert_checked_market_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the market rows against an empty market_odds table; violations, appended when none."""
    return _insert_checked(spark, tables_dir, "market_odds")


def latest_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest quote per game and bookmaker as the odds table; the table read back."""
    store = TableStore(spark, fresh_dir(spark, "latest_odds"))
    store.write("odds", odds.latest_odds(_t(spark, tables_dir).odds))
    return store.read("odds")


def latest_market_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest prediction-market quote per game and source; the table read back."""
    store = TableStore(spark, fresh_dir(spark, "latest_market_odds"))
    store.write("market_odds", odds.latest_market_odds(_t(spark, tables_dir).market_odds))
    return store.read("market_odds")


def value_bet_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns of backing sides that prediction markets rate higher than a bookmaker's price."""
    t = _t(spark, tables_dir)
    return odds.value_bet_backtest(t.games, t.odds, t.market_odds)


def league_goal_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares team ratings and home edge per league and season."""
    t = _t(spark, tables_dir)
    return ratings.league_goal_ratings(t.games, t.team_directory)


def load_landing_folder(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Load landed files into the lasting store at `store_dir`; rows, inserts and updates per season."""
    return landing.load_landing_folder(TableStore(spark, store_dir), landing_dir)


def reconcile_team_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write team statistics under the directory's codes; every row with what became of its code."""
    t = _t(spark, tables_dir)
    result = materialize(stats.reconcile_team_codes(t.team_game_stats, t.team_directory), "team-codes")
    TableStore(spark, fresh_dir(spark, "reconcile_team_codes")).write("team_game_stats", result)
    return result


def arbitrage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time spans in which backing both sides at the best prices would have paid for sure."""
    return odds.arbitrage_windows(_t(spark, tables_dir).odds)


# ---------------------------------------------------------------- forecasts


def season_title_odds(spark: SparkSession, tables_dir: str, season: str = "20252026") -> DataFrame:
    """Expected wins and title chances of every team in the running season."""
    t = _t(spark, tables_dir)
    rows = schedules.scan_schedule_json(t.schedules)
    return forecasts.season_title_odds(t.games, rows, t.team_directory, t.odds, season)


def upcoming_game_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, learned home-win probability and consensus of every game still to play."""
    t = _t(spark, tables_dir)
    return forecasts.upcoming_game_forecasts(t.games, schedules.scan_schedule_json(t.schedules), t.odds)


def calibrated_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bookmakers' consensus corrected for its bias in earlier seasons."""
    t = _t(spark, tables_dir)
    return forecasts.calibrated_consensus(t.games, t.odds)


# ---------------------------------------------------------------- strength and timing


def team_elo_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's Elo rating before and after each completed game."""
    return strength.team_elo_history(_t(spark, tables_dir).games)


def win_network_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's teams scored by whom they beat."""
    return strength.win_network_scores(_t(spark, tables_dir).games)


def market_price_at_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bookmaker quote beside the market price that stood at that moment."""
    t = _t(spark, tables_dir)
    return quote_times.market_price_at_quote(t.odds, t.market_odds)


def quote_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments in which several bookmakers repriced one game."""
    return quote_times.quote_bursts(_t(spark, tables_dir).odds)


def rolling_games_quoted(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Distinct games each bookmaker quoted over the last `days` days, from stored daily summaries."""
    store = daily_coverage.coverage_store(spark, fresh_dir(spark, "quoted-games"))
    daily_coverage.add_quotes(store, _t(spark, tables_dir).odds)
    return daily_coverage.rolling_games_quoted(store, days)


def pregame_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What was known before each completed game, written by season for training jobs; the table read back."""
    t = _t(spark, tables_dir)
    table = pregame.pregame_feature_table(t.games, t.team_game_stats, t.team_directory, t.odds, t.market_odds)
    out_dir = out_dir or fresh_dir(spark, "pregame-features")
    table.write.partitionBy("season").mode("overwrite").parquet(out_dir)
    return spark.read.schema(table.schema).parquet(out_dir).select(*table.columns)
