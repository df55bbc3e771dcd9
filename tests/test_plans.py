"""Physical plans: no Python evaluation anywhere, and the expected exchanges."""

import contextlib
import io

import pytest

from faceoff import jobs

READ_ONLY_JOBS = [
    "completed_games", "team_game_log", "games_for_team", "lookup_game", "all_teams",
    "team_stats", "home_away_counts", "games_played", "stats_with_games_played",
    "per_game_rates", "matchup_join", "matchup_diffs", "team_season_features",
    "feature_matrix", "feature_null_audit", "game_features_with_odds", "rolling_team_form",
    "matchup_rolling_form", "days_since_last_game", "team_win_streaks",
    "team_season_records", "head_to_head_records", "season_outcome_rates",
    "rest_advantage_outcomes", "consensus_odds", "market_consensus", "book_vs_market_gap",
    "latest_odds_view", "dedup_odds_quotes", "moneyline_implied_prob",
    "closing_consensus_odds", "odds_line_movement", "bookmaker_spread", "orphan_odds",
    "games_without_odds", "bookmaker_coverage", "median_consensus_odds",
    "approx_games_quoted_per_bookmaker", "overround_quantiles_by_bookmaker",
    "consensus_accuracy_by_season", "bookmaker_accuracy_by_season",
    "market_vs_book_accuracy", "closing_line_value", "consensus_by_hours_to_start", "favourite_longshot_bias",
    "load_summary", "stats_team_code_mismatches",
    "duplicate_team_season_stats", "scan_schedule_json", "scan_team_directory",
    "scan_team_summary_csv", "final_regular_games", "dedup_games", "normalize_games",
    "all_situation_rows", "normalize_team_stats", "schedule_copy_conflicts",
    "late_odds_quotes", "source_coverage", "upsert_change_report", "parameterized_scan",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation_in_plan(spark, tables_small, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_small))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_rolling_form_reads_the_games_for_rows_and_for_tails_only(spark, tables_small):
    plan = jobs.rolling_team_form(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan


def test_filters_and_columns_reach_the_scan(spark, tables_small):
    plan = plan_text(jobs.completed_games(spark, tables_small))
    assert "PushedFilters: [IsNotNull(home_win)]" in plan
    plan = plan_text(jobs.consensus_odds(spark, tables_small))
    assert "ReadSchema: struct<game_id:string,bookmaker:string,home_implied_prob:double,away_implied_prob:double>" in plan


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_reductions_do_not_hold_every_quote_in_memory(spark, tables_sf001):
    for name in ("odds_line_movement", "closing_consensus_odds", "bookmaker_accuracy_by_season", "closing_line_value"):
        assert "SortAggregate" not in plan_of(getattr(jobs, name)(spark, tables_sf001)), name
    # A plan lists its last step first, so nothing is counted before quotes are dealt out.
    assert "HashAggregate" not in plan_of(jobs.dedup_odds_quotes(spark, tables_sf001)).split("REPARTITION_BY_COL")[1]


def test_steps_within_games_shuffle_the_quotes_once(spark, tables_sf001):
    for name in ("quote_bursts", "arbitrage_windows"):
        assert plan_of(getattr(jobs, name)(spark, tables_sf001)).count("Exchange") == 1, name
