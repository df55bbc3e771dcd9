"""Hand-worked cases for the semantic rules, on small made-up tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faceoff.operators import features, games, odds, rolling, stats
from faceoff.schemas import FEATURE_COLUMNS, GAMES, LEGACY_AUDIT_COLUMNS, ODDS, TEAM_GAME_STATS

D = dt.date.fromisoformat

# Made-up games: an earlier season, a home-only and an away-only team, two BOS
# games on one date, a tie and a game without a result.
GAME_ROWS = [
    ("g1", "20232024", D("2024-04-10"), "BOS", "TOR", 2, 1, True, False),
    ("g2", "20242025", D("2024-10-08"), "BOS", "TOR", 4, 3, True, False),
    ("g3", "20242025", D("2024-10-10"), "MTL", "BOS", 5, 2, True, False),
    ("g4", "20242025", D("2024-10-10"), "BOS", "NYR", 3, 3, False, True),
    ("g5", "20242025", D("2024-10-12"), "TOR", "BOS", 1, 6, False, False),
    ("g6", "20242025", D("2024-10-14"), "SEA", "BOS", None, None, None, False),
]

STAT_ROWS = [
    ("20242025_BOS", "BOS", "20242025", None, 16, 12, 100, 90, 0.5625, 0.625, 6.0, 2.0),
    ("20242025_TOR", "TOR", "20242025", None, 4, 10, 80, 95, 0.5, 0.375, 0.0, 0.0),
    ("20242025_SEA", "SEA", "20242025", None, 3, 3, 70, 70, 0.5, 0.5, 1.0, 3.0),
]


@pytest.fixture(scope="module")
def g(spark):
    return spark.createDataFrame(GAME_ROWS, GAMES)


@pytest.fixture(scope="module")
def s(spark):
    return spark.createDataFrame(STAT_ROWS, TEAM_GAME_STATS)


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_rolling_form_excludes_the_whole_current_date(g):
    got = _by(rolling.rolling_team_form(g, window=2, team="BOS"), "game_id")
    want = {
        "g1": (None, None, None, 0),
        "g2": (1.0, 2.0, 1.0, 1),
        "g3": (1.0, 3.0, 2.0, 2),
        "g4": (1.0, 3.0, 2.0, 2),
        "g5": (0.0, 2.5, 4.0, 2),
    }
    assert set(got) == {(k,) for k in want}
    for k, (w, gf, ga, n) in want.items():
        r = got[(k,)]
        assert (r.rolling_win_pct, r.rolling_gf_per_game, r.rolling_ga_per_game) == (w, gf, ga)
        assert r.rolling_games_available == n


def test_rolling_window_below_one_is_an_error(g):
    with pytest.raises(ValueError):
        rolling.rolling_team_form(g, window=0)


def test_rolling_unknown_team_gives_typed_empty_result(g):
    out = rolling.rolling_team_form(g, team="XXX")
    assert out.count() == 0
    assert out.columns[:3] == ["game_id", "team", "perspective"]


def test_season_feature_differences(g, s):
    got = _by(features.team_season_features(g, s), "game_id")
    assert set(got) == {("g1",), ("g2",), ("g3",), ("g4",), ("g5",)}
    want = {"g2": (0.0625, 0.25, None, 2.0, -2.0), "g5": (-0.0625, -0.25, None, -2.0, 2.0)}
    for k, vals in want.items():
        r = got[(k,)]
        assert tuple(r[c] for c in FEATURE_COLUMNS[10:]) == vals
    for k in ["g1", "g3", "g4"]:
        assert all(got[(k,)][c] is None for c in FEATURE_COLUMNS[10:])
    assert got[("g4",)]["home_win"] == 0


def test_null_audit_counts_and_legacy_columns(g, s):
    f = features.team_season_features(g, s)
    got = {r.column_name: r.null_count for r in features.feature_null_audit(f).collect()}
    assert got["home_hdcf_pct"] == 3 and got["away_hdcf_pct"] == 3
    assert got["home_cf_pct"] == 2 and got["away_gf_per_game"] == 2
    assert got["hdcf_pct_diff"] == 5 and got["cf_pct_diff"] == 3
    legacy = {r.column_name for r in features.feature_null_audit(f, LEGACY_AUDIT_COLUMNS).collect()}
    assert legacy == set(got) - {"home_cf_pct", "home_xgf_pct"}


def test_teams_logs_and_counts(g):
    assert [r.team for r in games.all_teams(g).orderBy("team").collect()] == [
        "BOS", "MTL", "NYR", "SEA", "TOR"
    ]
    nyr = games.games_for_team(g, "NYR").collect()
    assert [(r.game_id, r.perspective, r.team_win) for r in nyr] == [("g4", "away", 1)]
    played = _by(stats.games_played(g).where(F.col("season") == "20242025"), "team")
    assert {k[0]: v.games_played for k, v in played.items()} == {"BOS": 4, "TOR": 2, "MTL": 1, "NYR": 1}


def test_bound_team_parameter_is_only_characters(g):
    # Made-up team text that would be harmful if spliced into SQL.
    assert games.games_for_team(g, "BOS' OR '1'='1").count() == 0


def test_lookup_game_exact_match_only(g):
    assert games.lookup_game(g, "g3").collect()[0].home_team == "MTL"
    assert games.lookup_game(g, "G3").count() == 0
    assert games.lookup_game(g, " g3").count() == 0
    assert games.lookup_game(g).collect()[0].game_id == "g1"


def test_consensus_plain_mean_with_null_prices(spark):
    rows = [
        ("g1", "FanDuel", -150, 130, 0.60, 0.435, dt.datetime(2024, 10, 1, 12)),
        ("g1", "Other", None, None, 0.50, None, dt.datetime(2024, 10, 1, 13)),
    ]
    r = odds.consensus_odds(spark.createDataFrame(rows, ODDS)).collect()[0]
    assert abs(r.home_implied_prob - 0.55) < 1e-12
    assert abs(r.away_implied_prob - 0.435) < 1e-12
    assert r.num_bookmakers == 2
    assert odds.consensus_odds(spark.createDataFrame([], ODDS)).count() == 0


def test_latest_odds_tie_breaks_on_prices_and_drops_unkeyed_rows(spark):
    t = dt.datetime(2024, 10, 1, 12)
    rows = [
        ("g1", "B", -110, 100, 0.5, 0.5, t),
        ("g1", "B", -110, 100, 0.5, 0.5, t),
        ("g1", "B", None, 120, 0.6, 0.4, t),
        ("g1", "B", -200, 180, 0.7, 0.3, t - dt.timedelta(hours=1)),
        ("g1", None, -300, 250, 0.8, 0.2, t),
        ("g1", "b", -120, 110, 0.55, 0.45, None),
    ]
    out = odds.latest_odds(spark.createDataFrame(rows, ODDS)).collect()
    assert [(r.bookmaker, r.home_ml, r.away_ml) for r in out] == [("B", -110, 100)]


def test_moneyline_conversion(spark):
    rows = [("g", "B", m, -m if m else None, None, None, None) for m in [-150, 130, 50, -100, 100]]
    rows.append(("g", "B", None, None, None, None, None))
    got = [(r.home_ml, r.home_ml_prob) for r in odds.moneyline_implied_prob(spark.createDataFrame(rows, ODDS)).collect()]
    assert got[0] == (-150, 0.6)
    assert abs(got[1][1] - 100 / 230) < 1e-12
    assert got[2] == (50, None)
    assert got[3] == (-100, 0.5) and got[4] == (100, 0.5)
    assert got[5] == (None, None)


# Days that no history outlasts from 1970 on: each team is one window partition.
ONE_BUCKET = 1_000_000


@pytest.mark.parametrize("window", [1, 2, 4])
@pytest.mark.parametrize("bucket_days", [1, 3, 30])
def test_bucketed_rolling_form_equals_single_partition(g, spark, tables_sf001, window, bucket_days):
    from faceoff.operators.games import team_game_log
    from faceoff.sources.tables import Tables

    cols = ["game_id", "team", "perspective", *rolling.ROLLING_COLUMNS]
    for log in [team_game_log(g), team_game_log(Tables(spark, tables_sf001).games)]:
        split = rolling.with_rolling_form(log, window, bucket_days).select(*cols)
        whole = rolling.with_rolling_form(log, window, ONE_BUCKET).select(*cols)
        assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


@pytest.mark.parametrize("bucket_days", [1, 5, 40])
def test_bucketed_rest_days_equal_single_partition(spark, tables_sf001, bucket_days):
    from faceoff.sources.tables import Tables

    gm = Tables(spark, tables_sf001).games
    split = rolling.days_since_last_game(gm, bucket_days)
    whole = rolling.days_since_last_game(gm, ONE_BUCKET)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


@pytest.mark.parametrize("bucket_days", [1, 2, 7, 60])
def test_bucketed_win_streaks_equal_single_partition(spark, tables_sf001, bucket_days):
    from faceoff.sources.tables import Tables

    gm = Tables(spark, tables_sf001).games
    split = rolling.team_win_streaks(gm, bucket_days)
    whole = rolling.team_win_streaks(gm, ONE_BUCKET)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


def test_win_streak_across_buckets(spark):
    # Made-up season: W W L W W W W L W, one game a day, buckets of two days.
    wins = [1, 1, 0, 1, 1, 1, 1, 0, 1]
    rows = [
        (f"x{i}", "s", dt.date(2024, 1, 1) + dt.timedelta(days=i), "AAA", "BBB", 1 + w, 1, bool(w), False)
        for i, w in enumerate(wins)
    ]
    gm = spark.createDataFrame(rows, GAMES)
    got = {r.team: r for r in rolling.team_win_streaks(gm, 2).collect()}
    assert got["AAA"].longest_win_streak == 4 and got["AAA"].wins == 7
    assert got["BBB"].longest_win_streak == 1 and got["BBB"].wins == 2


def test_parameterized_scan_binds_values(spark, tables_small):
    from faceoff import jobs

    tricky = jobs.parameterized_scan(spark, tables_small, params={"season": "20242025' OR '1'='1"})
    assert tricky.count() == 0
    one = jobs.parameterized_scan(
        spark, tables_small, "SELECT count(*) AS n FROM {odds} WHERE bookmaker = :b", {"b": "Ridgeway Sports"}
    )
    assert one.collect()[0].n > 0


def test_utc_conversions_ignore_the_session_zone(spark):
    from faceoff.functions.columns import utc_instant, utc_wall_clock

    old = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.sql(
                "SELECT timestamp_ntz'2024-03-10 02:30:00.123456' AS c "
                "UNION ALL SELECT timestamp_ntz'1969-12-31 23:59:59.5'"
            )
            rows = df.select(
                F.unix_micros(utc_instant("c")).alias("m"),
                (utc_wall_clock(utc_instant("c")) == F.col("c")).alias("same"),
            ).collect()
            seen.append([(r.m, r.same) for r in rows])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert seen[0] == seen[1] == seen[2] == [(1710037800123456, True), (-500000, True)]


def test_probabilities_on_a_band_edge_belong_to_the_band_above(spark):
    shares = [0.15, 0.35, 0.6, 0.7, 0.1499, 0.0, 1.0]
    gm = [(f"g{i}", "s", dt.date(2024, 1, 9), "AAA", "BBB", 2, 1, True, False) for i in range(len(shares))]
    quotes = [(f"g{i}", "B", None, None, p, 1 - p, dt.datetime(2024, 1, 8)) for i, p in enumerate(shares)]
    got = odds.favourite_longshot_bias(spark.createDataFrame(gm, GAMES), spark.createDataFrame(quotes, ODDS)).collect()
    assert {round(r.band_low, 9): r.games for r in got} == {0.15: 1, 0.35: 1, 0.6: 1, 0.7: 1, 0.1: 1, 0.0: 1, 1.0: 1}


def test_closing_consensus_worked_by_hand(spark):
    day = dt.date(2024, 1, 9)
    gm = [("g1", "s", day, "AAA", "BBB", 2, 1, True, False), ("g2", "s", day, "CCC", "DDD", None, None, None, None)]
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    quotes = [
        ("g1", "A", None, None, 0.5, 0.6, at(7, 1)), ("g1", "A", None, None, 0.6, 0.5, at(8, 23)),
        ("g1", "A", None, None, 0.8, 0.3, at(8, 23)), ("g1", "A", None, None, 0.1, 0.9, at(9, 0)),
        ("g1", "B", None, None, 0.4, 0.7, at(6, 5)), ("g1", "C", None, None, 0.9, 0.2, at(9, 12)),
        ("g1", None, None, None, 0.9, 0.2, at(8, 1)), ("g2", "A", None, None, 0.5, 0.6, at(7, 1)),
    ]
    games_df, odds_df = spark.createDataFrame(gm, GAMES), spark.createDataFrame(quotes, ODDS)
    (row,) = odds.closing_consensus_odds(games_df, odds_df).collect()
    # A closes at the mean of its two quotes of 23:00, 0.7; B at 0.4; C only quoted on game day.
    assert row.game_id == "g1" and row.num_bookmakers == 2
    assert row.closing_home_prob == pytest.approx(0.55) and row.closing_away_prob == pytest.approx(0.55)
    gaps = {r.bookmaker: r.mean_gap for r in odds.closing_line_value(games_df, odds_df).collect()}
    assert gaps == {"A": pytest.approx(-0.05), "B": pytest.approx(-0.15)}


def test_team_codes_are_repaired_unless_taken(spark):
    directory = spark.createDataFrame([("KLX",), ("ABC",), ("A-BC",), ("XYZ",), ("QRS",)], "abbr string")
    row = lambda team, season: (f"{season}_{team}", team, season, None, 1, 1, 1, 1, 0.5, 0.5, 1.0, 1.0)
    table = spark.createDataFrame([
        row("K.LX", "s1"), row("KLX", "s2"), row("k-lx", "s2"), row("a.bc", "s1"), row("XYZ", "s1"),
        row("...", "s1"), row("q.rs", "s3"), row("q_rs", "s3"),
    ], TEAM_GAME_STATS)
    result = stats.reconcile_team_codes(table, directory)
    got = {(r.source_team, r.season): (r.team, r.game_id, r.status) for r in result.collect()}
    assert got == {
        ("K.LX", "s1"): ("KLX", "s1_KLX", "repaired"), ("KLX", "s2"): ("KLX", "s2_KLX", "same"),
        ("k-lx", "s2"): ("k-lx", "s2_k-lx", "conflict"), ("a.bc", "s1"): ("a.bc", "s1_a.bc", "unmatched"),
        ("XYZ", "s1"): ("XYZ", "s1_XYZ", "same"), ("...", "s1"): ("...", "s1_...", "unmatched"),
        ("q.rs", "s3"): ("q.rs", "s3_q.rs", "conflict"), ("q_rs", "s3"): ("q_rs", "s3_q_rs", "conflict"),
    }
    again = stats.reconcile_team_codes(result.drop("source_team", "status"), directory)
    assert again.where("status = 'repaired'").count() == 0


def test_arbitrage_windows_match_a_minute_by_minute_reading(spark):
    import random

    rng, t0 = random.Random(3), dt.datetime(2024, 1, 1)
    lines = [-150, -110, 105, 120, 150, None, 50]
    quotes = [
        (f"g{rng.randrange(3)}", f"B{rng.randrange(4)}", rng.choice(lines), rng.choice(lines), 0.5, 0.5,
         t0 + dt.timedelta(minutes=rng.randrange(600)))
        for _ in range(400)
    ]
    prob = lambda m: None if m is None or abs(m) < 100 else (-m / (100 - m) if m < 0 else 100 / (m + 100))
    kept = {}
    for game, book, home, away, *_, at in quotes:
        low = lambda v: (v is not None, v or 0)
        key = (game, book, int((at - t0).total_seconds()) // 60)
        if key not in kept or (low(home), low(away)) > tuple(map(low, kept[key])):
            kept[key] = (home, away)
    expected = set()
    for game in ("g0", "g1", "g2"):
        begin, least = None, None
        for minute in range(720):
            standing = []
            for book in ("B0", "B1", "B2", "B3"):
                last = max((m for g, b, m in kept if (g, b) == (game, book) and m <= minute), default=None)
                if last is not None and minute < last + 60:
                    standing.append(kept[game, book, last])
            sides = [[p for q in standing if (p := prob(q[i])) is not None] for i in (0, 1)]
            total = min(sides[0]) + min(sides[1]) if all(sides) else 9
            if total < 1 - 1e-9:
                begin, least = (minute, total) if begin is None else (begin, min(least, total))
            elif begin is not None:
                expected.add((game, begin, minute, round(least, 9)))
                begin = None
    minutes = lambda t: int((t - t0).total_seconds()) // 60
    got = odds.arbitrage_windows(spark.createDataFrame(quotes + quotes[:50], ODDS)).collect()
    assert {(r.game_id, minutes(r.window_start), minutes(r.window_end), round(r.lowest_total, 9)) for r in got} == expected
    assert len(got) == len(expected) > 10
