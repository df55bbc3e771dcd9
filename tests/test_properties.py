"""Properties over generated game tables (all made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faceoff.operators import features, rolling
from faceoff.plans.store import upsert_rows
from faceoff.schemas import FEATURE_COLUMNS, GAMES, TEAM_GAME_STATS

TEAMS = ["AAA", "BBB", "CCC", "DDD"]
START = dt.date(2024, 10, 1)

game_rows = st.lists(
    st.tuples(
        st.integers(0, 12),  # day offset: repeats put several games on one date
        st.sampled_from(TEAMS),
        st.sampled_from(TEAMS),
        st.one_of(st.none(), st.integers(0, 6)),
        st.integers(0, 6),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _games(spark, rows):
    out = []
    for i, (day, home, away, hs, aws) in enumerate(rows):
        win = None if hs is None else hs > aws
        out.append((f"g{i:03d}", "20242025", START + dt.timedelta(days=day), home, away, hs, aws, win, False))
    return spark.createDataFrame(out, GAMES)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=game_rows, extra=game_rows)
def test_upserting_twice_equals_once(spark, rows, extra):
    target = _games(spark, rows)
    batch = _games(spark, extra).withColumn("game_id", F.concat(F.lit("x"), F.col("game_id")))
    batch = batch.unionByName(_games(spark, extra[:1]))
    once = upsert_rows(target, batch, ["game_id"])
    assert _rows(upsert_rows(once, batch, ["game_id"])) == _rows(once)


@SETTINGS
@given(rows=game_rows)
def test_swapping_sides_negates_differences(spark, rows):
    games = _games(spark, rows)
    stats = spark.createDataFrame(
        [(f"20242025_{t}", t, "20242025", None, 10 + i, 8 + i, 100, 90, 0.4 + i / 10, 0.5 - i / 20, 3.0 + i, 2.0)
         for i, t in enumerate(TEAMS)],
        TEAM_GAME_STATS,
    )
    swapped = games.select(
        "game_id", "season", "date",
        F.col("away_team").alias("home_team"), F.col("home_team").alias("away_team"),
        F.col("away_score").alias("home_score"), F.col("home_score").alias("away_score"),
        "home_win", "went_to_ot",
    )
    diffs = FEATURE_COLUMNS[10:]
    a = {r.game_id: r for r in features.matchup_diffs(games, stats).collect()}
    b = {r.game_id: r for r in features.matchup_diffs(swapped, stats).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in diffs:
            assert (a[k][c] is None and b[k][c] is None) or abs(a[k][c] + b[k][c]) < 1e-12


@SETTINGS
@given(rows=game_rows, pick=st.integers(0, 24), new_score=st.integers(0, 9))
def test_changing_a_game_leaves_earlier_form_alone(spark, rows, pick, new_score):
    pick = pick % len(rows)
    changed = list(rows)
    day, home, away, hs, aws = changed[pick]
    changed[pick] = (day, home, away, new_score, aws)
    before = rolling.rolling_team_form(_games(spark, rows), window=3)
    after = rolling.rolling_team_form(_games(spark, changed), window=3)
    cutoff = START + dt.timedelta(days=day)
    others = _games(spark, rows).where(F.col("game_id") != f"g{pick:03d}").select("game_id", "date")

    def on_or_before(df):
        return _rows(df.join(others, "game_id").where(F.col("date") <= cutoff).drop("date"))

    assert on_or_before(before) == on_or_before(after)


def test_results_do_not_depend_on_partitioning(spark, tables_small):
    from faceoff.operators import games as game_views
    from faceoff.operators import normalize, odds
    from faceoff.sources.schedules import scan_schedule_json
    from faceoff.sources.tables import Tables

    t = Tables(spark, tables_small)

    def _rows(df):
        # Means may differ in the last bits with the summation order.
        def r(v):
            return round(v, 12) if isinstance(v, float) else v

        return sorted(tuple(r(v) for v in row) for row in df.collect())

    def run(parts: int, spread: int):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        g, o, s = t.games.repartition(spread), t.odds.repartition(spread), t.schedules.repartition(spread)
        return [
            _rows(rolling.rolling_team_form(g, window=4)),
            _rows(rolling.team_win_streaks(g)),
            _rows(odds.latest_odds(o)),
            _rows(odds.closing_consensus_odds(g, o)),
            _rows(normalize.dedup_games(normalize.final_regular_games(scan_schedule_json(s)), t.team_directory)),
            _rows(game_views.games_for_team(g)),
        ]

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        first = run(1, 1)
        assert run(7, 5) == first
        assert run(3, 11) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@SETTINGS
@given(values=st.lists(st.integers(-1000, 1000), min_size=0, max_size=60, unique=True), parts=st.integers(1, 9))
def test_order_index_equals_rank(spark, values, parts):
    from faceoff.functions.ranking import with_order_index

    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(parts)
    got = sorted((r.v, r.i) for r in with_order_index(df, ["v"], "i").collect())
    assert got == [(v, i) for i, v in enumerate(sorted(values))]
