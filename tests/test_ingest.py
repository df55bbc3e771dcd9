"""Loads: dedup order, field mapping, failures that change nothing, landed file readers."""

import json
from pathlib import Path

import pytest
from pyspark.sql import Row

from faceoff.operators.normalize import games_batch, normalize_team_stats, team_stats_batch
from faceoff import jobs
from faceoff.plans import ingest
from faceoff.plans import landing as landing_load
from faceoff.plans.store import TableStore, delete_games, insert_checked, upsert_rows
from faceoff.schemas import GAMES, ODDS, SCHEDULES, TEAM_DIRECTORY, TEAM_SUMMARIES
from faceoff.sources.directory import read_directory_files, scan_team_directory
from faceoff.sources.schedules import read_schedule_files, scan_schedule_json
from faceoff.sources.summaries import read_summary_files

DIRECTORY = [(0, "AAA", "A", "L1", "E", 1900), (5, "BBB", "B", "L1", "E", 1901), (9, "CCC", "C", "L1", "W", 1902)]


def game(id_, state="OFF", gtype=2, date="2024-10-08", home=("AAA", 3), away=("BBB", 1), last="REG", season=20242025):
    return {
        "id": id_, "season": season, "gameDate": date, "gameType": gtype, "gameState": state,
        "startTimeUTC": "2024-10-08T23:00:00Z", "venue": "made-up arena",
        "homeTeam": None if home is None else {"abbrev": home[0], "score": home[1]},
        "awayTeam": None if away is None else {"abbrev": away[0], "score": away[1]},
        "gameOutcome": None if last is None else {"lastPeriodType": last},
    }


def schedules_df(spark, docs):
    rows = [Row(request_season=s, request_team=t, corrupt_record=None, games=g) for s, t, g in docs]
    return spark.createDataFrame(rows, SCHEDULES)


@pytest.fixture(scope="module")
def directory(spark):
    return spark.createDataFrame(DIRECTORY, TEAM_DIRECTORY)


def test_first_directory_team_wins_and_filter_comes_first(spark, directory):
    docs = [
        # BBB is later in the directory than AAA, so AAA's copy wins for game 1.
        ("20242025", "BBB", [game(1, home=("AAA", 9), away=("BBB", 0))]),
        ("20242025", "AAA", [game(1, home=("AAA", 3), away=("BBB", 1)), game(2, state="LIVE")]),
        # Game 2: AAA's copy is not final, so BBB's final copy is kept.
        ("20242025", "CCC", [game(2, state="FINAL", home=("CCC", 2), away=("AAA", 2))]),
        # Preseason, playoff and missing type or state are dropped.
        ("20242025", "CCC", [game(3, gtype=1), game(4, gtype=3), game(5, gtype=None), game(6, state=None)]),
    ]
    out = {r.game_id: r for r in games_batch(scan_schedule_json(schedules_df(spark, docs)), directory).collect()}
    assert set(out) == {"1", "2"}
    assert (out["1"].home_score, out["1"].away_score, out["1"].home_win) == (3, 1, True)
    assert (out["2"].home_team, out["2"].home_win) == ("CCC", False)


def test_later_season_wins_and_field_mapping(spark, directory):
    docs = [
        ("20232024", "AAA", [game(7, home=("AAA", 1), away=("BBB", 2))]),
        ("20242025", "AAA", [
            game(7, home=("AAA", 4), away=("BBB", 2), last="OT"),
            game(8, date="2024-1-5", last=None),
            game(9, home=("AAA", None), last="SO"),
        ]),
    ]
    out = {r.game_id: r for r in games_batch(scan_schedule_json(schedules_df(spark, docs)), directory).collect()}
    assert (out["7"].home_score, out["7"].went_to_ot) == (4, True)
    assert str(out["8"].date) == "2024-01-05" and out["8"].went_to_ot is False
    assert out["9"].home_win is None and out["9"].went_to_ot is True
    # With an explicit list the later listed season wins, whatever the text order.
    listed = games_batch(scan_schedule_json(schedules_df(spark, docs)), directory, ["20242025", "20232024"])
    assert {r.game_id: r.home_score for r in listed.collect()}["7"] == 1


@pytest.mark.parametrize("bad", [game(10, date="2024-02-30"), game(11, home=None)])
def test_malformed_kept_game_fails_the_load_and_changes_nothing(spark, directory, tmp_path, bad):
    store = TableStore(spark, str(tmp_path))
    store.create_tables()
    with pytest.raises(Exception):
        ingest.ingest_games(store, schedules_df(spark, [("20242025", "AAA", [bad])]), directory)
    assert store.read("games").count() == 0
    assert len(store.versions("games")) == 1


@pytest.mark.parametrize("docs", [
    # The bad copy belongs to an earlier season, whose copy loses.
    [("20232024", "AAA", [game(7, date="2023-09-31")]), ("20242025", "AAA", [game(7)])],
    # The bad copy comes from the team that is later in the directory.
    [("20242025", "AAA", [game(7)]), ("20242025", "BBB", [game(7, away=None)])],
])
def test_malformed_copy_fails_even_when_another_wins(spark, directory, tmp_path, docs):
    store = TableStore(spark, str(tmp_path))
    store.create_tables()
    for load in (docs, list(reversed(docs))):
        with pytest.raises(Exception):
            ingest.ingest_games(store, schedules_df(spark, load), directory)
    assert len(store.versions("games")) == 1


def test_malformed_rows_fail_whatever_columns_are_read(spark, directory):
    bad = schedules_df(spark, [("20242025", "AAA", [game(10, date="2024-02-30")])])
    with pytest.raises(Exception):
        games_batch(scan_schedule_json(bad), directory).count()
    with pytest.raises(Exception):
        team_stats_batch(summary_rows(spark, [{"team": "AAA", "goalsFor": "x"}])).count()


def summary_rows(spark, rows):
    cols = [f.name for f in TEAM_SUMMARIES.fields]
    base = {c: None for c in cols}
    out = []
    for i, r in enumerate(rows):
        d = dict(base, source_file="summaries/request_season=20242025/l1_teams.csv",
                 request_season="20242025", file_row=i, season="2024", situation="all",
                 goalsFor="10.0", goalsAgainst="9.0", shotsOnGoalFor="100.0", shotsOnGoalAgainst="90.0",
                 corsiPercentage="0.5", xGoalsPercentage="0.5", highDangerShotsFor="5.0",
                 highDangerShotsAgainst="4.0")
        d.update(r)
        out.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(out, TEAM_SUMMARIES)


def test_summary_conversion_and_last_line_wins(spark):
    rows = [
        {"team": "AAA", "goalsFor": "12.7"},
        {"team": "AAA", "goalsFor": "81.7", "corsiPercentage": ""},
        {"team": "BBB", "xGoalsPercentage": "NaN", "situation": "all"},
        {"team": "BBB", "situation": "All", "goalsFor": ""},
        {"team": "CCC", "situation": "5on5", "goalsFor": ""},
    ]
    out = {r.team: r for r in team_stats_batch(summary_rows(spark, rows)).collect()}
    assert set(out) == {"AAA", "BBB"}
    assert out["AAA"].goals_for == 81 and out["AAA"].cf_pct is None
    assert out["AAA"].game_id == "20242025_AAA" and out["AAA"].is_home is None
    assert out["BBB"].xgf_pct is None and out["BBB"].goals_for == 10


@pytest.mark.parametrize("value", ["", None, "abc"])
def test_blank_count_in_kept_line_fails(spark, value):
    with pytest.raises(Exception):
        team_stats_batch(summary_rows(spark, [{"team": "AAA", "goalsFor": value}])).collect()


def test_upsert_is_idempotent_and_replaces_whole_rows(spark):
    import datetime as dt

    d = dt.date(2024, 1, 1)
    target = spark.createDataFrame(
        [("1", "s", d, "A", "B", 1, 0, True, False), ("2", "s", d, "A", "B", 0, 1, False, False)], GAMES
    )
    batch = spark.createDataFrame([("2", "t", d, "A", "B", None, None, None, False), ("3", "s", d, "C", "D", 2, 2, False, True)], GAMES)
    once = upsert_rows(target, batch, ["game_id"])
    twice = upsert_rows(once, batch, ["game_id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = {r.game_id: r for r in once.collect()}
    assert set(rows) == {"1", "2", "3"} and rows["2"].season == "t" and rows["2"].home_score is None


def test_run_ingestion_twice_changes_nothing(spark, tables_small, tmp_path):
    from faceoff.sources.tables import Tables, table_path

    t = Tables(spark, tables_small)
    store = TableStore(spark, str(tmp_path), {n: table_path(tables_small, n) for n in ["games", "team_game_stats"]})
    first = sorted(ingest.run_ingestion(store, t.team_directory, t.schedules, t.team_summaries).collect())
    games1 = sorted(store.read("games").collect())
    second = sorted(ingest.run_ingestion(store, t.team_directory, t.schedules, t.team_summaries).collect())
    assert first == second and games1 == sorted(store.read("games").collect())


def test_insert_checked_appends_only_clean_batches(spark, tmp_path):
    import datetime as dt

    store = TableStore(spark, str(tmp_path))
    store.create_tables(["odds"])
    t = dt.datetime(2024, 1, 1)
    clean = spark.createDataFrame([("g1", "B1", -110, 100, 0.5, 0.5, t), ("g1", "B2", -110, 100, 0.5, 0.5, t)], ODDS)
    assert insert_checked(store, "odds", clean).count() == 0
    assert store.read("odds").count() == 2
    dirty = spark.createDataFrame([("g1", "B1", -110, 100, 0.5, 0.5, t), ("g2", "B1", 1, 1, None, None, None)], ODDS)
    v = sorted((r.game_id, r.reason) for r in insert_checked(store, "odds", dirty).collect())
    assert v == [("g1", "duplicate_key"), ("g2", "null_required")]
    assert store.read("odds").count() == 2


def test_delete_keeps_null_ids(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    quotes = [("g1", "B", 1, 1, 0.5, 0.5, t), ("g1", "B", 1, 1, 0.4, 0.6, t), ("g1", None, 1, 1, 0.5, 0.5, t),
              (None, "B", 1, 1, 0.5, 0.5, t), ("g2", "B", 1, 1, 0.5, 0.5, t)]
    store = TableStore(spark, str(tmp_path))
    store.write("odds", spark.createDataFrame(quotes, ODDS))
    delete_games(store, "odds", spark.createDataFrame([("g1",), (None,), ("other",)], "game_id string"))
    assert {r.game_id for r in store.read("odds").collect()} == {None, "g2"} and store.read("odds").count() == 2
    assert spark.read.parquet(store.current_path("odds")).count() == 2  # also for a plain reader


def test_landed_schedule_files(spark, tmp_path):
    base = Path(tmp_path) / "schedules"
    docs = {
        ("20242025", "AAA"): json.dumps({"games": [game(1), game(2)], "extra": 1}),
        ("20242025", "BBB"): "{}",
        # Made-up error page standing in for a failed download.
        ("20242025", "CCC"): "<html><body>502 Bad Gateway</body></html>",
    }
    for (season, team), text in docs.items():
        folder = base / f"request_season={season}" / f"request_team={team}"
        folder.mkdir(parents=True)
        (folder / "schedule.json").write_text(text)
    raw = read_schedule_files(spark, str(tmp_path))
    rows = {r.request_team: r for r in raw.collect()}
    assert rows["AAA"].request_season == "20242025" and len(rows["AAA"].games) == 2
    assert rows["BBB"].games is None and rows["BBB"].corrupt_record is None
    assert rows["CCC"].games is None and rows["CCC"].corrupt_record is not None
    scanned = scan_schedule_json(raw).collect()
    assert sorted((r.request_team, r.game_pos, r.id) for r in scanned) == [("AAA", 0, 1), ("AAA", 1, 2)]


def test_half_parsed_schedule_document_fails(spark, tmp_path):
    folder = Path(tmp_path) / "schedules" / "request_season=20242025" / "request_team=AAA"
    folder.mkdir(parents=True)
    doc = game(1)
    doc["gameType"] = "two"
    (folder / "schedule.json").write_text(json.dumps({"games": [doc]}))
    with pytest.raises(Exception):
        read_schedule_files(spark, str(tmp_path)).collect()


def test_landed_summary_files_pick_fields_by_header(spark, tmp_path):
    folder = Path(tmp_path) / "summaries" / "request_season=20242025"
    folder.mkdir(parents=True)
    header = "situation,team,name,goalsFor,goalsAgainst,shotsOnGoalFor,shotsOnGoalAgainst,corsiPercentage,xGoalsPercentage,highDangerShotsFor,highDangerShotsAgainst,team"
    lines = [header, "all,AAA,x,12.7,3.0,30,20,0.5,,4,5,ZZZ", "5on5,AAA,x,,1,2,3,0.4,0.4,1,1,ZZZ", "all,BBB,y,1,2,3,4,0.5,0.5,1,1,ZZZ"]
    (folder / "l1_teams.csv").write_text("\n".join(lines) + "\n")
    got = read_summary_files(spark, str(tmp_path)).orderBy("file_row").collect()
    assert [(r.file_row, r.team, r.situation, r.goalsFor) for r in got] == [
        (0, "AAA", "all", "12.7"), (1, "AAA", "5on5", None), (2, "BBB", "all", "1")
    ]
    assert got[0].source_file == "summaries/request_season=20242025/l1_teams.csv"
    assert got[0].request_season == "20242025"
    stats = {r.team: r for r in normalize_team_stats(
        read_summary_files(spark, str(tmp_path)).where("situation = 'all'")
    ).collect()}
    assert stats["AAA"].goals_for == 12 and stats["AAA"].xgf_pct is None


def test_landed_summary_files_may_order_columns_differently(spark, tmp_path):
    folder = Path(tmp_path) / "summaries" / "request_season=20242025"
    folder.mkdir(parents=True)
    (folder / "a_teams.csv").write_text("team,situation,goalsFor,goalsAgainst\nAAA,all,10,20\n")
    (folder / "b_teams.csv").write_text("situation,goalsAgainst,goalsFor,team\nall,40,30,BBB\n")
    (folder / "c_teams.csv").write_text("")
    got = {r.team: (r.goalsFor, r.goalsAgainst, r.file_row) for r in read_summary_files(spark, str(tmp_path)).collect()}
    assert got == {"AAA": ("10", "20", 0), "BBB": ("30", "40", 0)}


def test_order_index_of_many_wide_rows(spark):
    from pyspark.sql import functions as F

    from faceoff.functions.ranking import with_order_index

    n = 3_000_000
    rows = spark.range(n).select(
        (F.pmod(F.col("id") * 7919, F.lit(n)) * 3).alias("v"), F.repeat(F.hex("id"), 12).alias("text")
    )
    got = with_order_index(rows, ["v"], "i")
    assert got.where(F.col("i") * 3 != F.col("v")).count() == 0 and got.count() == n


def test_landed_directory_keeps_list_order(spark, tmp_path):
    teams = [{"abbr": a, "league": "L1"} for a in ["ZZZ", "AAA", "MMM"]]
    (Path(tmp_path) / "teams.json").write_text(json.dumps({"teams": teams}))
    d = read_directory_files(spark, str(Path(tmp_path) / "teams.json"))
    assert [r.team for r in scan_team_directory(d).orderBy("team_order").collect()] == ["ZZZ", "AAA", "MMM"]


def test_line_numbers_across_file_splits(spark, tmp_path):
    folder = Path(tmp_path) / "summaries" / "request_season=20242025"
    folder.mkdir(parents=True)
    header = "team,situation,goalsFor,goalsAgainst,shotsOnGoalFor,shotsOnGoalAgainst,corsiPercentage,xGoalsPercentage,highDangerShotsFor,highDangerShotsAgainst"
    lines = [header] + [f"T{i:05d},all,{i}.0,1,1,1,0.5,0.5,1,1" for i in range(3000)]
    (folder / "l1_teams.csv").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        raw = spark.read.option("header", True).csv(str(folder))
        assert raw.select("_metadata.file_block_start").distinct().count() > 1
        rows = read_summary_files(spark, str(tmp_path)).select("file_row", "team").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.file_row, r.team) for r in rows) == [(i, f"T{i:05d}") for i in range(3000)]


def test_run_ingestion_restarted_after_a_stop_matches_one_run(spark, tables_small, tmp_path):
    from faceoff.sources.tables import Tables, table_path

    t = Tables(spark, tables_small)
    given = {n: table_path(tables_small, n) for n in ["games", "team_game_stats"]}
    whole = TableStore(spark, str(tmp_path / "whole"), given)
    ingest.run_ingestion(whole, t.team_directory, t.schedules, t.team_summaries)

    stopped = TableStore(spark, str(tmp_path / "stopped"), given)
    stopped.create_tables()
    stats = ingest.team_stats_after_load(stopped, t.team_summaries)
    games = ingest.games_after_load(stopped, t.schedules, t.team_directory)
    stopped.commit(stopped.stage("team_game_stats", stats))
    stopped.stage("games", games)  # written but never committed: the run stopped here
    report = ingest.run_ingestion(stopped, t.team_directory, t.schedules, t.team_summaries)

    for name in ["games", "team_game_stats", "odds", "market_odds"]:
        assert sorted(stopped.read(name).collect()) == sorted(whole.read(name).collect())
    assert sorted(report.collect()) == sorted(ingest.rows_per_season(whole).collect())


def test_landing_folder_loads_into_a_lasting_store(spark, tmp_path):
    landing, store_dir = Path(tmp_path) / "landing", str(tmp_path / "store")
    load = lambda: {(r.table_name, r.season): (r.rows, r.inserted, r.updated)
                    for r in jobs.load_landing_folder(spark, str(landing), store_dir).collect()}
    assert load() == {}  # nothing has landed yet

    def land(name, text):
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    land("directory/teams.json", json.dumps({"teams": [{"abbr": "AAA", "league": "L1"}, {"abbr": "BBB", "league": "L1"}]}))
    season = "schedules/request_season=20242025/request_team"
    land(f"{season}=BBB/x.json", json.dumps({"games": [game(1, home=("AAA", 9)), game(2)]}))
    land(f"{season}=AAA/x.json", json.dumps({"games": [game(1)]}))
    land(f"{season}=CCC/x.json", "<html>made-up error page</html>")
    header = "situation,team,goalsFor,goalsAgainst,shotsOnGoalFor,shotsOnGoalAgainst,corsiPercentage,xGoalsPercentage,highDangerShotsFor,highDangerShotsAgainst"
    land("summaries/request_season=20242025/l1_teams.csv", f"{header}\nall,AAA,10,1,1,1,0.5,0.5,1,1\n")
    assert load() == {("games", "20242025"): (2, 2, 0), ("team_game_stats", "20242025"): (1, 1, 0)}
    assert load() == {("games", "20242025"): (2, 0, 0), ("team_game_stats", "20242025"): (1, 0, 0)}
    stored = {r.game_id: r.home_score for r in TableStore(spark, store_dir).read("games").collect()}
    assert stored == {"1": 3, "2": 3}  # the copy of the team listed first won

    land(f"{season}=AAA/x.json", json.dumps({"games": [game(1, home=("AAA", 5)), game(3, date="2024-02-30")]}))
    with pytest.raises(Exception):
        load()
    assert {r.game_id: r.home_score for r in TableStore(spark, store_dir).read("games").collect()} == stored
    land(f"{season}=AAA/x.json", json.dumps({"games": [game(1, home=("AAA", 5))]}))
    assert load()[("games", "20242025")] == (2, 0, 1)


def test_landed_names_may_hold_blanks_and_any_letter(spark, tmp_path):
    # Made-up files: a team code with a blank, a league and folders with other letters and signs.
    landing, store_dir = tmp_path / "saison d'été + 100%" / "landing", str(tmp_path / "store")
    directory = {"teams": [{"abbr": t, "full_name": t, "league": "Ligue É", "founded": 1900} for t in ("N Y", "BBB")]}
    files = {
        "directory/teams.json": json.dumps(directory),
        "schedules/request_season=20242025/request_team=N Y/a.json": json.dumps({"games": [game(1, home=("N Y", 4), away=("BBB", 1))]}),
        "schedules/request_season=20242025/request_team=BBB/a.json": json.dumps({"games": [game(1, home=("N Y", 0), away=("BBB", 1))]}),
        "schedules/request_season=20232024/request_team=BBB/a.json": "<html>502</html>",
        "summaries/request_season=20242025/ligue é_teams.csv": "team,situation,goalsFor,goalsAgainst,shotsOnGoalFor,shotsOnGoalAgainst,"
        "corsiPercentage,xGoalsPercentage,highDangerShotsFor,highDangerShotsAgainst\nN Y,all,9,8,7,6,0.5,0.5,3,2\n",
    }
    for name, text in files.items():
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_text(text)
    for inserted in (1, 0):
        report = jobs.load_landing_folder(spark, str(landing), store_dir).collect()
        assert sorted((r.table_name, r.season, r.rows, r.inserted, r.updated) for r in report) == [
            ("games", "20242025", 1, inserted, 0), ("team_game_stats", "20242025", 1, inserted, 0)]
    store = TableStore(spark, store_dir, schemas={landing_load.GAPS: landing_load.LANDING_GAPS})
    assert [r.home_score for r in store.read("games").collect()] == [4]  # the first directory team's copy
    assert [r.game_id for r in store.read("team_game_stats").collect()] == ["20242025_N Y"]
    gaps = {(r.kind, r.season, r.item): r.status for r in store.read(landing_load.GAPS).collect()}
    assert gaps["schedule", "20232024", "BBB"] == "unreadable" and gaps["schedule", "20232024", "N Y"] == "missing"
    assert gaps["summary", "20232024", "Ligue É"] == "missing"
    assert not any(season == "20242025" for _, season, _ in gaps)
