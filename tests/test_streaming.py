"""Streams end equal to their batch jobs, whatever the batch boundaries, across restarts."""

from pathlib import Path

import pyarrow.parquet as pq

from faceoff.operators import odds as batch_odds
from faceoff.operators import rolling as batch_rolling
from faceoff.plans import ingest as batch_ingest
from faceoff.plans.store import TableStore
from faceoff.schemas import GAMES, ODDS, SCHEDULES, TEAM_SUMMARIES
from faceoff.sources.tables import Tables, table_path
from faceoff.streaming import ingest, odds, rolling
from faceoff.streaming.common import read_parquet_stream, run_to_end

from .compare import assert_same_rows


def _land(table, landing: Path, parts: list) -> None:
    """Write row slices of an Arrow table as separate files, named in arrival order."""
    landing.mkdir(parents=True, exist_ok=True)
    start = len(list(landing.glob("*.parquet")))
    for i, rows in enumerate(parts):
        pq.write_table(table.take(rows), landing / f"part-{start + i:04d}.parquet")


def _split(n: int, k: int) -> list:
    step = -(-n // k)
    return [list(range(i, min(i + step, n))) for i in range(0, n, step)]


def test_consensus_and_latest_streams_survive_restart(spark, tables_small, tmp_path):
    table = pq.read_table(table_path(tables_small, "odds"))
    slices = _split(table.num_rows, 4)
    landing = tmp_path / "landing"
    c_store = odds.consensus_store(spark, str(tmp_path / "c"))
    l_store = odds.odds_store(spark, str(tmp_path / "l"))

    def run():
        stream = read_parquet_stream(spark, str(landing), ODDS, files_per_batch=1)
        run_to_end(odds.start_consensus_odds_stream(stream, c_store, str(tmp_path / "cc")))
        stream = read_parquet_stream(spark, str(landing), ODDS, files_per_batch=1)
        run_to_end(odds.start_latest_odds_stream(stream, l_store, str(tmp_path / "lc")))

    _land(table, landing, slices[:2])
    run()  # stop after two files, then restart from the same checkpoints
    _land(table, landing, slices[2:])
    run()
    run()  # nothing new: a rerun changes nothing

    given = Tables(spark, tables_small).odds
    assert_same_rows(
        odds.consensus_from_partials(c_store.read(odds.PARTIALS_TABLE)).toPandas(),
        batch_odds.consensus_odds(given).toPandas(),
    )
    assert_same_rows(l_store.read("odds").toPandas(), batch_odds.latest_odds(given).toPandas())


def test_latest_stream_keeps_newer_quote_when_older_arrives_late(spark, tables_small, tmp_path):
    table = pq.read_table(table_path(tables_small, "odds"))
    fetched = table["fetched_at"].to_pylist()
    order = sorted(range(table.num_rows), key=lambda i: (fetched[i] is not None, fetched[i] or 0), reverse=True)
    landing = tmp_path / "landing"
    _land(table, landing, [order[: len(order) // 2], order[len(order) // 2:]])
    store = odds.odds_store(spark, str(tmp_path / "s"))
    stream = read_parquet_stream(spark, str(landing), ODDS, files_per_batch=1)
    run_to_end(odds.start_latest_odds_stream(stream, store, str(tmp_path / "c")))
    given = Tables(spark, tables_small).odds
    assert_same_rows(store.read("odds").toPandas(), batch_odds.latest_odds(given).toPandas())


def test_rolling_stream_handles_late_results(spark, tables_small, tmp_path):
    table = pq.read_table(table_path(tables_small, "games"))
    dates = table["date"].to_pylist()
    by_date = sorted(range(table.num_rows), key=lambda i: dates[i])
    half = len(by_date) // 2
    landing = tmp_path / "landing"
    store = rolling.rolling_store(spark, str(tmp_path / "s"))

    def run():
        stream = read_parquet_stream(spark, str(landing), GAMES, files_per_batch=1)
        run_to_end(rolling.start_rolling_form_stream(stream, store, str(tmp_path / "c"), window=3))

    _land(table, landing, [by_date[half:]])  # later dates first
    run()
    _land(table, landing, [by_date[:half]])  # then the earlier results
    run()
    expected = batch_rolling.rolling_team_form(Tables(spark, tables_small).games, window=3)
    assert_same_rows(store.read(rolling.FORM_TABLE).toPandas(), expected.toPandas())


def test_schedule_and_summary_streams_match_batch_loads(spark, tables_small, tmp_path):
    t = Tables(spark, tables_small)
    sched = pq.read_table(table_path(tables_small, "schedules"))
    # Reverse order: later seasons and later directory teams arrive first.
    _land(sched, tmp_path / "sl", [list(range(sched.num_rows - 1, -1, -1))[i::3] for i in range(3)])
    summ = pq.read_table(table_path(tables_small, "team_summaries"))
    _land(summ, tmp_path / "ml", [list(range(summ.num_rows - 1, -1, -1))[i::3] for i in range(3)])

    store = TableStore(
        spark,
        str(tmp_path / "store"),
        {n: table_path(tables_small, n) for n in ["games", "team_game_stats"]},
    )
    stream = read_parquet_stream(spark, str(tmp_path / "sl"), SCHEDULES, files_per_batch=1)
    run_to_end(ingest.start_schedule_stream_ingest(stream, t.team_directory, store, str(tmp_path / "c1")))
    stream = read_parquet_stream(spark, str(tmp_path / "ml"), TEAM_SUMMARIES, files_per_batch=1)
    run_to_end(ingest.start_summary_stream_ingest(stream, store, str(tmp_path / "c2")))

    batch_store = TableStore(
        spark,
        str(tmp_path / "batch"),
        {n: table_path(tables_small, n) for n in ["games", "team_game_stats"]},
    )
    expected_games = batch_ingest.games_after_load(batch_store, t.schedules, t.team_directory)
    expected_stats = batch_ingest.team_stats_after_load(batch_store, t.team_summaries)
    assert_same_rows(store.read("games").toPandas(), expected_games.toPandas())
    assert_same_rows(store.read("team_game_stats").toPandas(), expected_stats.toPandas())


def test_hourly_volume_stream_counts_every_on_time_quote(spark, tables_small, tmp_path):
    import datetime as dt

    import pyarrow as pa
    from pyspark.sql import functions as F

    table = pq.read_table(table_path(tables_small, "odds")).filter(
        pa.compute.is_valid(pa.compute.field("fetched_at"))
    )
    table = table.sort_by("fetched_at")
    landing = tmp_path / "landing"
    _land(table, landing, _split(table.num_rows, 3))  # in time order: nothing arrives late
    # A made-up quote a month after the feed moves the watermark past every real window.
    last = table["fetched_at"][-1].as_py()
    flush = pa.table(
        {c: [None] for c in table.column_names}, schema=table.schema
    ).set_column(table.schema.get_field_index("fetched_at"), "fetched_at",
                 pa.array([last + dt.timedelta(days=30)], type=table.schema.field("fetched_at").type))
    flush = flush.set_column(flush.schema.get_field_index("bookmaker"), "bookmaker", pa.array(["flush"]))
    _land(flush, landing, [[0]])
    store = odds.volume_store(spark, str(tmp_path / "s"))
    stream = read_parquet_stream(spark, str(landing), ODDS, files_per_batch=1)
    run_to_end(odds.start_quote_volume_windows_stream(stream, store, str(tmp_path / "c"), watermark="1 hour"))
    got = store.read(odds.VOLUME_TABLE).where(F.col("bookmaker").isNull() | (F.col("bookmaker") != "flush"))
    expected = (
        Tables(spark, tables_small).odds.where(F.col("fetched_at").isNotNull())
        .groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start"), "bookmaker")
        .agg(F.count(F.lit(1)).alias("quotes"))
    )
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    assert_same_rows(got.select("window_start", "bookmaker", "quotes").toPandas(), expected.toPandas())


def test_rolling_stream_replays_corrections_and_drops_withdrawn_results(spark, tmp_path, monkeypatch):
    import datetime as dt

    import pytest

    day = lambda n: dt.date(2024, 1, n)
    first = [
        ("a", "s", day(1), "AAA", "BBB", 3, 1, True, False), ("b", "s", day(5), "AAA", "CCC", 0, 2, False, False),
        ("c", "s", day(9), "BBB", "AAA", 4, 1, True, False), ("d", "s", day(12), "CCC", "AAA", 1, 5, False, False),
    ]
    # Made-up corrections: one game moves to a later date, one loses its result, one changes a team.
    second = [
        ("a", "s", day(10), "AAA", "BBB", 3, 1, True, False), ("b", "s", day(5), "AAA", "CCC", None, None, None, None),
        ("c", "s", day(9), "DDD", "AAA", 4, 1, True, False),
    ]
    landing = tmp_path / "landing"
    store = rolling.rolling_store(spark, str(tmp_path / "s"))

    def land(rows):
        table = spark.createDataFrame(rows, GAMES).toArrow()
        _land(table, landing, [list(range(table.num_rows))])

    def run():
        stream = read_parquet_stream(spark, str(landing), GAMES, files_per_batch=1)
        run_to_end(rolling.start_rolling_form_stream(stream, store, str(tmp_path / "c"), window=2))

    land(first)
    run()
    land(second)
    write = store.upsert

    def stop_before_log(name, *args, **kwargs):
        if name == rolling.LOG_TABLE:
            raise RuntimeError("stopped between the two tables")
        write(name, *args, **kwargs)

    monkeypatch.setattr(store, "upsert", stop_before_log)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(store, "upsert", write)
    run()
    final = spark.createDataFrame(second + first[3:], GAMES)
    expected = batch_rolling.rolling_team_form(final, window=2)
    assert_same_rows(store.read(rolling.FORM_TABLE).toPandas(), expected.toPandas())


def test_a_micro_batch_rewrites_only_the_partitions_of_its_keys(spark, tmp_path):
    store = odds.odds_store(spark, str(tmp_path))
    quote = lambda game, p: (game, "B", None, None, p, 1 - p, None)
    rows = lambda *quotes: spark.createDataFrame(list(quotes), ODDS)
    files = lambda: {p.relative_to(tmp_path) for p in (tmp_path / "odds").rglob("*.parquet")}
    store.write("odds", rows(*(quote(f"g{i}", 0.5) for i in range(200))))
    store.upsert("odds", rows(quote("g0", 0.6)))  # from here on the table is partitioned by key
    before = files()
    for _ in range(2):  # the second time is a replay
        store.upsert("odds", rows(quote("g1", 0.7), quote("new", 0.2)))
    store.upsert("odds", rows(quote("g1", 0.9)), gone=rows(quote("g2", 0.5)))
    assert 0 < len(before - files()) <= 3
    # Any Parquet reader sees the same rows.
    table = spark.read.parquet(store.current_path("odds")).collect()
    got = {r.game_id: r.home_implied_prob for r in table}
    assert len(got) == len(table) == store.read("odds").count() == 200
    assert got["g0"] == 0.6 and got["g1"] == 0.9 and got["new"] == 0.2 and "g2" not in got
    everything = store.read("odds")
    store.upsert("odds", rows(), gone=everything.where("game_id <> 'new'"))
    assert [r.game_id for r in store.read("odds").collect()] == ["new"]
