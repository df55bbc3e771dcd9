"""Alert streams over made-up quotes that come late, in small batches and with a restart."""

import datetime as dt
import random

import pytest

from faceoff.schemas import MARKET_ODDS, ODDS
from faceoff.streaming import alerts
from faceoff.streaming.common import read_parquet_stream, run_to_end

DAY = dt.datetime(2025, 1, 1)


def hours(n):
    return DAY + dt.timedelta(hours=n)


def quote(game, book, at, home=0.5, away=0.5):
    return (game, book, None, None, home, away, at)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def test_silences_are_settled_once_time_has_passed():
    assert alerts.silences([5, 1, 5, 3], 4, 2, 100) == ([], [3, 5])
    assert alerts.silences([5, 3, 9], 7, 2, 100) == ([5], [9])
    assert alerts.silences([5, 9], 50, 2, 11) == ([5], [])  # the game starts at 11


def test_silent_bookmakers(spark, tmp_path):
    starts = spark.createDataFrame([("g", hours(100)), ("early", hours(20)), ("none", None)], "game_id string, start_at timestamp_ntz")
    batches = [
        [quote("g", "B", hours(0)), quote("g", "C", hours(1)), quote("early", "B", hours(1)), quote("none", "B", hours(1)), quote(None, "B", hours(2))],
        [quote("g", "B", hours(40)), quote("g", "C", hours(25))],  # C after exactly a day
        [quote("g", "B", hours(20)), quote("g", "B", hours(40)), quote("g", None, hours(41))],  # 20 hours late
        [quote("g", "C", hours(90))],
        [quote(None, None, hours(400))],
    ]

    def run():
        stream = read_parquet_stream(spark, str(tmp_path / "in"), ODDS, files_per_batch=1)
        run_to_end(alerts.start_silence_alerts_stream(stream, starts, str(tmp_path / "out"), str(tmp_path / "check")))

    for i, rows in enumerate(batches):
        land(spark, tmp_path / "in", rows, ODDS)
        if i in (1, 2, 4):
            run()
    got = alerts.read_alerts(spark, str(tmp_path / "out"), alerts.SILENCE_ALERTS).collect()
    assert sorted(map(tuple, got)) == [("g", "B", hours(40), hours(64)), ("g", "C", hours(25), hours(49))]


@pytest.mark.parametrize("markets_first", [True, False])
def test_value_alerts(spark, tmp_path, markets_first):
    minutes = lambda n: DAY + dt.timedelta(minutes=n)
    books = [[quote("g", "B", minutes(0), 0.5, 0.6)] * 2, [quote("g", "B", minutes(30), 0.7, None), quote("h", None, minutes(1))]]
    markets = [[("g", "M", 0.6, 0.4, minutes(10)), ("g", "M", 0.9, 0.1, minutes(11))], [("g", "M", 0.8, 0.9, minutes(21)), ("g", None, 1.0, 1.0, minutes(1))]]
    for n in range(2):
        if not (markets_first and n):
            land(spark, tmp_path / "m", markets[n] if not markets_first else sum(markets, []), MARKET_ODDS)
        land(spark, tmp_path / "b", books[n], ODDS)
        run_to_end(alerts.start_value_alerts_stream(
            read_parquet_stream(spark, str(tmp_path / "b"), ODDS, 1), read_parquet_stream(spark, str(tmp_path / "m"), MARKET_ODDS, 1),
            str(tmp_path / "out"), str(tmp_path / "check"),
        ))
    got = alerts.read_alerts(spark, str(tmp_path / "out"), alerts.VALUE_ALERTS).collect()
    assert sorted(map(tuple, got)) == [
        ("g", "home", "B", "M", 0.5, 0.6, minutes(0), minutes(10)), ("g", "home", "B", "M", 0.7, 0.8, minutes(30), minutes(21)),
    ]


def test_silence_alerts_follow_the_rule_for_many_quotes(spark, tmp_path):
    draw = random.Random(7)
    made_up = sorted((draw.randrange(300), draw.choice("gh"), draw.choice("ABC")) for _ in range(80))
    starts = spark.createDataFrame([("g", hours(250)), ("h", hours(120))], "game_id string, start_at timestamp_ntz")
    for part in (made_up[:30], made_up[30:], [(900, None, None)]):
        land(spark, tmp_path / "in", [quote(game, book, hours(at)) for at, game, book in part], ODDS)
    stream = read_parquet_stream(spark, str(tmp_path / "in"), ODDS, files_per_batch=1)
    run_to_end(alerts.start_silence_alerts_stream(stream, starts, str(tmp_path / "out"), str(tmp_path / "check")))
    want = {
        (game, book, hours(t), hours(t + 24))
        for game, start_at in (("g", 250), ("h", 120)) for book in "ABC"
        for t in alerts.silences([at for at, *key in made_up if key == [game, book]], 900, 24, start_at)[0]
    }
    got = [tuple(r) for r in alerts.read_alerts(spark, str(tmp_path / "out"), alerts.SILENCE_ALERTS).collect()]
    assert want and len(got) == len(want) and set(got) == want


def state_of(query):
    query.awaitTermination()
    return query.lastProgress["stateOperators"]


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "90")
    yield 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "90"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_silence_alerts_keep_sessions_in_few_partitions(spark, tmp_path, many_partitions):
    land(spark, tmp_path / "in", [quote("g", "B", hours(n)) for n in range(9)], ODDS)
    starts = spark.createDataFrame([("g", hours(100))], "game_id string, start_at timestamp_ntz")
    stream = read_parquet_stream(spark, str(tmp_path / "in"), ODDS)
    [state] = state_of(alerts.start_silence_alerts_stream(stream, starts, str(tmp_path / "out"), str(tmp_path / "check")))
    assert state["numShufflePartitions"] <= many_partitions and state["numRowsTotal"] == 1


def test_value_alerts_keep_each_quote_once_in_few_partitions(spark, tmp_path, many_partitions):
    land(spark, tmp_path / "b", [quote("g", "B", hours(n) + dt.timedelta(minutes=30)) for n in range(9)], ODDS)
    land(spark, tmp_path / "m", [("h", "M", 0.6, 0.4, hours(0) + dt.timedelta(minutes=30))], MARKET_ODDS)
    states = state_of(alerts.start_value_alerts_stream(
        read_parquet_stream(spark, str(tmp_path / "b"), ODDS), read_parquet_stream(spark, str(tmp_path / "m"), MARKET_ODDS),
        str(tmp_path / "out"), str(tmp_path / "check"),
    ))
    assert all(s["numShufflePartitions"] <= many_partitions for s in states)
    assert sum(s["numRowsTotal"] for s in states) == 10
