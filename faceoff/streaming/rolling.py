"""Rolling team form kept current while game results stream in, in any order.

State is each team's game log, kept as a table keyed by
(game_id, perspective). For each micro-batch the new log rows are upserted,
and the form is recomputed only for the teams that received a game, from the
earliest new date onward, then upserted into the output by
(game_id, team, perspective). A late result for an earlier date therefore
updates every later row it now belongs to, and a result that is withdrawn takes
its rows with it.

The form is written before the log. A micro-batch that is replayed after a stop
between the two finds the log as it was and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faceoff.operators.games import team_game_log
from faceoff.operators.rolling import ROLLING_COLUMNS, with_rolling_form
from faceoff.plans.store import TableStore, upsert_rows, without_keys
from faceoff.schemas import DEFAULT_ROLLING_WINDOW
from faceoff.streaming.common import start

LOG_TABLE = "team_game_log"
FORM_TABLE = "rolling_form"
FORM_KEYS = ["game_id", "team", "perspective"]

TEAM_GAME_LOG = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_win", T.IntegerType()),
        T.StructField("went_to_ot", T.BooleanType()),
        T.StructField("team", T.StringType()),
        T.StructField("perspective", T.StringType()),
        T.StructField("goals_for", T.IntegerType()),
        T.StructField("goals_against", T.IntegerType()),
        T.StructField("team_win", T.IntegerType()),
    ]
)

ROLLING_FORM = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("perspective", T.StringType()),
        T.StructField("rolling_win_pct", T.DoubleType()),
        T.StructField("rolling_gf_per_game", T.DoubleType()),
        T.StructField("rolling_ga_per_game", T.DoubleType()),
        T.StructField("rolling_games_available", T.LongType()),
    ]
)


def rolling_store(spark, root: str) -> TableStore:
    return TableStore(
        spark,
        root,
        schemas={LOG_TABLE: TEAM_GAME_LOG, FORM_TABLE: ROLLING_FORM},
        keys={LOG_TABLE: ["game_id", "perspective"], FORM_TABLE: FORM_KEYS},
    )


def refresh_form(log: DataFrame, changed: DataFrame, window: int) -> DataFrame:
    """Rolling form of the changed teams' rows on or after each team's earliest changed date."""
    since = changed.groupBy("team").agg(F.min("date").alias("_since"))
    affected = log.join(since.select("team"), "team", "left_semi")
    form = with_rolling_form(affected, window).join(since, "team")
    return form.where(F.col("date") >= F.col("_since")).select(
        "game_id", "team", "perspective", *ROLLING_COLUMNS
    )


def start_rolling_form_stream(
    games: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    window: int = DEFAULT_ROLLING_WINDOW,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every team's rolling form current as games arrive; see the module notes."""
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_rows = team_game_log(batch)
            previous = store.read(LOG_TABLE)
            # A corrected game may move or lose its result: refresh from its old date too.
            replaced = previous.join(batch.select("game_id"), "game_id", "left_semi")
            changed = new_rows.select("team", "date").unionByName(replaced.select("team", "date"))
            withdrawn = without_keys(replaced, new_rows, store.keys[LOG_TABLE])
            log = upsert_rows(previous.join(batch.select("game_id"), "game_id", "left_anti"), new_rows, store.keys[LOG_TABLE])
            stale = without_keys(replaced, new_rows, FORM_KEYS)
            store.upsert(FORM_TABLE, refresh_form(log, changed, window), gone=stale)
            store.upsert(LOG_TABLE, new_rows, gone=withdrawn)
        finally:
            batch.unpersist()

    return start(games, apply, checkpoint_dir, "append", available_now)
