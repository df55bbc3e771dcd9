"""Load jobs: landed schedules and team summaries into the keyed stored tables.

Each load builds its batch lazily, upserts it into the current table and
writes the result as the table's next version. A malformed kept row fails the
write before anything is committed, so a failed load leaves the table as it
was. Applying the same input again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.functions.columns import null_safe_differs
from faceoff.operators.normalize import games_batch, team_stats_batch
from faceoff.plans.store import TableStore, upsert_rows
from faceoff.schemas import GAME_COLUMNS, HISTORICAL_SEASONS, SCHEDULE_SEASONS, TABLE_KEYS
from faceoff.sources.schedules import scan_schedule_json


def games_after_load(
    store: TableStore,
    schedules: DataFrame,
    directory: DataFrame,
    seasons: list[str] | None = SCHEDULE_SEASONS,
) -> DataFrame:
    """The games table after upserting the normalized schedule batch (not written)."""
    batch = games_batch(scan_schedule_json(schedules), directory, seasons)
    return upsert_rows(store.read("games"), batch, TABLE_KEYS["games"])


def team_stats_after_load(
    store: TableStore, summaries: DataFrame, seasons: list[str] | None = HISTORICAL_SEASONS
) -> DataFrame:
    """The team_game_stats table after upserting the normalized summary batch (not written)."""
    batch = team_stats_batch(summaries, seasons)
    return upsert_rows(store.read("team_game_stats"), batch, TABLE_KEYS["team_game_stats"])


def ingest_games(
    store: TableStore,
    schedules: DataFrame,
    directory: DataFrame,
    seasons: list[str] | None = SCHEDULE_SEASONS,
) -> str:
    """Load schedules into games; returns the folder of the new version."""
    return store.write("games", games_after_load(store, schedules, directory, seasons))


def ingest_team_stats(
    store: TableStore, summaries: DataFrame, seasons: list[str] | None = HISTORICAL_SEASONS
) -> str:
    """Load team summaries into team_game_stats; returns the folder of the new version."""
    return store.write("team_game_stats", team_stats_after_load(store, summaries, seasons))


def run_ingestion(
    store: TableStore, directory: DataFrame, schedules: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Create absent tables, load summaries, then schedules; report rows per table and season.

    Both new versions are written before either is committed, so a failure in
    either load changes no table. A run stopped between the two commits and
    started again ends with the same tables, because each load is idempotent.
    """
    store.create_tables()
    stats = team_stats_after_load(store, summaries)
    games = games_after_load(store, schedules, directory)
    store.write_all({"team_game_stats": stats, "games": games})
    return rows_per_season(store)


def rows_per_season(store: TableStore) -> DataFrame:
    """(table_name, season, rows) over the current games and team_game_stats."""
    parts = [
        store.read(t).groupBy("season").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "season", "rows"
        )
        for t in ["games", "team_game_stats"]
    ]
    return parts[0].unionByName(parts[1])


def upsert_change_report(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Which batch games an upsert would insert or change, and which columns change.

    Null equals null here. Identical rows and stored rows without a batch row
    give nothing.
    """
    compared = [c for c in GAME_COLUMNS if c != "game_id"]
    old = stored.select(
        "game_id", F.lit(True).alias("_stored"), *[F.col(c).alias(f"_old_{c}") for c in compared]
    )
    j = batch.join(old, "game_id", "left")
    changed = F.array_compact(
        F.array(*[F.when(null_safe_differs(c, f"_old_{c}"), F.lit(c)) for c in compared])
    )
    change = F.when(F.col("_stored").isNull(), F.lit("insert")).when(F.size(changed) > 0, F.lit("update"))
    return (
        j.select(
            "game_id",
            change.alias("change"),
            F.when(F.col("_stored").isNull(), F.array().cast("array<string>"))
            .otherwise(changed)
            .alias("changed_columns"),
        )
        .where(F.col("change").isNotNull())
    )
