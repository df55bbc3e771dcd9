"""Quotes in the order of time: who moved when, and what others offered at that moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.asof import with_last_change
from faceoff.functions.columns import utc_instant
from faceoff.operators.odds import ODDS_COLUMNS, dealt_by_game, keyed_quotes


def _hour(at: Column) -> Column:
    return F.date_trunc("hour", at)


def market_price_at_quote(odds: DataFrame, market_odds: DataFrame) -> DataFrame:
    """Every bookmaker quote with the prediction-market price that stood when it was taken.

    That is the game's last market quote from the same moment or before, however
    old; of several from one moment, the one with the highest price, then the
    last source by name. Quotes without such a price or without a time stay, with nulls.
    """
    usable = market_odds.where("source is not null and home_prob is not null and fetched_at is not null")
    prices = usable.groupBy("game_id", "fetched_at").agg(F.max(F.struct("home_prob", "source")).alias("best"))
    price = F.struct("best.source", "best.home_prob", F.col("fetched_at").alias("at"))
    quotes = odds.select("game_id", "bookmaker", "fetched_at", "home_implied_prob")
    return with_last_change(quotes, prices, ["game_id"], "fetched_at", price, "market", _hour).select(
        *quotes.columns,
        F.col("market.source").alias("market_source"),
        F.col("market.home_prob").alias("market_home_prob"),
        F.col("market.at").alias("market_fetched_at"),
        (F.col("home_implied_prob") - F.col("market.home_prob")).alias("gap"),
    )


def quote_bursts(odds: DataFrame, gap_seconds: int = 600, min_books: int = 3) -> DataFrame:
    """Times in which several bookmakers quoted one game in close succession, and how far prices moved.

    A burst goes on while the game's next quote, at any bookmaker, comes within
    `gap_seconds`. Those with fewer than `min_books` bookmakers are left out.
    `repriced` counts the burst's bookmakers that had quoted the game before, and
    `mean_move` is the mean change of their home probability since then.
    """
    quotes = dealt_by_game(keyed_quotes(odds).where("home_implied_prob is not null").select(*ODDS_COLUMNS))
    rest = [c for c in ODDS_COLUMNS if c not in ("game_id", "fetched_at")]
    in_turn = Window.partitionBy("game_id").orderBy("fetched_at", *rest)
    row, at = F.struct("fetched_at", *rest), F.unix_micros(utc_instant("fetched_at"))
    marked = quotes.select(
        "*", F.lag(row).over(in_turn).eqNullSafe(row).alias("repeat"), (at - F.lag(at).over(in_turn)).alias("apart")
    )
    opens = F.when(F.col("apart").isNull() | (F.col("apart") > gap_seconds * 1_000_000), F.col("fetched_at"))
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = marked.withColumn("burst_start", F.last(opens, ignorenulls=True).over(so_far)).where("not repeat")
    last = F.max(F.struct("fetched_at", "home_ml", "away_ml", "home_implied_prob", "away_implied_prob"))
    per_book = placed.groupBy("game_id", "burst_start", "bookmaker").agg(F.count(F.lit(1)).alias("quotes"), last.alias("last"))
    now = F.col("last.home_implied_prob")
    # Every quote belongs to some burst, so the one before holds the bookmaker's last earlier quote.
    before = F.lag(now).over(Window.partitionBy("game_id", "bookmaker").orderBy("burst_start"))
    return (
        per_book.withColumn("before", before)
        .groupBy("game_id", "burst_start")
        .agg(
            F.max("last.fetched_at").alias("burst_end"),
            F.sum("quotes").alias("quotes"),
            F.count(F.lit(1)).alias("bookmakers"),
            F.count("before").alias("repriced"),
            F.avg(now - F.col("before")).alias("mean_move"),
        )
        .where(F.col("bookmakers") >= min_books)
    )
