"""Bookmaker and prediction-market quotes: consensus, latest quotes, margins, lines.

The odds feed is the largest input. Every reduction here is an aggregation, so
partial aggregation combines rows inside each task before anything shuffles;
a bookmaker or game holding a large share of the rows is pre-summed, not sent
whole to one task. Text keys compare exactly: case and trailing spaces make
different bookmakers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.columns import moneyline_prob, utc_instant, utc_wall_clock
from faceoff.operators.games import completed, completed_games
from faceoff.schemas import ODDS

ODDS_COLUMNS = [f.name for f in ODDS.fields]
_PRICES = ["home_ml", "away_ml", "home_implied_prob", "away_implied_prob"]

# Percentile sketch accuracy: rank error at most about n / accuracy.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def consensus_odds(odds: DataFrame) -> DataFrame:
    """Per game_id: plain means of the implied probabilities and distinct bookmakers.

    Every row counts, repeats included; each side skips its own nulls, and a
    bookmaker with null prices still counts. No margin is removed.
    """
    return odds.groupBy("game_id").agg(
        F.avg("home_implied_prob").alias("home_implied_prob"),
        F.avg("away_implied_prob").alias("away_implied_prob"),
        F.count_distinct("bookmaker").alias("num_bookmakers"),
    )


def market_consensus(market_odds: DataFrame) -> DataFrame:
    """Per game_id: mean prediction-market probabilities and distinct markets quoting it."""
    return market_odds.groupBy("game_id").agg(
        F.avg("home_prob").alias("home_prob"),
        F.avg("away_prob").alias("away_prob"),
        F.count_distinct("source").alias("num_sources"),
    )


def book_vs_market_gap(odds: DataFrame, market_odds: DataFrame) -> DataFrame:
    """Bookmaker consensus home probability against the market's, for games quoted by both."""
    book = consensus_odds(odds)
    market = market_consensus(market_odds)
    return book.join(market, "game_id", "inner").select(
        "game_id",
        F.col("home_implied_prob").alias("book_home_prob"),
        F.col("home_prob").alias("market_home_prob"),
        (F.col("home_implied_prob") - F.col("home_prob")).alias("gap"),
        "num_bookmakers",
        "num_sources",
    )


def keyed_quotes(odds: DataFrame) -> DataFrame:
    """Quotes with game_id, bookmaker and fetched_at all present."""
    return odds.where(
        F.col("game_id").isNotNull()
        & F.col("bookmaker").isNotNull()
        & F.col("fetched_at").isNotNull()
    )


def dealt_by_game(quotes: DataFrame) -> DataFrame:
    """Quotes with all those of a game in one partition, so that steps within games need no other shuffle.

    The number of partitions is fixed: quotes pack so well that partitions merged
    by their packed size would hold too many of them.
    """
    return quotes.repartition(int(quotes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "game_id")


def latest_odds(odds: DataFrame) -> DataFrame:
    """The latest quote per (game_id, bookmaker), at the odds table's grain.

    The greatest (fetched_at, home_ml, away_ml, home_implied_prob,
    away_implied_prob) wins, nulls lowest, so exact repeats count once and ties
    on fetched_at resolve the same way on every run. One `max` of a struct is a
    mergeable aggregate, so this runs with map-side combine.
    """
    best = F.max(F.struct("fetched_at", *_PRICES)).alias("q")
    return (
        keyed_quotes(odds)
        .groupBy("game_id", "bookmaker")
        .agg(best)
        .select("game_id", "bookmaker", *[F.col(f"q.{c}").alias(c) for c in _PRICES], "q.fetched_at")
    )


def latest_market_odds(market_odds: DataFrame) -> DataFrame:
    """The latest quote per (game_id, source), at the market_odds table's grain.

    Works like latest_odds: the greatest (fetched_at, home_prob, away_prob) wins,
    nulls lowest. Rows without game_id, source or fetched_at are dropped.
    """
    prices = ["home_prob", "away_prob"]
    return (
        market_odds.where("game_id is not null and source is not null and fetched_at is not null")
        .groupBy("game_id", "source")
        .agg(F.max(F.struct("fetched_at", *prices)).alias("q"))
        .select("game_id", "source", *[F.col(f"q.{c}").alias(c) for c in prices], "q.fetched_at")
    )


def value_bet_backtest(games: DataFrame, odds: DataFrame, market_odds: DataFrame) -> DataFrame:
    """What one unit on every bet that prediction markets call good value would have returned.

    Per completed game, each bookmaker's and each market's last quote from before
    the game's date counts. The home side's probability is the mean of the
    markets' margin-free ones. A side is backed at a bookmaker when its
    probability times what a won unit returns exceeds 1. One row per season and
    bookmaker with a bet: bets, wins, units returned, and returned per bet.
    """
    g = completed_games(games).select("game_id", "season", "date", "home_win")
    early = lambda quotes: quotes.join(g.select("game_id", "date"), "game_id").where(
        F.col("fetched_at") < F.col("date").cast("timestamp_ntz")
    )
    total = F.col("home_prob") + F.col("away_prob")
    market = (
        latest_market_odds(early(market_odds))
        .where(total > 0)
        .groupBy("game_id")
        .agg(F.avg(F.col("home_prob") / total).alias("p"))
    )
    pays = lambda m: F.when(F.col(m) >= 100, F.col(m) / 100).when(F.col(m) <= -100, -100 / F.col(m))
    sides = F.array(
        F.struct(F.col("p").alias("p"), (1 + pays("home_ml")).alias("back"), (F.col("home_win") == 1).alias("won")),
        F.struct((1 - F.col("p")).alias("p"), (1 + pays("away_ml")).alias("back"), (F.col("home_win") == 0).alias("won")),
    )
    bets = (
        latest_odds(early(odds))
        .join(market, "game_id")
        .join(g, "game_id")
        .select("season", "bookmaker", F.inline(sides))
        .where(F.col("p") * F.col("back") > 1 + 1e-9)
    )
    returned = F.sum(F.when(F.col("won"), F.col("back")).otherwise(0.0))
    return bets.groupBy("season", "bookmaker").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if("won").alias("wins"),
        returned.alias("returned"),
        (returned / F.count(F.lit(1))).alias("return_rate"),
    )


def arbitrage_windows(odds: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    """Spans in which the best prices of both sides, at any bookmakers, sum to less than 1.

    A quote stands until its bookmaker's next one for the game, or for
    `max_age_seconds` if that ends sooner. The prices of a game only change when a
    quote starts or ends. At each of these moments the standing quotes are looked up
    among those of the game's time slot, with slots as long as quotes can stand, so
    that a long feed is never compared with itself as a whole.
    """
    age = max_age_seconds * 1_000_000
    start = F.unix_micros(utc_instant("fetched_at"))
    best = F.max(F.struct(*_PRICES)).alias("q")
    once = dealt_by_game(keyed_quotes(odds)).groupBy("game_id", "bookmaker", "fetched_at").agg(best)
    following = F.lead("start").over(Window.partitionBy("game_id", "bookmaker").orderBy("start"))
    quotes = once.select(
        "game_id", "bookmaker", start.alias("start"),
        moneyline_prob("q.home_ml").alias("home"), moneyline_prob("q.away_ml").alias("away"),
    ).withColumn("until", F.least(following, F.col("start") + age))
    slot = lambda c: F.floor(c / age)
    slots = (
        quotes.withColumn("slot", F.explode(F.sequence(slot(F.col("start")), slot(F.col("until")))))
        .groupBy("game_id", "slot")
        .agg(F.collect_list(F.struct("start", "until", "home", "away")).alias("quotes"))
    )
    ends = F.array_distinct(F.concat("quotes.start", "quotes.until"))
    moments = slots.select("game_id", "quotes", F.explode(F.filter(ends, lambda at: slot(at) == F.col("slot"))).alias("at"))
    standing = F.filter("quotes", lambda q: (q["start"] <= F.col("at")) & (F.col("at") < q["until"]))
    prices = moments.select("game_id", "at", standing.alias("standing")).select(
        "game_id", "at", F.array_min("standing.home").alias("home"), F.array_min("standing.away").alias("away")
    )
    total = F.col("home") + F.col("away")
    by_time = Window.partitionBy("game_id").orderBy("at")
    open_ = prices.select(
        "game_id", "at", F.lead("at").over(by_time).alias("next"), total.alias("total"),
        F.coalesce(total < 1 - 1e-9, F.lit(False)).alias("holds"),
    )
    # Moments outside any span number the spans between them.
    spans = open_.withColumn("span", F.count_if(~F.col("holds")).over(by_time)).where("holds")
    return spans.groupBy("game_id", "span").agg(
        utc_wall_clock(F.timestamp_micros(F.min("at"))).alias("window_start"),
        utc_wall_clock(F.timestamp_micros(F.max("next"))).alias("window_end"),
        F.min("total").alias("lowest_total"),
    ).drop("span")


def dedup_odds_quotes(odds: DataFrame) -> DataFrame:
    """One row per distinct full quote, null equal to null, with how often it was delivered.

    Few quotes repeat, so they are dealt out first: counting them where they are
    read would hold nearly all of them in memory and save nothing.
    """
    dealt = odds.select(*ODDS_COLUMNS).repartition(*ODDS_COLUMNS)
    return dealt.groupBy(*ODDS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def moneyline_implied_prob(odds: DataFrame) -> DataFrame:
    """Each quote's moneylines as implied probabilities, and their sum (the overround)."""
    home = moneyline_prob("home_ml")
    away = moneyline_prob("away_ml")
    return odds.select(
        "game_id",
        "bookmaker",
        "fetched_at",
        "home_ml",
        "away_ml",
        home.alias("home_ml_prob"),
        away.alias("away_ml_prob"),
        (home + away).alias("overround"),
    )


def _with_ends(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Quotes with the first and last fetched_at of their `keys`, as `first` and `last`.

    The rows are sorted by `keys`, which can spill to disk; a table of every
    fetch time in memory would grow with the quotes of a task.
    """
    whole = Window.partitionBy(*keys)
    return quotes.select(
        *keys, "fetched_at", "home_implied_prob", "away_implied_prob",
        F.min("fetched_at").over(whole).alias("first"), F.max("fetched_at").over(whole).alias("last"),
    )


def closing_quotes_per_book(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Per completed game and bookmaker: the mean implied probabilities of its quotes at its
    latest fetched_at earlier than midnight starting the game date.

    Same-day and in-play quotes are left out. Quotes without a bookmaker name
    belong to no bookmaker and are skipped.
    """
    g = completed(games).select("game_id", "date")
    quotes = (
        odds.where(F.col("fetched_at").isNotNull() & F.col("bookmaker").isNotNull())
        .join(g, "game_id")
        .where(F.col("fetched_at") < F.col("date").cast("timestamp_ntz"))
    )
    last = _with_ends(quotes, ["game_id", "bookmaker"]).where(F.col("fetched_at") == F.col("last"))
    return last.groupBy("game_id", "bookmaker").agg(
        F.avg("home_implied_prob").alias("home"), F.avg("away_implied_prob").alias("away")
    )


def closing_consensus_odds(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Per completed game: consensus of each bookmaker's last quote before the game's date began.

    A bookmaker's value is the mean of its quotes at its latest fetched_at that
    is earlier than midnight starting the game date, so same-day and in-play
    quotes are left out. Quotes without a bookmaker name belong to no
    bookmaker and are skipped. Games with no such quote give no row.
    """
    per_game = closing_quotes_per_book(games, odds).groupBy("game_id").agg(
        F.avg("home").alias("closing_home_prob"),
        F.avg("away").alias("closing_away_prob"),
        F.count_distinct("bookmaker").alias("num_bookmakers"),
    )
    g = completed_games(games).select("game_id", "season", "home_win")
    return per_game.join(g, "game_id").select(
        "game_id", "season", "home_win", "closing_home_prob", "closing_away_prob", "num_bookmakers"
    )


def _usable(h: str, a: str) -> F.Column:
    return F.col(h).isNotNull() & F.col(a).isNotNull() & ((F.col(h) + F.col(a)) > 0)


def _scores(p: F.Column, y: F.Column, eps: float = 1e-15) -> tuple:
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return (p - y) * (p - y), -(y * F.ln(pc) + (1 - y) * F.ln(1 - pc))


def bookmaker_accuracy_by_season(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Per bookmaker and season: Brier score and log loss of its closing, margin-free home
    probability against the result.

    A bookmaker's closing value is the one closing_consensus_odds averages;
    p = home / (home + away), used when both are present and their sum is
    positive, and clipped to [1e-15, 1 - 1e-15] for the log loss.
    """
    per_book = closing_quotes_per_book(games, odds)
    h, a = F.col("home"), F.col("away")
    scored = (
        per_book.where(h.isNotNull() & a.isNotNull() & ((h + a) > 0))
        .join(completed_games(games).select("game_id", "season", F.col("home_win").alias("y")), "game_id")
        .withColumn("p", h / (h + a))
    )
    brier, loss = _scores(F.col("p"), F.col("y"))
    return scored.groupBy("bookmaker", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(brier).alias("brier"),
        F.avg(loss).alias("log_loss"),
    )


def odds_line_movement(odds: DataFrame) -> DataFrame:
    """Per (game_id, bookmaker): opening and closing mean home probability and the move."""
    quotes = _with_ends(keyed_quotes(odds), ["game_id", "bookmaker"])
    at = lambda end: F.avg(F.when(F.col("fetched_at") == F.col(end), F.col("home_implied_prob")))
    return (
        quotes.groupBy("game_id", "bookmaker")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            at("first").alias("opening_home_prob"),
            at("last").alias("closing_home_prob"),
        )
        .withColumn("move", F.col("closing_home_prob") - F.col("opening_home_prob"))
    )


def bookmaker_spread(odds: DataFrame) -> DataFrame:
    """Per game: lowest and highest latest home probability across bookmakers, and the spread."""
    return (
        latest_odds(odds)
        .where(F.col("home_implied_prob").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("books"),
            F.min("home_implied_prob").alias("min_home_prob"),
            F.max("home_implied_prob").alias("max_home_prob"),
        )
        .withColumn("spread", F.col("max_home_prob") - F.col("min_home_prob"))
    )


def orphan_odds(odds: DataFrame, games: DataFrame) -> DataFrame:
    """Quotes whose game_id matches no stored game, summarised per game_id.

    The quotes are reduced to one row per game_id before the anti-join, so only
    the summaries meet the games table.
    """
    per_game = (
        odds.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count_distinct("bookmaker").alias("bookmakers"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return per_game.join(games.select("game_id"), "game_id", "left_anti")


def games_without_odds(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Completed stored games that no quote refers to."""
    quoted = odds.select("game_id").where(F.col("game_id").isNotNull()).distinct()
    return (
        completed(games)
        .join(quoted, "game_id", "left_anti")
        .select("game_id", "season", "date", "home_team", "away_team")
    )


def game_start_times(schedule_rows: DataFrame) -> DataFrame:
    """Earliest scheduled start per game id as text, from scanned schedule elements.

    startTimeUTC is an ISO-8601 UTC time such as 2024-10-08T23:00:00Z; it is read
    as a wall-clock time in UTC, comparable to the UTC fetch times of quotes.
    """
    # A direct cast to a zone-less timestamp never passes through the session
    # time zone, so no wall-clock time shifts across a daylight-saving change.
    start = F.regexp_replace("start_time_utc", "Z$", "").try_cast("timestamp_ntz")
    return (
        schedule_rows.where(F.col("id").isNotNull())
        .groupBy(F.col("id").cast("string").alias("game_id"))
        .agg(F.min(start).alias("start_at"))
    )


def late_odds_quotes(odds: DataFrame, schedule_rows: DataFrame) -> DataFrame:
    """Per bookmaker: quotes of games with a known start, and those taken at or after it."""
    starts = game_start_times(schedule_rows).where(F.col("start_at").isNotNull())
    q = odds.where(F.col("fetched_at").isNotNull()).join(starts, "game_id")
    return (
        q.groupBy("bookmaker")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count_if(F.col("fetched_at") >= F.col("start_at")).alias("late_quotes"),
        )
        .withColumn("late_share", F.col("late_quotes") / F.col("quotes"))
    )


def bookmaker_coverage(odds: DataFrame, games: DataFrame) -> DataFrame:
    """Per (bookmaker, season): stored games quoted, quotes and mean overround."""
    both = F.col("home_implied_prob").isNotNull() & F.col("away_implied_prob").isNotNull()
    margin = F.when(both, F.col("home_implied_prob") + F.col("away_implied_prob"))
    return (
        odds.join(games.select("game_id", "season"), "game_id")
        .groupBy("bookmaker", "season")
        .agg(
            F.count_distinct("game_id").alias("games_quoted"),
            F.count(F.lit(1)).alias("quotes"),
            F.avg(margin).alias("avg_overround"),
        )
    )


def median_consensus_odds(odds: DataFrame) -> DataFrame:
    """Per game: approximate medians of the implied probabilities, robust to outliers.

    The percentile sketch returns a value that occurs in the data, with rank error
    bounded by n / QUANTILE_ACCURACY; the counts are exact.
    """
    return odds.groupBy("game_id").agg(
        F.count("home_implied_prob").alias("n_home"),
        F.percentile_approx("home_implied_prob", 0.5, QUANTILE_ACCURACY).alias("median_home_prob"),
        F.count("away_implied_prob").alias("n_away"),
        F.percentile_approx("away_implied_prob", 0.5, QUANTILE_ACCURACY).alias("median_away_prob"),
    )


def approx_games_quoted_per_bookmaker(odds: DataFrame) -> DataFrame:
    """Per bookmaker: exact quote count and a sketch estimate of distinct games quoted."""
    return odds.groupBy("bookmaker").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.approx_count_distinct("game_id", DISTINCT_RSD).alias("approx_games"),
    )


def overround_quantiles_by_bookmaker(odds: DataFrame) -> DataFrame:
    """Per bookmaker: approximate 10th, 50th and 90th percentiles of home + away probability."""
    s = F.col("home_implied_prob") + F.col("away_implied_prob")
    return (
        odds.where(s.isNotNull())
        .groupBy("bookmaker")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(s, [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("p"),
        )
        .select("bookmaker", "n", *[F.col("p")[i].alias(f"p{q}") for i, q in enumerate([10, 50, 90])])
    )


def consensus_accuracy_by_season(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Per season: Brier score and log loss of the margin-free bookmaker consensus.

    p = home / (home + away) of the consensus means; p is clipped to
    [1e-15, 1 - 1e-15] for the log loss.
    """
    eps = 1e-15
    cons = consensus_odds(odds)
    h, a = F.col("home_implied_prob"), F.col("away_implied_prob")
    joined = (
        completed_games(games)
        .select("game_id", "season", F.col("home_win").alias("y"))
        .join(cons, "game_id")
        .where(h.isNotNull() & a.isNotNull() & ((h + a) > 0))
        .withColumn("p", h / (h + a))
        .withColumn("pc", F.least(F.greatest("p", F.lit(eps)), F.lit(1 - eps)))
    )
    y, p, pc = F.col("y"), F.col("p"), F.col("pc")
    return joined.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg((p - y) * (p - y)).alias("brier"),
        F.avg(-(y * F.ln(pc) + (1 - y) * F.ln(1 - pc))).alias("log_loss"),
        F.avg(y.cast("double")).alias("home_win_rate"),
    )


def market_vs_book_accuracy(games: DataFrame, odds: DataFrame, market_odds: DataFrame) -> DataFrame:
    """Per season: Brier score and log loss of the margin-free bookmaker consensus and of the
    prediction-market consensus, on the completed games both quote with usable prices.

    Each side's p = home / (home + away) of its consensus means, used when both
    means are present and their sum is positive; clipped for the log loss.
    """
    book = consensus_odds(odds).select(
        "game_id", F.col("home_implied_prob").alias("bh"), F.col("away_implied_prob").alias("ba")
    )
    market = market_consensus(market_odds).select(
        "game_id", F.col("home_prob").alias("mh"), F.col("away_prob").alias("ma")
    )
    both = (
        completed_games(games)
        .select("game_id", "season", F.col("home_win").alias("y"))
        .join(book, "game_id")
        .join(market, "game_id")
        .where(_usable("bh", "ba") & _usable("mh", "ma"))
    )
    y = F.col("y")
    book_brier, book_loss = _scores(F.col("bh") / (F.col("bh") + F.col("ba")), y)
    market_brier, market_loss = _scores(F.col("mh") / (F.col("mh") + F.col("ma")), y)
    return both.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(book_brier).alias("book_brier"),
        F.avg(book_loss).alias("book_log_loss"),
        F.avg(market_brier).alias("market_brier"),
        F.avg(market_loss).alias("market_log_loss"),
    )


def closing_line_value(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Per bookmaker: how far its opening home probability sits from the closing consensus.

    Over completed games where the bookmaker's opening value (odds_line_movement)
    and the game's closing consensus (closing_consensus_odds) are both present,
    and the opening was quoted before the game's date, as the closing was:
    games, mean signed gap (opening minus closing) and mean absolute gap. A book
    whose openings sit close to where the market closes is quick to price news.
    """
    dates = completed(games).select("game_id", "date")
    early = odds.join(dates, "game_id").where(F.col("fetched_at") < F.col("date").cast("timestamp_ntz"))
    opening = odds_line_movement(early.drop("date")).select("game_id", "bookmaker", "opening_home_prob")
    closing = closing_consensus_odds(games, odds).select("game_id", "closing_home_prob")
    gap = F.col("opening_home_prob") - F.col("closing_home_prob")
    return (
        opening.join(closing, "game_id")
        .where(gap.isNotNull())
        .groupBy("bookmaker")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.avg(gap).alias("mean_gap"),
            F.avg(F.abs(gap)).alias("mean_abs_gap"),
        )
    )


def consensus_by_hours_to_start(games: DataFrame, odds: DataFrame, schedule_rows: DataFrame) -> DataFrame:
    """How the quoted home probability moves as completed games approach their start.

    For quotes with a home probability taken before the game's scheduled start
    (earliest start over its schedule elements): hours_to_start is the whole
    number of hours between fetch and start (0 for the last hour). Per
    (season, hours_to_start): quotes, games quoted, and the mean home
    probability.
    """
    starts = game_start_times(schedule_rows).where(F.col("start_at").isNotNull())
    g = completed(games).select("game_id", "season")
    hours = F.floor(
        (F.unix_micros(utc_instant("start_at")) - F.unix_micros(utc_instant("fetched_at"))) / 3_600_000_000
    ).cast("int")
    early = (
        odds.where(F.col("fetched_at").isNotNull() & F.col("home_implied_prob").isNotNull())
        .join(starts, "game_id")
        .join(g, "game_id")
        .where(F.col("fetched_at") < F.col("start_at"))
        .select("game_id", "season", hours.alias("hours_to_start"), "home_implied_prob")
    )
    # Dealt out by game first, so that no task holds the hours of all games.
    per_game = early.repartition("game_id", "hours_to_start").groupBy("season", "hours_to_start", "game_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("home_implied_prob").alias("total")
    )
    return per_game.groupBy("season", "hours_to_start").agg(
        F.sum("n").alias("quotes"),
        F.count(F.lit(1)).alias("games"),
        (F.sum("total") / F.sum("n")).alias("mean_home_prob"),
    )


def favourite_longshot_bias(games: DataFrame, odds: DataFrame, bands: int = 20) -> DataFrame:
    """Realised home-win rate against the margin-free consensus, per probability band.

    p = home / (home + away) of each completed game's consensus means (both
    present, positive sum); band_low is the lower edge of the one of `bands` equal
    bands that holds p, edges included up to rounding. Per band: games, mean p and
    the home-win rate. Bands where the win rate sits below mean p are priced too high.
    """
    cons = consensus_odds(odds)
    h, a = F.col("home_implied_prob"), F.col("away_implied_prob")
    p = h / (h + a)
    return (
        completed_games(games)
        .select("game_id", F.col("home_win").alias("y"))
        .join(cons, "game_id")
        .where(_usable("home_implied_prob", "away_implied_prob"))
        .withColumn("p", p)
        .groupBy((F.floor(F.col("p") * bands + 1e-9) / bands).alias("band_low"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.avg("p").alias("mean_prob"),
            F.avg(F.col("y").cast("double")).alias("home_win_rate"),
        )
    )
