"""Looking ahead: games still to play, how they may end, and who may finish first."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.asof import with_last_change
from faceoff.functions.columns import parse_game_date
from faceoff.operators.games import completed, completed_games, team_game_log
from faceoff.operators.odds import consensus_odds, latest_odds
from faceoff.operators.pregame import closing_share
from faceoff.operators.records import team_season_records
from faceoff.operators.rolling import DEFAULT_BUCKET_DAYS, ROLLING_COLUMNS, carried_history, matchup_rolling_form
from faceoff.schemas import DEFAULT_ROLLING_WINDOW
from faceoff.session import materialize

SEASONS_PLAYED = 10_000
SEASONS_PER_BLOCK = 100
REGULAR = 2

FORM = [f"{side}_{c}" for side in ("home", "away") for c in ROLLING_COLUMNS]


def _home_share(consensus: DataFrame, name: str) -> DataFrame:
    """(game_id, name): the consensus home probability without the bookmakers' margin."""
    home, away = F.col("home_implied_prob"), F.col("away_implied_prob")
    return consensus.select("game_id", F.try_divide(home, home + away).alias(name))


# ---------------------------------------------------------------- the season's end


def games_left(games: DataFrame, schedule_rows: DataFrame, season: str) -> DataFrame:
    """(game_id, home, away) of the season's scheduled regular games without a result.

    A team that one copy of the schedule leaves out is taken from another copy;
    games that lack a side in all of them are left out.
    """
    listed = (F.col("gameType") == REGULAR) & (F.col("season") == F.lit(season).cast("long"))
    scheduled = (
        schedule_rows.where("id is not null")
        .groupBy(F.col("id").cast("string").alias("game_id"))
        .agg(F.max("home_abbrev").alias("home"), F.max("away_abbrev").alias("away"), F.max(listed).alias("listed"))
        .where("listed and home is not null and away is not null")
    )
    return scheduled.drop("listed").join(completed(games).select("game_id"), "game_id", "left_anti")


def season_title_odds(
    games: DataFrame,
    schedule_rows: DataFrame,
    directory: DataFrame,
    odds: DataFrame,
    season: str = "20252026",
    seasons_played: int = SEASONS_PLAYED,
    seed: int = 0,
) -> DataFrame:
    """Each team's expected wins, and its chance to end the season with the most wins in its league.

    Remaining games are won by the home side with the bookmakers' margin-free
    consensus probability, or 0.5 without one. Expected wins are exact. Teams of a
    league depend on each other's results, so the chance of a title comes from
    playing out the rest of the season `seasons_played` times; its standard error is
    at most 0.5 / sqrt(seasons_played). Who wins a game in which of these seasons
    follows from a hash of both and `seed`, so both teams' rows agree wherever they
    are computed, and reruns give the same chances. Teams level at the top all count.
    """
    teams = directory.groupBy(F.col("abbr").alias("team")).agg(F.min_by("league", "team_pos").alias("league"))
    won = team_season_records(games).where(F.col("season") == season).select("team", "wins")
    p = F.coalesce("p", F.lit(0.5))
    left = games_left(games, schedule_rows, season).join(_home_share(consensus_odds(odds), "p"), "game_id", "left")
    sides = F.array(
        F.struct(F.col("home").alias("team"), F.lit(True).alias("at_home")),
        F.struct(F.col("away").alias("team"), F.lit(False).alias("at_home")),
    )
    to_play = materialize(left.select("game_id", p.alias("p"), F.inline(sides)), "games-to-play")
    expected = to_play.groupBy("team").agg(
        F.count(F.lit(1)).alias("remaining"), F.sum(F.when(F.col("at_home"), F.col("p")).otherwise(1 - F.col("p"))).alias("more")
    )
    table = materialize(
        teams.join(won, "team", "left").join(expected, "team", "left").na.fill(0).withColumn("wins", F.col("wins").cast("long")),
        "season-table",
    )
    # One row for what each team has, and one for each game that it still plays.
    have = table.select("league", "team", F.col("wins").alias("have"))
    plays = to_play.join(table.select("league", "team"), "team")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(-(-seasons_played // SEASONS_PER_BLOCK) - 1))).alias("block")
    rows = have.unionByName(plays, allowMissingColumns=True).select("*", blocks).repartition("league", "block")
    number = F.explode(F.sequence(F.lit(0), F.lit(SEASONS_PER_BLOCK - 1)))
    draw = F.pmod(F.xxhash64("game_id", "block", "number", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    gained = F.coalesce("have", ((draw < F.col("p")) == F.col("at_home")).cast("long"))
    ends = (
        rows.withColumn("number", number)
        .groupBy("league", "block", "number", "team")
        .agg(F.sum(gained).alias("total"))
        .withColumn("best", F.max("total").over(Window.partitionBy("league", "block", "number")))
    )
    titles = ends.groupBy("team").agg(F.avg((F.col("total") == F.col("best")).cast("double")).alias("title_prob"))
    return table.join(titles, "team").select(
        "league", "team", "wins", "remaining", (F.col("wins") + F.col("more")).alias("expected_wins"), "title_prob"
    )


# ---------------------------------------------------------------- single games


def upcoming_games(games: DataFrame, schedule_rows: DataFrame) -> DataFrame:
    """(game_id, date, home_team, away_team) of regular games that are neither final nor stored with a result.

    Copies of a game may disagree; of those that name both teams and a real date,
    the one that is last by (date, home team, away team) counts.
    """
    copy = F.struct(parse_game_date("gameDate").alias("date"), F.col("home_abbrev").alias("home_team"), F.col("away_abbrev").alias("away_team"))
    whole = parse_game_date("gameDate").isNotNull() & F.col("home_abbrev").isNotNull() & F.col("away_abbrev").isNotNull()
    return (
        schedule_rows.where("id is not null")
        .groupBy(F.col("id").cast("string").alias("game_id"))
        .agg(
            F.max(F.when(whole, copy)).alias("copy"),
            F.max(F.col("gameType") == REGULAR).alias("regular"),
            F.max(F.col("gameState").isin("OFF", "FINAL")).alias("final"),
        )
        .where("regular and copy is not null and not coalesce(final, false)")
        .join(completed(games).select("game_id"), "game_id", "left_anti")
        .select("game_id", "copy.*")
    )


def form_after_each_date(games: DataFrame, window: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    """(team, date, form): each team's form over its last `window` games, that date's included."""
    rows = carried_history(team_game_log(games), window, DEFAULT_BUCKET_DAYS)
    last = Window.partitionBy("team", "_bucket").orderBy("date", "game_id", "perspective").rowsBetween(1 - window, 0)
    values = [F.avg("team_win"), F.avg("goals_for"), F.avg("goals_against"), F.count(F.lit(1))]
    form = F.struct(*[v.over(last).alias(c) for v, c in zip(values, ROLLING_COLUMNS)])
    return (
        rows.withColumn("form", form)
        .where(~F.col("_carry"))
        .groupBy("team", "date")
        .agg(F.max_by("form", F.struct("game_id", "perspective")).alias("form"))
    )


def with_form_before(fixtures: DataFrame, games: DataFrame, window: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    """`fixtures` (game_id, date, home_team, away_team) with both teams' form from earlier dates."""
    after = materialize(form_after_each_date(games, window), "form-by-date")
    year = lambda date: F.year(date)
    out = fixtures
    for side in ("home", "away"):
        changes = after.withColumnRenamed("team", f"{side}_team")
        out = with_last_change(out, changes, [f"{side}_team"], "date", F.col("form"), f"_{side}", year, at_once=False)
    columns = [F.col(f"_{side}.{c}").alias(f"{side}_{c}") for side in ("home", "away") for c in ROLLING_COLUMNS]
    return out.select(*fixtures.columns, *columns).na.fill(0, [c for c in FORM if c.endswith("available")])


def _form_vector() -> list:
    """Stages that turn the form columns into a feature vector; missing form is 0 and says so."""
    return [VectorAssembler(inputCols=[f"_{c}" for c in FORM] + ["_home_new", "_away_new"], outputCol="_features")]


def _form_numbers(df: DataFrame) -> DataFrame:
    filled = {f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FORM}
    new = {f"_{s}_new": F.col(f"{s}_rolling_win_pct").isNull().cast("double") for s in ("home", "away")}
    return df.withColumns({**filled, **new})


def upcoming_game_forecasts(
    games: DataFrame, schedule_rows: DataFrame, odds: DataFrame, window: int = DEFAULT_ROLLING_WINDOW
) -> DataFrame:
    """Every regular game still to play, with both teams' form, a learned home-win probability and the odds.

    The probability comes from a logistic regression on the form before all
    completed games. It never sees odds, so the bookmakers' consensus beside it is
    a second opinion. Until home and away sides have both won, it is 0.5.
    """
    played = materialize(_form_numbers(matchup_rolling_form(games, window)).withColumn("_label", F.col("home_win").cast("double")), "played-form")
    fixtures = materialize(with_form_before(upcoming_games(games, schedule_rows), games, window), "upcoming-form")
    quoted = fixtures.join(_home_share(consensus_odds(odds), "consensus_home_prob"), "game_id", "left")
    if played.select("_label").distinct().count() == 2:
        learner = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01)
        scored = Pipeline(stages=[*_form_vector(), learner]).fit(played).transform(_form_numbers(quoted))
        prob = vector_to_array("probability")[1]
    else:
        scored, prob = quoted, F.lit(0.5)
    return scored.select(
        "game_id", "date", "home_team", "away_team", *FORM, "consensus_home_prob", prob.alias("home_win_prob")
    )


# ---------------------------------------------------------------- corrected odds


def pregame_book_prob(games: DataFrame, odds: DataFrame) -> DataFrame:
    """(game_id, season, home_win, book_home_prob) of completed games that bookmakers priced before their date."""
    means = closing_share(games, latest_odds, odds, "home_implied_prob", "away_implied_prob", "book_home_prob")
    return completed_games(games).select("game_id", "season", "home_win").join(means, "game_id")


def calibrated_consensus(games: DataFrame, odds: DataFrame) -> DataFrame:
    """The bookmakers' pre-game home probability, corrected by how often such games were won before.

    For every season but the first, a non-decreasing function of the consensus is
    fitted to the results of all earlier seasons. Games are first reduced to one row
    per season and probability, rounded to three decimals, so each fit sees at most
    1,001 rows however many games there were.
    """
    scored = pregame_book_prob(games, odds).withColumn("consensus_prob", F.round("book_home_prob", 3)).drop("book_home_prob")
    scored = materialize(scored, "scored-games")
    results = scored.groupBy("season", "consensus_prob").agg(F.sum("home_win").alias("won"), F.count(F.lit(1)).alias("n"))
    results = materialize(results, "results-by-probability")
    seasons = sorted(r.season for r in results.select("season").distinct().collect())
    out = games.sparkSession.createDataFrame(
        [], "game_id string, season string, home_win int, consensus_prob double, calibrated_prob double, trained_games long"
    )
    for season in seasons[1:]:
        earlier = results.where(F.col("season") < season).groupBy("consensus_prob").agg(F.sum("won").alias("won"), F.sum("n").alias("n"))
        shares = earlier.select("consensus_prob", (F.col("won") / F.col("n")).alias("share"), F.col("n").cast("double").alias("weight"))
        model = IsotonicRegression(
            featuresCol="consensus_prob", labelCol="share", weightCol="weight", predictionCol="calibrated_prob"
        ).fit(shares)
        trained = earlier.agg(F.sum("n").alias("n")).first().n
        part = model.transform(scored.where(F.col("season") == season)).withColumn("trained_games", F.lit(trained).cast("long"))
        out = out.unionByName(part)
    return out
