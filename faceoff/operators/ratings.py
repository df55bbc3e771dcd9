"""Least-squares team ratings per season with one common home edge.

Per season, home edge h and ratings r minimise
    sum over games (home_score - away_score - h - r_home + r_away)^2,
and among all minimisers the one with the least h^2 + sum r^2 is returned, so
each connected group of teams has ratings summing to zero.

Games are first reduced to one row per (season, home, away) pair with a count
and a goal-difference sum.

The solver is conjugate gradient on the normal equations, started at zero: its
iterates stay in the row space of the design, so it converges to the
minimum-norm solution. Each iteration is two joins and two aggregations of the
pair table against the per-season parameter vector, all seasons at once. The
vector is written to the checkpoint folder every iteration and read back, which
keeps the plan short; it replaces the one before. Only one number per iteration
(the largest remaining relative residual) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.operators.games import completed
from faceoff.session import Replaced, materialize

HOME = "\u0000home_edge"  # parameter name of the home edge; sorts before any team code

def _pairs(games: DataFrame) -> DataFrame:
    g = completed(games).where(
        F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
        & (F.col("home_team") != F.col("away_team"))
    )
    return g.groupBy("season", F.col("home_team").alias("home"), F.col("away_team").alias("away")).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(F.col("home_score") - F.col("away_score")).cast("double").alias("d"),
    )


def _apply_normal(pairs: DataFrame, vec: DataFrame, col: str) -> DataFrame:
    """(season, param, value) of A^T A v for v = vec[col]; with col=None, A^T b."""
    v = vec.select("season", "param", F.col(col).alias("v"))
    h = v.where(F.col("param") == HOME).select("season", F.col("v").alias("vh"))
    t = v.where(F.col("param") != HOME)
    joined = (
        pairs.join(h, "season", "left")
        .join(t.select("season", F.col("param").alias("home"), F.col("v").alias("vhome")), ["season", "home"], "left")
        .join(t.select("season", F.col("param").alias("away"), F.col("v").alias("vaway")), ["season", "away"], "left")
    )
    av = F.coalesce("vh", F.lit(0.0)) + F.coalesce("vhome", F.lit(0.0)) - F.coalesce("vaway", F.lit(0.0))
    w = joined.select("season", "home", "away", (F.col("n") * av).alias("w"))
    return _transpose(w)


def _transpose(w: DataFrame) -> DataFrame:
    """A^T applied to per-pair weights w: the home edge sums all; a team adds home, subtracts away."""
    parts = w.select(
        "season",
        F.inline(
            F.array(
                F.struct(F.lit(HOME).alias("param"), F.col("w").alias("w")),
                F.struct(F.col("home").alias("param"), F.col("w").alias("w")),
                F.struct(F.col("away").alias("param"), (-F.col("w")).alias("w")),
            )
        ),
    )
    return parts.groupBy("season", "param").agg(F.sum("w").alias("value"))


def _with_season_total(df: DataFrame, expr, name: str) -> DataFrame:
    """Attach a per-season sum: a partial aggregation, then a join of one row per season."""
    totals = df.groupBy("season").agg(F.sum(expr).alias(name))
    return df.join(F.broadcast(totals), "season", "left")


def season_goal_ratings(games: DataFrame, tol: float = 1e-13, max_iter: int = 1000) -> DataFrame:
    """One row per (season, team): rating, the season's home_edge, and games counted.

    The solver writes its state under spark.checkpoint.dir. It raises when some
    season's residual is still above `tol`, relative to its start, after
    `max_iter` steps, instead of returning unfinished ratings.
    """
    pairs = materialize(_pairs(games), "ratings-pairs")
    return _ratings_rows(pairs, _conjugate_gradient(pairs, tol, max_iter))


def league_goal_ratings(games: DataFrame, directory: DataFrame) -> DataFrame:
    """season_goal_ratings apart for each league: home edges that can be compared.

    A team belongs to the league of its first row in directory order. Games
    between leagues, or of a team without one, are left out.
    """
    league = directory.groupBy("abbr").agg(F.min_by(F.struct("league"), "team_pos").alias("of"))
    side = lambda s: league.select(F.col("abbr").alias(f"{s}_team"), F.col("of.league").alias(f"_{s}"))
    inside = games.join(side("home"), "home_team").join(side("away"), "away_team").where("_home = _away")
    # The solver keeps seasons apart; here each league's season is one of its own.
    apart = F.concat(F.col("_home"), F.lit("\u0000"), F.col("season"))
    rated = season_goal_ratings(inside.withColumn("season", apart).select(*games.columns))
    part = F.split("season", "\u0000", 2)
    return rated.select(
        part[0].alias("league"), part[1].alias("season"), "team", "rating", "home_edge", "games"
    )


def _conjugate_gradient(pairs: DataFrame, tol: float, max_iter: int) -> DataFrame:
    """(season, param, x) by conjugate gradient on the normal equations, all seasons at once."""
    c = _transpose(pairs.select("season", "home", "away", F.col("d").alias("w")))
    # x = 0, r = c - M x = c, p = r
    vec = c.select(
        "season",
        "param",
        F.lit(0.0).alias("x"),
        F.col("value").alias("r"),
        F.col("value").alias("p"),
    )
    vec = _with_season_total(vec, F.col("r") * F.col("r"), "rr").withColumn("rr0", F.col("rr"))
    states = Replaced(pairs.sparkSession, "ratings-vector")
    vec = states.write(vec)
    for step in range(max_iter + 1):
        worst = vec.agg(F.max(F.try_divide(F.col("rr"), F.col("rr0")))).first()[0]
        if worst is None or worst <= tol * tol:
            break
        if step == max_iter:
            raise RuntimeError(f"ratings did not converge in {max_iter} steps: residual {worst**0.5:.1e}")
        mp = _apply_normal(pairs, vec, "p").withColumnRenamed("value", "mp")
        j = vec.join(mp, ["season", "param"], "left").withColumn("mp", F.coalesce("mp", F.lit(0.0)))
        j = _with_season_total(j, F.col("p") * F.col("mp"), "pmp")
        alpha = F.when((F.col("pmp") > 0) & (F.col("rr") > 0), F.col("rr") / F.col("pmp")).otherwise(0.0)
        j = (
            j.withColumn("alpha", alpha)
            .withColumn("x", F.col("x") + F.col("alpha") * F.col("p"))
            .withColumn("r", F.col("r") - F.col("alpha") * F.col("mp"))
        )
        j = _with_season_total(j, F.col("r") * F.col("r"), "rr_new")
        beta = F.when(F.col("rr") > 0, F.col("rr_new") / F.col("rr")).otherwise(0.0)
        vec = j.select(
            "season",
            "param",
            "x",
            "r",
            (F.col("r") + beta * F.col("p")).alias("p"),
            F.col("rr_new").alias("rr"),
            "rr0",
        )
        vec = states.write(vec)
    return vec.select("season", "param", "x")


def _ratings_rows(pairs: DataFrame, solution: DataFrame) -> DataFrame:
    edge = solution.where(F.col("param") == HOME).select("season", F.col("x").alias("home_edge"))
    counts = (
        pairs.select("season", F.explode(F.array("home", "away")).alias("team"), "n")
        .groupBy("season", "team")
        .agg(F.sum("n").cast("bigint").alias("games"))
    )
    ratings = solution.where(F.col("param") != HOME).select(
        "season", F.col("param").alias("team"), F.col("x").alias("rating")
    )
    return (
        ratings.join(edge, "season", "left")
        .join(counts, ["season", "team"])
        .select("season", "team", "rating", F.coalesce("home_edge", F.lit(0.0)).alias("home_edge"), "games")
    )
