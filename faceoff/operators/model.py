"""Home-win probability learned from prediction-safe rolling form.

Only the rolling form (strictly earlier dates) feeds the model; the season
features are left out because they include results after the game. Fitting
and scoring run on the cluster through Spark ML; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.operators.rolling import matchup_rolling_form
from faceoff.session import materialize

FORM_FEATURES = [
    "home_rolling_win_pct",
    "home_rolling_gf_per_game",
    "home_rolling_ga_per_game",
    "home_rolling_games_available",
    "away_rolling_win_pct",
    "away_rolling_gf_per_game",
    "away_rolling_ga_per_game",
    "away_rolling_games_available",
    "win_pct_diff",
    "gf_per_game_diff",
    "ga_per_game_diff",
]

TRAIN_SEASONS = ["20212022", "20222023", "20232024"]
SCORE_SEASONS = ["20242025", "20252026"]


def form_features(games: DataFrame, window: int = 10) -> DataFrame:
    """matchup_rolling_form with double features and 'has history' flags for imputed values."""
    form = matchup_rolling_form(games, window)
    return form.select(
        "game_id",
        "season",
        "home_win",
        *[F.col(c).cast("double").alias(c) for c in FORM_FEATURES],
        F.col("home_rolling_win_pct").isNull().cast("double").alias("home_no_history"),
        F.col("away_rolling_win_pct").isNull().cast("double").alias("away_no_history"),
    )


def home_win_model(
    games: DataFrame,
    train_seasons: list[str] | None = None,
    score_seasons: list[str] | None = None,
    window: int = 10,
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit logistic regression on earlier seasons, score later completed games.

    Missing form (no earlier games) is imputed with training means and marked
    by a flag feature. Returns game_id, season, home_win and home_win_prob.
    """
    train_seasons = train_seasons or TRAIN_SEASONS
    score_seasons = score_seasons or SCORE_SEASONS
    # The rolling windows run once for imputing, fitting and scoring.
    data = materialize(form_features(games, window), "form-features")
    train = data.where(F.col("season").isin(*train_seasons)).withColumn(
        "label", F.col("home_win").cast("double")
    )
    imputed = [f"{c}_filled" for c in FORM_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=FORM_FEATURES, outputCols=imputed, strategy="mean"),
            VectorAssembler(
                inputCols=imputed + ["home_no_history", "away_no_history"],
                outputCol="features",
                handleInvalid="keep",
            ),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(data.where(F.col("season").isin(*score_seasons)))
    return scored.select(
        "game_id",
        "season",
        "home_win",
        vector_to_array("probability")[1].alias("home_win_prob"),
    )


def team_form_vs_market(games: DataFrame, consensus: DataFrame, window: int = 10) -> DataFrame:
    """Per scored season: log loss of the rolling-form model against the bookmaker consensus.

    Both are scored on the same completed games: those the model scores and
    whose consensus means are present with a positive sum. The consensus is
    made margin-free as home / (home + away); probabilities are clipped to
    [1e-15, 1 - 1e-15].
    """
    eps = 1e-15
    scored = home_win_model(games, window=window)
    h, a = F.col("home_implied_prob"), F.col("away_implied_prob")
    joined = scored.join(consensus, "game_id").where(h.isNotNull() & a.isNotNull() & ((h + a) > 0))
    y = F.col("home_win")

    def loss(p):
        pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        return -(y * F.ln(pc) + (1 - y) * F.ln(1 - pc))

    return joined.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(loss(F.col("home_win_prob"))).alias("model_log_loss"),
        F.avg(loss(h / (h + a))).alias("market_log_loss"),
    )
