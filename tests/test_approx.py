"""Sketch-based queries against exact brute-force answers within their stated bounds."""

import numpy as np
import pandas as pd

from faceoff.operators import odds
from faceoff.sources.tables import Tables


def _rank_ok(values: np.ndarray, picked: float, q: float) -> bool:
    """Some rank of `picked` (1-based, ascending) lies within 0.01 n + 1 of q n."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, picked, "left") + 1
    hi = np.searchsorted(v, picked, "right")
    if hi < lo:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n + 1


def test_median_consensus_within_rank_bound(spark, tables_sf001):
    raw = Tables(spark, tables_sf001).odds
    got = odds.median_consensus_odds(raw).toPandas().set_index("game_id")
    pdf = raw.toPandas()
    for gid, grp in pdf.groupby("game_id"):
        for side in ["home", "away"]:
            vals = grp[f"{side}_implied_prob"].dropna().to_numpy()
            row = got.loc[gid]
            assert row[f"n_{side}"] == len(vals)
            if len(vals) == 0:
                assert pd.isna(row[f"median_{side}_prob"])
            else:
                assert _rank_ok(vals, row[f"median_{side}_prob"], 0.5)


def test_overround_quantiles_within_rank_bound(spark, tables_odd):
    raw = Tables(spark, tables_odd).odds
    got = odds.overround_quantiles_by_bookmaker(raw).toPandas()
    pdf = raw.toPandas()
    pdf["s"] = pdf.home_implied_prob + pdf.away_implied_prob
    pdf = pdf[pdf.s.notna()]
    assert len(got) == pdf.bookmaker.nunique(dropna=False)
    for r in got.itertuples():
        vals = pdf[pdf.bookmaker.isna()].s if r.bookmaker is None else pdf[pdf.bookmaker == r.bookmaker].s
        assert r.n == len(vals)
        for q, picked in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert _rank_ok(vals.to_numpy(), picked, q)


def test_approx_games_quoted_within_bound(spark, tables_odd):
    raw = Tables(spark, tables_odd).odds
    got = odds.approx_games_quoted_per_bookmaker(raw).toPandas()
    pdf = raw.toPandas()
    assert len(got) == pdf.bookmaker.nunique(dropna=False)
    for r in got.itertuples():
        rows = pdf[pdf.bookmaker.isna()] if r.bookmaker is None else pdf[pdf.bookmaker == r.bookmaker]
        exact = rows.game_id.nunique()
        assert r.quotes == len(rows)
        assert abs(r.approx_games - exact) <= max(0.05 * exact, 2)
