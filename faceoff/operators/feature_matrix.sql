-- game_id and the fifteen features in fixed order.
WITH g AS (SELECT game_id, season, date, home_team, away_team, home_score, away_score,
                  CAST(home_win AS INTEGER) AS home_win, went_to_ot
           FROM games WHERE home_win IS NOT NULL),
     h AS (SELECT season, home_team AS team, count(*) AS n FROM g GROUP BY 1, 2),
     a AS (SELECT season, away_team AS team, count(*) AS n FROM g GROUP BY 1, 2),
     gp AS (SELECT coalesce(h.season, a.season) AS season, coalesce(h.team, a.team) AS team,
                   coalesce(h.n, 0) + coalesce(a.n, 0) AS games_played
            FROM h FULL OUTER JOIN a ON h.season = a.season AND h.team = a.team),
     m AS (SELECT s.season, s.team, s.cf_pct, s.xgf_pct,
                  CAST(s.hdcf AS DOUBLE) / NULLIF(s.hdcf + s.hdca, 0) AS hdcf_pct,
                  CAST(s.goals_for AS DOUBLE) / NULLIF(gp.games_played, 0) AS gf_per_game,
                  CAST(s.goals_against AS DOUBLE) / NULLIF(gp.games_played, 0) AS ga_per_game
           FROM team_game_stats s LEFT JOIN gp ON s.season = gp.season AND s.team = gp.team),
     j AS (SELECT g.*,
                  hm.cf_pct AS home_cf_pct, hm.xgf_pct AS home_xgf_pct, hm.hdcf_pct AS home_hdcf_pct,
                  hm.gf_per_game AS home_gf_per_game, hm.ga_per_game AS home_ga_per_game,
                  am.cf_pct AS away_cf_pct, am.xgf_pct AS away_xgf_pct, am.hdcf_pct AS away_hdcf_pct,
                  am.gf_per_game AS away_gf_per_game, am.ga_per_game AS away_ga_per_game
           FROM g
           LEFT JOIN m hm ON hm.season = g.season AND hm.team = g.home_team
           LEFT JOIN m am ON am.season = g.season AND am.team = g.away_team),
     f AS (SELECT j.*,
                  home_cf_pct - away_cf_pct AS cf_pct_diff,
                  home_xgf_pct - away_xgf_pct AS xgf_pct_diff,
                  home_hdcf_pct - away_hdcf_pct AS hdcf_pct_diff,
                  home_gf_per_game - away_gf_per_game AS gf_per_game_diff,
                  home_ga_per_game - away_ga_per_game AS ga_per_game_diff
           FROM j)
SELECT game_id, home_cf_pct, home_xgf_pct, home_hdcf_pct, home_gf_per_game, home_ga_per_game, away_cf_pct, away_xgf_pct, away_hdcf_pct, away_gf_per_game, away_ga_per_game, cf_pct_diff, xgf_pct_diff, hdcf_pct_diff, gf_per_game_diff, ga_per_game_diff FROM f
