-- Team statistics under the directory's team codes.
WITH d AS (SELECT DISTINCT abbr, upper(regexp_replace(abbr, '[^A-Za-z0-9]', '', 'g')) AS plain FROM team_directory),
     u AS (SELECT plain, min(abbr) AS match FROM d WHERE plain <> '' GROUP BY plain HAVING count(*) = 1),
     r AS (SELECT s.*, s.team IN (SELECT abbr FROM d) AS listed, u.match AS found
           FROM team_game_stats s LEFT JOIN u ON u.plain = upper(regexp_replace(s.team, '[^A-Za-z0-9]', '', 'g'))),
     c AS (SELECT *, CASE WHEN NOT listed THEN found END AS match FROM r),
     k AS (SELECT *, coalesce(match, team) AS claim, CASE WHEN match IS NULL THEN game_id ELSE season || '_' || match END AS gid FROM c),
     n AS (SELECT *, count(*) OVER (PARTITION BY claim, season) + count(*) OVER (PARTITION BY claim, gid) AS claims FROM k),
     t AS (SELECT *, CASE WHEN listed THEN 'same' WHEN match IS NULL THEN 'unmatched'
                          WHEN claims > 2 THEN 'conflict' ELSE 'repaired' END AS status FROM n)
SELECT CASE WHEN status = 'repaired' THEN gid ELSE game_id END AS game_id,
       CASE WHEN status = 'repaired' THEN claim ELSE team END AS team,
       season, is_home, goals_for, goals_against, shots_for, shots_against, cf_pct, xgf_pct, hdcf, hdca,
       team AS source_team, status
FROM t
