-- Team codes in directory order.
SELECT CAST(row_number() OVER (ORDER BY team_pos) - 1 AS BIGINT) AS team_order, abbr AS team
FROM team_directory
