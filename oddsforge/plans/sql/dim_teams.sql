-- One row per sport and team name, seen as either side of a game (DuckDB dialect).
SELECT md5(concat(ifnull(name, ''), '|', ifnull(sport_key, ''))) AS team_key,
       name AS team_name, sport_key, min(snapshot_time) AS valid_from,
       NULL::TIMESTAMP AS valid_to, TRUE AS is_current
FROM (SELECT unnest([home_team, away_team]) AS name, sport_key, snapshot_time FROM odds_snapshots)
GROUP BY name, sport_key
