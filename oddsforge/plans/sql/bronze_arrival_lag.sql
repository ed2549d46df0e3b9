-- bronze_arrival_lag: reference statement over the pipeline's tables (DuckDB dialect).
WITH r AS (
  SELECT bronze_key, CASE WHEN regexp_full_match(CASE WHEN ends_with(split_part(bronze_key, '/', -1), '.json') THEN left(split_part(bronze_key, '/', -1), length(split_part(bronze_key, '/', -1)) - 5) ELSE split_part(bronze_key, '/', -1) END, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(CASE WHEN ends_with(split_part(bronze_key, '/', -1), '.json') THEN left(split_part(bronze_key, '/', -1), length(split_part(bronze_key, '/', -1)) - 5) ELSE split_part(bronze_key, '/', -1) END, '%Y%m%dT%H%M%SZ') END AS capture_ts,
         CAST(modified_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS modified_at
  FROM bronze_files WHERE starts_with(bronze_key, 'bronze/odds/') AND ends_with(bronze_key, '.json'))
SELECT bronze_key, capture_ts, modified_at,
       CAST(floor((epoch_us(modified_at) - epoch_us(capture_ts)) / 1000000) AS BIGINT) AS lag_seconds,
       floor((epoch_us(modified_at) - epoch_us(capture_ts)) / 1000000) > 86400 AS late
FROM r WHERE capture_ts IS NOT NULL
