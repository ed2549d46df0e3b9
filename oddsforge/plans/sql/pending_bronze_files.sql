-- pending_bronze_files: reference statement over the pipeline's tables (DuckDB dialect).
WITH p AS (
  SELECT bronze_key, CASE WHEN starts_with(bronze_key, 'bronze/odds/') AND ends_with(bronze_key, '.json') THEN 'silver/odds/' || substr(bronze_key, 13, length(bronze_key) - 17) || '.parquet' END AS silver_key, CASE WHEN ends_with(split_part(bronze_key, '/', -1), '.json') THEN left(split_part(bronze_key, '/', -1), length(split_part(bronze_key, '/', -1)) - 5) ELSE split_part(bronze_key, '/', -1) END AS snapshot_time FROM bronze_files WHERE starts_with(bronze_key, 'bronze/odds/') AND ends_with(bronze_key, '.json'))
SELECT bronze_key, silver_key, snapshot_time, row_number() OVER (ORDER BY bronze_key) AS seq
FROM p WHERE silver_key NOT IN (SELECT silver_key FROM processed_files WHERE silver_key IS NOT NULL)
