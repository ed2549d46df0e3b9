-- bronze_file_inventory: reference statement over the pipeline's tables (DuckDB dialect).
SELECT bronze_key, split_part(bronze_key, '/', 3) AS sport,
       CASE WHEN len(string_split(bronze_key, '/')) >= 4 THEN split_part(bronze_key, '/', 4) END AS capture_date,
       CASE WHEN ends_with(split_part(bronze_key, '/', -1), '.json') THEN left(split_part(bronze_key, '/', -1), length(split_part(bronze_key, '/', -1)) - 5) ELSE split_part(bronze_key, '/', -1) END AS snapshot_time, size_bytes, CAST(modified_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS modified_at
FROM bronze_files WHERE starts_with(bronze_key, 'bronze/odds/') AND ends_with(bronze_key, '.json')
