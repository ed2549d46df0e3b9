-- bronze_key_mapping: reference statement over the pipeline's tables (DuckDB dialect).
SELECT bronze_key, CASE WHEN starts_with(bronze_key, 'bronze/odds/') AND ends_with(bronze_key, '.json') THEN 'silver/odds/' || substr(bronze_key, 13, length(bronze_key) - 17) || '.parquet' END AS silver_key, CASE WHEN ends_with(split_part(bronze_key, '/', -1), '.json') THEN left(split_part(bronze_key, '/', -1), length(split_part(bronze_key, '/', -1)) - 5) ELSE split_part(bronze_key, '/', -1) END AS snapshot_id FROM bronze_files
