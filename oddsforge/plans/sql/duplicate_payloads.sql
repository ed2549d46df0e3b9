-- duplicate_payloads: reference statement over the pipeline's tables (DuckDB dialect).
SELECT md5(payload) AS payload_md5, count(*) AS files, min(bronze_key) AS first_key,
       max(bronze_key) AS last_key, max(octet_length(encode(payload))) AS size_bytes
FROM bronze_files GROUP BY md5(payload) HAVING count(*) >= 2
