WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, source_file ORDER BY loaded_at, id) AS n FROM ingestion_log
), streaks AS (
    SELECT *, n - coalesce(max(n) FILTER (status = 'SUCCESS')
        OVER (PARTITION BY table_name, source_file ORDER BY n), 0) AS misses
    FROM numbered
)
SELECT table_name, source_file, arg_max(status, n) AS last_status,
       max(loaded_at) FILTER (status = 'SUCCESS') AS last_success_at,
       arg_max_null(rows_loaded, n) FILTER (status = 'SUCCESS') AS last_rows,
       arg_max(misses, n) AS misses_since, max(misses) AS longest_outage,
       coalesce(last_success_at < (SELECT max(loaded_at) FROM ingestion_log) - INTERVAL 48 HOUR, true) AS stale
FROM streaks
GROUP BY table_name, source_file
