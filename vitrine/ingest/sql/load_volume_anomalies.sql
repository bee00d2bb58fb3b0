WITH loads AS (
    SELECT id, table_name, source_file, loaded_at, rows_loaded, quantile_disc(rows_loaded, 0.5) OVER earlier AS baseline
    FROM ingestion_log
    WHERE status = 'SUCCESS' AND rows_loaded IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY table_name, source_file ORDER BY loaded_at, id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 7
)
SELECT *, CASE WHEN rows_loaded < baseline / 2 THEN 'drop' WHEN rows_loaded / 2 > baseline THEN 'spike' END AS kind
FROM loads
WHERE kind IS NOT NULL
