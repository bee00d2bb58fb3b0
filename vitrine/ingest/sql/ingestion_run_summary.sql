SELECT split_part(source_file, '/', 1) AS office, make_timestamp(epoch_us(loaded_at))::DATE AS run_date,
       count(*) AS attempts,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'SKIPPED') AS skipped,
       count(*) FILTER (status = 'FAILED') AS failed,
       coalesce(sum(rows_loaded) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_loaded,
       (max(epoch_us(loaded_at)) - min(epoch_us(loaded_at))) // 1000000 AS elapsed_seconds,
       failed > 0 AS run_failed
FROM ingestion_log
GROUP BY office, run_date
