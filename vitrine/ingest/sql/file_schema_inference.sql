-- reads: judged_files, loaded_records
WITH header_fields AS (
    SELECT feed, file_name AS source_file, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM judged_files
    WHERE status = 'SUCCESS'
), inferred AS (
    SELECT feed, source_file AS file_name, position, column_name,
           CASE WHEN count(padded) = 0 OR NOT bool_and(regexp_full_match(padded[position], '-?\d+(\.\d+)?'))
               THEN 'string'
                WHEN count(*) FILTER (regexp_full_match(padded[position], '-?\d+')) = count(*) THEN 'bigint'
                ELSE 'double' END AS inferred_type,
           count(padded) - count(padded[position]) AS null_count
    FROM header_fields LEFT JOIN loaded_records USING (feed, source_file)
    GROUP BY ALL
)
SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY feed, column_name) > 1 AS type_drift FROM inferred
