-- reads: parsed_records, judged_files
SELECT feed, file_name AS source_file, list_resize(cells, len(names)) AS padded,
       map(names, padded) AS texts,
       map(names, list_transform(padded, lambda c: TRY_CAST(regexp_extract(c, '^-?\d{1,18}$') AS BIGINT))) AS bigints,
       map(names, list_transform(
           padded, lambda c: TRY_CAST(regexp_extract(c, '^-?\d{1,18}(\.\d+)?$') AS DOUBLE)
       )) AS doubles
FROM parsed_records JOIN judged_files USING (feed, file_name)
WHERE status = 'SUCCESS' AND NOT is_header AND len(cells) <= len(names)
