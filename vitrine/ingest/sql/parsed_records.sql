WITH texts AS (
    SELECT feed, file_name, record_no, ltrim(record_text, chr(65279)) AS text FROM landing_records WHERE text <> ''
)
SELECT feed, file_name, text, record_no = min(record_no) OVER (PARTITION BY feed, file_name) AS is_header,
       CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
           regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
       ) END AS fields,
       list_transform(fields, lambda field: if(
           field IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field
       )) AS cells
FROM texts
