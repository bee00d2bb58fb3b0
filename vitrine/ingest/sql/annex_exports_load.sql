-- reads: loaded_records
SELECT upper(split_part(feed, '_', 2)) AS annex, texts['entry_no'] AS entry_no, texts['inci_name'] AS inci_name,
       bigints['ref_no'] AS ref_no, doubles['max_percent'] AS max_percent,
       texts['conditions'] AS conditions, source_file
FROM loaded_records
WHERE starts_with(feed, 'annex_')
