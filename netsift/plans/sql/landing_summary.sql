WITH classified AS (SELECT *, CASE WHEN starts_with(txt, '#') THEN 'comment' WHEN txt = '' THEN 'blank' WHEN len(pieces) = 23 THEN 'valid' ELSE 'malformed' END AS kind FROM (SELECT *, list_filter(regexp_split_to_array(txt, '\t| +'), lambda x: x <> '') AS pieces FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt FROM conn_log_lines)))
SELECT c.capture_id, c.capture_name, c.source_format,
  CASE c.source_format
    WHEN 'landed_conn' THEN (SELECT count(*) FROM conn_raw r WHERE r.capture_id = c.capture_id)
    WHEN 'csv_headered' THEN (SELECT count(*) FROM iiot_records)
    WHEN 'labeled_conn_log' THEN (SELECT count(*) FROM classified l WHERE l.capture_id = c.capture_id AND kind = 'valid')
    ELSE 0 END AS landed_rows,
  CASE WHEN c.source_format = 'labeled_conn_log' THEN (SELECT count(*) FROM classified l WHERE l.capture_id = c.capture_id AND kind = 'malformed') ELSE 0 END AS quarantined_lines
FROM captures c
