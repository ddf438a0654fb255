WITH classified AS (SELECT *, CASE WHEN starts_with(txt, '#') THEN 'comment' WHEN txt = '' THEN 'blank' WHEN len(pieces) = 23 THEN 'valid' ELSE 'malformed' END AS kind FROM (SELECT *, list_filter(regexp_split_to_array(txt, '\t| +'), lambda x: x <> '') AS pieces FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt FROM conn_log_lines)))
SELECT file_name, min(capture_id) AS capture_id, count_if(kind = 'comment') AS comment, count_if(kind = 'blank') AS blank, count_if(kind = 'valid') AS valid, count_if(kind = 'malformed') AS malformed FROM classified GROUP BY file_name
