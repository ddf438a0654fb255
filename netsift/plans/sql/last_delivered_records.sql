WITH classified AS (SELECT *, CASE WHEN starts_with(txt, '#') THEN 'comment' WHEN txt = '' THEN 'blank' WHEN len(pieces) = 23 THEN 'valid' ELSE 'malformed' END AS kind FROM (SELECT *, list_filter(regexp_split_to_array(txt, '\t| +'), lambda x: x <> '') AS pieces FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt FROM log_deliveries WHERE delivery_id IN (SELECT max(delivery_id) FROM log_deliveries GROUP BY file_name))))
SELECT delivery_id, file_name, line_no, capture_id, pieces[1] AS ts, pieces[2] AS uid, pieces[3] AS id_orig_h, pieces[4] AS id_orig_p, pieces[5] AS id_resp_h, pieces[6] AS id_resp_p, pieces[7] AS proto, pieces[8] AS service, pieces[9] AS duration, pieces[10] AS orig_bytes, pieces[11] AS resp_bytes, pieces[12] AS conn_state, pieces[13] AS local_orig, pieces[14] AS local_resp, pieces[15] AS missed_bytes, pieces[16] AS history, pieces[17] AS orig_pkts, pieces[18] AS orig_ip_bytes, pieces[19] AS resp_pkts, pieces[20] AS resp_ip_bytes, pieces[21] AS tunnel_parents, pieces[22] AS label, pieces[23] AS detailed_label FROM classified WHERE kind = 'valid'
