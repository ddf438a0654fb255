WITH full_rows AS (SELECT DISTINCT * FROM conn_raw),
records AS (SELECT DISTINCT ts, uid, id_orig_h, id_orig_p, id_resp_h, id_resp_p, proto, service, duration, orig_bytes, resp_bytes, conn_state, local_orig, local_resp, missed_bytes, history, orig_pkts, orig_ip_bytes, resp_pkts, resp_ip_bytes, tunnel_parents, label, detailed_label, capture_id FROM conn_raw)
SELECT a.capture_id, a.rows, a.rows - b.n_full AS exact_extra, b.n_full - c.n_records AS redelivered_extra, a.distinct_uids
FROM (SELECT capture_id, count(*) AS rows, count(DISTINCT uid) AS distinct_uids FROM conn_raw GROUP BY capture_id) a
JOIN (SELECT capture_id, count(*) AS n_full FROM full_rows GROUP BY capture_id) b USING (capture_id)
JOIN (SELECT capture_id, count(*) AS n_records FROM records GROUP BY capture_id) c USING (capture_id)
