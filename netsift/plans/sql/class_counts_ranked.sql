WITH merged AS (
  SELECT r.ts, r.uid, r.id_orig_h, r.id_orig_p, r.id_resp_h, r.id_resp_p, r.proto, r.service, r.duration, r.orig_bytes, r.resp_bytes, r.conn_state, r.local_orig, r.local_resp, r.missed_bytes, r.history, r.orig_pkts, r.orig_ip_bytes, r.resp_pkts, r.resp_ip_bytes,
         CAST(CASE WHEN r.label = c.benign_value THEN 0 ELSE c.class_code END AS INTEGER) AS label
  FROM conn_raw r JOIN captures c ON r.capture_id = c.capture_id
)
SELECT label, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank FROM merged GROUP BY label
