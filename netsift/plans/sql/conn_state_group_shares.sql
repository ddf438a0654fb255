WITH merged AS (
  SELECT r.ts, r.uid, r.id_orig_h, r.id_orig_p, r.id_resp_h, r.id_resp_p, r.proto, r.service, r.duration, r.orig_bytes, r.resp_bytes, r.conn_state, r.local_orig, r.local_resp, r.missed_bytes, r.history, r.orig_pkts, r.orig_ip_bytes, r.resp_pkts, r.resp_ip_bytes,
         CAST(CASE WHEN r.label = c.benign_value THEN 0 ELSE c.class_code END AS INTEGER) AS label
  FROM conn_raw r JOIN captures c ON r.capture_id = c.capture_id
),
g AS (SELECT label, CASE WHEN contains(conn_state, 'RST') THEN 'RST' WHEN contains(conn_state, 'SH') OR contains(conn_state, 'S1') OR contains(conn_state, 'S2') THEN 'N' WHEN conn_state = 'SF' THEN 'S0' ELSE conn_state END AS grp, count(*) AS n FROM merged GROUP BY ALL),
t AS (SELECT label, count(*) AS rows FROM merged GROUP BY label)
SELECT g.label, g.grp, g.n, g.n / t.rows * 100 AS share FROM g JOIN t USING (label)
