WITH merged AS (
  SELECT r.ts, r.uid, r.id_orig_h, r.id_orig_p, r.id_resp_h, r.id_resp_p, r.proto, r.service, r.duration, r.orig_bytes, r.resp_bytes, r.conn_state, r.local_orig, r.local_resp, r.missed_bytes, r.history, r.orig_pkts, r.orig_ip_bytes, r.resp_pkts, r.resp_ip_bytes,
         CAST(CASE WHEN r.label = c.benign_value THEN 0 ELSE c.class_code END AS INTEGER) AS label
  FROM conn_raw r JOIN captures c ON r.capture_id = c.capture_id
),
letters AS (SELECT DISTINCT m.rid, m.label, u.flag FROM (SELECT row_number() OVER () AS rid, label, history FROM merged) m, unnest(string_split(coalesce(m.history, ''), '')) AS u(flag)),
counts AS (SELECT label, flag, count(*) AS n FROM letters WHERE flag IN (SELECT flag FROM history_flags) GROUP BY label, flag),
totals AS (SELECT label, count(*) AS rows FROM merged GROUP BY label)
SELECT c.label, c.flag, f.meaning, f.direction, f.flag_group, c.n, c.n / t.rows * 100 AS share FROM counts c JOIN totals t USING (label) JOIN history_flags f ON f.flag = c.flag
