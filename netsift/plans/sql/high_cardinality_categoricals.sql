WITH merged AS (
  SELECT r.ts, r.uid, r.id_orig_h, r.id_orig_p, r.id_resp_h, r.id_resp_p, r.proto, r.service, r.duration, r.orig_bytes, r.resp_bytes, r.conn_state, r.local_orig, r.local_resp, r.missed_bytes, r.history, r.orig_pkts, r.orig_ip_bytes, r.resp_pkts, r.resp_ip_bytes,
         CAST(CASE WHEN r.label = c.benign_value THEN 0 ELSE c.class_code END AS INTEGER) AS label
  FROM conn_raw r JOIN captures c ON r.capture_id = c.capture_id
),
typed AS (
  SELECT CASE WHEN regexp_full_match(ts, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(ts AS DOUBLE) END AS ts,
         uid AS uid,
         id_orig_h AS idOrigH,
         CASE WHEN regexp_full_match(id_orig_p, '-?[0-9]+') THEN TRY_CAST(id_orig_p AS INTEGER) END AS idOrigPort,
         id_resp_h AS idRespH,
         CASE WHEN regexp_full_match(id_resp_p, '-?[0-9]+') THEN TRY_CAST(id_resp_p AS INTEGER) END AS idRespPort,
         proto AS proto,
         service AS service,
         CASE WHEN regexp_full_match(duration, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(duration AS DOUBLE) END AS duration,
         CASE WHEN regexp_full_match(orig_bytes, '-?[0-9]+') THEN TRY_CAST(orig_bytes AS INTEGER) END AS origBytes,
         CASE WHEN regexp_full_match(resp_bytes, '-?[0-9]+') THEN TRY_CAST(resp_bytes AS INTEGER) END AS respBytes,
         conn_state AS connState,
         local_orig AS localOrig,
         local_resp AS localResp,
         CASE WHEN regexp_full_match(missed_bytes, '-?[0-9]+') THEN TRY_CAST(missed_bytes AS INTEGER) END AS missedBytes,
         history AS history,
         CASE WHEN regexp_full_match(orig_pkts, '-?[0-9]+') THEN TRY_CAST(orig_pkts AS INTEGER) END AS origPkts,
         CASE WHEN regexp_full_match(orig_ip_bytes, '-?[0-9]+') THEN TRY_CAST(orig_ip_bytes AS INTEGER) END AS origIpBytes,
         CASE WHEN regexp_full_match(resp_pkts, '-?[0-9]+') THEN TRY_CAST(resp_pkts AS INTEGER) END AS respPkts,
         CASE WHEN regexp_full_match(resp_ip_bytes, '-?[0-9]+') THEN TRY_CAST(resp_ip_bytes AS INTEGER) END AS respIpBytes,
         label
  FROM merged
),
cleaned AS (SELECT idOrigH, idOrigPort, idRespH, idRespPort, proto, connState, missedBytes, history, origPkts, origIpBytes, respPkts, respIpBytes, label FROM typed)
SELECT * FROM (SELECT 'idOrigPort' AS column_name, count(DISTINCT CASE WHEN idOrigPort BETWEEN 0 AND 1023 THEN 'wk' WHEN idOrigPort BETWEEN 1024 AND 49151 THEN 'reg' WHEN idOrigPort BETWEEN 49152 AND 65535 THEN 'dyn' ELSE 'unk' END) + max(CASE WHEN CASE WHEN idOrigPort BETWEEN 0 AND 1023 THEN 'wk' WHEN idOrigPort BETWEEN 1024 AND 49151 THEN 'reg' WHEN idOrigPort BETWEEN 49152 AND 65535 THEN 'dyn' ELSE 'unk' END IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM cleaned
UNION ALL
SELECT 'idRespPort' AS column_name, count(DISTINCT CASE WHEN idRespPort BETWEEN 0 AND 1023 THEN 'wk' WHEN idRespPort BETWEEN 1024 AND 49151 THEN 'reg' WHEN idRespPort BETWEEN 49152 AND 65535 THEN 'dyn' ELSE 'unk' END) + max(CASE WHEN CASE WHEN idRespPort BETWEEN 0 AND 1023 THEN 'wk' WHEN idRespPort BETWEEN 1024 AND 49151 THEN 'reg' WHEN idRespPort BETWEEN 49152 AND 65535 THEN 'dyn' ELSE 'unk' END IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM cleaned
UNION ALL
SELECT 'proto' AS column_name, count(DISTINCT proto) + max(CASE WHEN proto IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM cleaned
UNION ALL
SELECT 'connState' AS column_name, count(DISTINCT connState) + max(CASE WHEN connState IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM cleaned
UNION ALL
SELECT 'history' AS column_name, count(DISTINCT history) + max(CASE WHEN history IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM cleaned) WHERE n_distinct > 5
