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
)
SELECT 'ts' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(ts IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'uid' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(uid IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'idOrigH' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(idOrigH IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'idOrigPort' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(idOrigPort IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'idRespH' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(idRespH IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'idRespPort' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(idRespPort IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'proto' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(proto IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'service' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(service IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'duration' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(duration IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'origBytes' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(origBytes IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'respBytes' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(respBytes IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'connState' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(connState IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'localOrig' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(localOrig IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'localResp' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(localResp IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'missedBytes' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(missedBytes IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'history' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(history IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'origPkts' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(origPkts IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'origIpBytes' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(origIpBytes IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'respPkts' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(respPkts IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'respIpBytes' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(respIpBytes IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
UNION ALL
SELECT 'label' AS column_name, CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if(label IS NULL) / count(*) END AS DOUBLE) AS fraction FROM typed WHERE label = 0
