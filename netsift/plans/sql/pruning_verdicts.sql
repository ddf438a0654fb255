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
SELECT 'idOrigH' AS column_name, (count(*) > 0 AND (count(idOrigH) = 0 OR (count(idOrigH) = count(*) AND min(idOrigH) = max(idOrigH)))) AS constant, (count(*) > 0 AND 100.0 * count_if(idOrigH = '-') / count(*) > 90) AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND idOrigH IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(idOrigH) = 0 OR (count(idOrigH) = count(*) AND min(idOrigH) = max(idOrigH)))) OR (count(*) > 0 AND 100.0 * count_if(idOrigH = '-') / count(*) > 90) OR (count_if(label = 0) > 0 AND count_if(label = 0 AND idOrigH IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'idOrigPort' AS column_name, (count(*) > 0 AND (count(idOrigPort) = 0 OR (count(idOrigPort) = count(*) AND min(idOrigPort) = max(idOrigPort)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND idOrigPort IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(idOrigPort) = 0 OR (count(idOrigPort) = count(*) AND min(idOrigPort) = max(idOrigPort)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND idOrigPort IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'idRespH' AS column_name, (count(*) > 0 AND (count(idRespH) = 0 OR (count(idRespH) = count(*) AND min(idRespH) = max(idRespH)))) AS constant, (count(*) > 0 AND 100.0 * count_if(idRespH = '-') / count(*) > 90) AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND idRespH IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(idRespH) = 0 OR (count(idRespH) = count(*) AND min(idRespH) = max(idRespH)))) OR (count(*) > 0 AND 100.0 * count_if(idRespH = '-') / count(*) > 90) OR (count_if(label = 0) > 0 AND count_if(label = 0 AND idRespH IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'idRespPort' AS column_name, (count(*) > 0 AND (count(idRespPort) = 0 OR (count(idRespPort) = count(*) AND min(idRespPort) = max(idRespPort)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND idRespPort IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(idRespPort) = 0 OR (count(idRespPort) = count(*) AND min(idRespPort) = max(idRespPort)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND idRespPort IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'proto' AS column_name, (count(*) > 0 AND (count(proto) = 0 OR (count(proto) = count(*) AND min(proto) = max(proto)))) AS constant, (count(*) > 0 AND 100.0 * count_if(proto = '-') / count(*) > 90) AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND proto IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(proto) = 0 OR (count(proto) = count(*) AND min(proto) = max(proto)))) OR (count(*) > 0 AND 100.0 * count_if(proto = '-') / count(*) > 90) OR (count_if(label = 0) > 0 AND count_if(label = 0 AND proto IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'service' AS column_name, (count(*) > 0 AND (count(service) = 0 OR (count(service) = count(*) AND min(service) = max(service)))) AS constant, (count(*) > 0 AND 100.0 * count_if(service = '-') / count(*) > 90) AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND service IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(service) = 0 OR (count(service) = count(*) AND min(service) = max(service)))) OR (count(*) > 0 AND 100.0 * count_if(service = '-') / count(*) > 90) OR (count_if(label = 0) > 0 AND count_if(label = 0 AND service IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'duration' AS column_name, (count(*) > 0 AND (count(duration) = 0 OR (count(duration) = count(*) AND min(duration) = max(duration)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND duration IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(duration) = 0 OR (count(duration) = count(*) AND min(duration) = max(duration)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND duration IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'origBytes' AS column_name, (count(*) > 0 AND (count(origBytes) = 0 OR (count(origBytes) = count(*) AND min(origBytes) = max(origBytes)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND origBytes IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(origBytes) = 0 OR (count(origBytes) = count(*) AND min(origBytes) = max(origBytes)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND origBytes IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'respBytes' AS column_name, (count(*) > 0 AND (count(respBytes) = 0 OR (count(respBytes) = count(*) AND min(respBytes) = max(respBytes)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND respBytes IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(respBytes) = 0 OR (count(respBytes) = count(*) AND min(respBytes) = max(respBytes)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND respBytes IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'connState' AS column_name, (count(*) > 0 AND (count(connState) = 0 OR (count(connState) = count(*) AND min(connState) = max(connState)))) AS constant, (count(*) > 0 AND 100.0 * count_if(connState = '-') / count(*) > 90) AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND connState IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(connState) = 0 OR (count(connState) = count(*) AND min(connState) = max(connState)))) OR (count(*) > 0 AND 100.0 * count_if(connState = '-') / count(*) > 90) OR (count_if(label = 0) > 0 AND count_if(label = 0 AND connState IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'localOrig' AS column_name, (count(*) > 0 AND (count(localOrig) = 0 OR (count(localOrig) = count(*) AND min(localOrig) = max(localOrig)))) AS constant, (count(*) > 0 AND 100.0 * count_if(localOrig = '-') / count(*) > 90) AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND localOrig IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(localOrig) = 0 OR (count(localOrig) = count(*) AND min(localOrig) = max(localOrig)))) OR (count(*) > 0 AND 100.0 * count_if(localOrig = '-') / count(*) > 90) OR (count_if(label = 0) > 0 AND count_if(label = 0 AND localOrig IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'localResp' AS column_name, (count(*) > 0 AND (count(localResp) = 0 OR (count(localResp) = count(*) AND min(localResp) = max(localResp)))) AS constant, (count(*) > 0 AND 100.0 * count_if(localResp = '-') / count(*) > 90) AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND localResp IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(localResp) = 0 OR (count(localResp) = count(*) AND min(localResp) = max(localResp)))) OR (count(*) > 0 AND 100.0 * count_if(localResp = '-') / count(*) > 90) OR (count_if(label = 0) > 0 AND count_if(label = 0 AND localResp IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'missedBytes' AS column_name, (count(*) > 0 AND (count(missedBytes) = 0 OR (count(missedBytes) = count(*) AND min(missedBytes) = max(missedBytes)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND missedBytes IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(missedBytes) = 0 OR (count(missedBytes) = count(*) AND min(missedBytes) = max(missedBytes)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND missedBytes IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'history' AS column_name, (count(*) > 0 AND (count(history) = 0 OR (count(history) = count(*) AND min(history) = max(history)))) AS constant, (count(*) > 0 AND 100.0 * count_if(history = '-') / count(*) > 90) AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND history IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(history) = 0 OR (count(history) = count(*) AND min(history) = max(history)))) OR (count(*) > 0 AND 100.0 * count_if(history = '-') / count(*) > 90) OR (count_if(label = 0) > 0 AND count_if(label = 0 AND history IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'origPkts' AS column_name, (count(*) > 0 AND (count(origPkts) = 0 OR (count(origPkts) = count(*) AND min(origPkts) = max(origPkts)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND origPkts IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(origPkts) = 0 OR (count(origPkts) = count(*) AND min(origPkts) = max(origPkts)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND origPkts IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'origIpBytes' AS column_name, (count(*) > 0 AND (count(origIpBytes) = 0 OR (count(origIpBytes) = count(*) AND min(origIpBytes) = max(origIpBytes)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND origIpBytes IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(origIpBytes) = 0 OR (count(origIpBytes) = count(*) AND min(origIpBytes) = max(origIpBytes)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND origIpBytes IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'respPkts' AS column_name, (count(*) > 0 AND (count(respPkts) = 0 OR (count(respPkts) = count(*) AND min(respPkts) = max(respPkts)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND respPkts IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(respPkts) = 0 OR (count(respPkts) = count(*) AND min(respPkts) = max(respPkts)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND respPkts IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'respIpBytes' AS column_name, (count(*) > 0 AND (count(respIpBytes) = 0 OR (count(respIpBytes) = count(*) AND min(respIpBytes) = max(respIpBytes)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND respIpBytes IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, ((count(*) > 0 AND (count(respIpBytes) = 0 OR (count(respIpBytes) = count(*) AND min(respIpBytes) = max(respIpBytes)))) OR FALSE OR (count_if(label = 0) > 0 AND count_if(label = 0 AND respIpBytes IS NULL) / count_if(label = 0) > 0.8)) AS dropped FROM typed
UNION ALL
SELECT 'label' AS column_name, (count(*) > 0 AND (count(label) = 0 OR (count(label) = count(*) AND min(label) = max(label)))) AS constant, FALSE AS sentinel_heavy, (count_if(label = 0) > 0 AND count_if(label = 0 AND label IS NULL) / count_if(label = 0) > 0.8) AS benign_null_heavy, FALSE AS dropped FROM typed
