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
SELECT uid, idOrigH, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(idOrigH, ':') THEN '0.0.0.0' ELSE idOrigH END, '.'), 1), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(idOrigH, ':') THEN '0.0.0.0' ELSE idOrigH END, '.'), 1) AS INTEGER) END AS idOrigH_1, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(idOrigH, ':') THEN '0.0.0.0' ELSE idOrigH END, '.'), 2), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(idOrigH, ':') THEN '0.0.0.0' ELSE idOrigH END, '.'), 2) AS INTEGER) END AS idOrigH_2, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(idOrigH, ':') THEN '0.0.0.0' ELSE idOrigH END, '.'), 3), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(idOrigH, ':') THEN '0.0.0.0' ELSE idOrigH END, '.'), 3) AS INTEGER) END AS idOrigH_3, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(idOrigH, ':') THEN '0.0.0.0' ELSE idOrigH END, '.'), 4), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(idOrigH, ':') THEN '0.0.0.0' ELSE idOrigH END, '.'), 4) AS INTEGER) END AS idOrigH_4, idRespH, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(idRespH, ':') THEN '0.0.0.0' ELSE idRespH END, '.'), 1), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(idRespH, ':') THEN '0.0.0.0' ELSE idRespH END, '.'), 1) AS INTEGER) END AS idRespH_1, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(idRespH, ':') THEN '0.0.0.0' ELSE idRespH END, '.'), 2), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(idRespH, ':') THEN '0.0.0.0' ELSE idRespH END, '.'), 2) AS INTEGER) END AS idRespH_2, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(idRespH, ':') THEN '0.0.0.0' ELSE idRespH END, '.'), 3), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(idRespH, ':') THEN '0.0.0.0' ELSE idRespH END, '.'), 3) AS INTEGER) END AS idRespH_3, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(idRespH, ':') THEN '0.0.0.0' ELSE idRespH END, '.'), 4), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(idRespH, ':') THEN '0.0.0.0' ELSE idRespH END, '.'), 4) AS INTEGER) END AS idRespH_4 FROM typed
