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
cleaned AS (SELECT idOrigH, idOrigPort, idRespH, idRespPort, proto, connState, missedBytes, history, origPkts, origIpBytes, respPkts, respIpBytes, label FROM typed),
h1 AS (SELECT history, CASE WHEN contains(history, 'r') THEN 'r' WHEN contains(history, 'i') THEN 'i' WHEN contains(history, 'q') THEN 'q' WHEN contains(history, '^') THEN '^' WHEN contains(history, 'R') THEN 'R' WHEN contains(history, 'I') THEN 'I' WHEN contains(history, 'Q') THEN 'Q' ELSE history END AS pass1, count(*) AS n FROM cleaned GROUP BY history),
h2 AS (SELECT history, pass1, CASE WHEN (SELECT count(DISTINCT pass1) + max(CASE WHEN pass1 IS NULL THEN 1 ELSE 0 END) FROM h1) > 5 THEN CASE WHEN contains(pass1, 's') THEN 's' WHEN contains(pass1, 'a') THEN 'a' WHEN contains(pass1, 'd') THEN 'd' WHEN contains(pass1, 'f') THEN 'f' WHEN contains(pass1, 'S') THEN 'S' WHEN contains(pass1, 'A') THEN 'A' WHEN contains(pass1, 'D') THEN 'D' WHEN contains(pass1, 'F') THEN 'F' ELSE pass1 END ELSE pass1 END AS pass2, n FROM h1),
r0 AS (SELECT history, pass2 AS lab, n, 0 AS rounds FROM h2),
r1 AS (SELECT history, CASE WHEN FALSE THEN lab WHEN (SELECT sum(p.n) FROM r0 p WHERE p.lab IS NOT DISTINCT FROM r0.lab) / (SELECT sum(n) FROM h2) * 100 < 0.01 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN FALSE THEN rounds ELSE rounds + 1 END AS rounds FROM r0),
r2 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r1) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r1 p WHERE p.lab IS NOT DISTINCT FROM r1.lab) / (SELECT sum(n) FROM h2) * 100 < 0.05 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r1) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r1),
r3 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r2) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r2 p WHERE p.lab IS NOT DISTINCT FROM r2.lab) / (SELECT sum(n) FROM h2) * 100 < 0.1 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r2) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r2),
r4 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r3) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r3 p WHERE p.lab IS NOT DISTINCT FROM r3.lab) / (SELECT sum(n) FROM h2) * 100 < 0.2 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r3) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r3),
r5 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r4) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r4 p WHERE p.lab IS NOT DISTINCT FROM r4.lab) / (SELECT sum(n) FROM h2) * 100 < 0.3 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r4) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r4),
r6 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r5) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r5 p WHERE p.lab IS NOT DISTINCT FROM r5.lab) / (SELECT sum(n) FROM h2) * 100 < 0.4 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r5) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r5),
r7 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r6) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r6 p WHERE p.lab IS NOT DISTINCT FROM r6.lab) / (SELECT sum(n) FROM h2) * 100 < 0.5 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r6) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r6),
final AS (SELECT DISTINCT history, lab FROM r7),
feature AS (SELECT CASE WHEN c.idOrigPort BETWEEN 0 AND 1023 THEN 'wk' WHEN c.idOrigPort BETWEEN 1024 AND 49151 THEN 'reg' WHEN c.idOrigPort BETWEEN 49152 AND 65535 THEN 'dyn' ELSE 'unk' END AS idOrigPort, CASE WHEN c.idRespPort BETWEEN 0 AND 1023 THEN 'wk' WHEN c.idRespPort BETWEEN 1024 AND 49151 THEN 'reg' WHEN c.idRespPort BETWEEN 49152 AND 65535 THEN 'dyn' ELSE 'unk' END AS idRespPort, c.proto, CASE WHEN contains(c.connState, 'RST') THEN 'RST' WHEN contains(c.connState, 'SH') OR contains(c.connState, 'S1') OR contains(c.connState, 'S2') THEN 'N' WHEN c.connState = 'SF' THEN 'S0' ELSE c.connState END AS connState, c.missedBytes, coalesce(f.lab, 'NA') AS history, c.origPkts, c.origIpBytes, c.respPkts, c.respIpBytes, c.label, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(c.idOrigH, ':') THEN '0.0.0.0' ELSE c.idOrigH END, '.'), 1), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(c.idOrigH, ':') THEN '0.0.0.0' ELSE c.idOrigH END, '.'), 1) AS INTEGER) END AS idOrigH_1, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(c.idOrigH, ':') THEN '0.0.0.0' ELSE c.idOrigH END, '.'), 2), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(c.idOrigH, ':') THEN '0.0.0.0' ELSE c.idOrigH END, '.'), 2) AS INTEGER) END AS idOrigH_2, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(c.idOrigH, ':') THEN '0.0.0.0' ELSE c.idOrigH END, '.'), 3), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(c.idOrigH, ':') THEN '0.0.0.0' ELSE c.idOrigH END, '.'), 3) AS INTEGER) END AS idOrigH_3, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(c.idOrigH, ':') THEN '0.0.0.0' ELSE c.idOrigH END, '.'), 4), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(c.idOrigH, ':') THEN '0.0.0.0' ELSE c.idOrigH END, '.'), 4) AS INTEGER) END AS idOrigH_4, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(c.idRespH, ':') THEN '0.0.0.0' ELSE c.idRespH END, '.'), 1), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(c.idRespH, ':') THEN '0.0.0.0' ELSE c.idRespH END, '.'), 1) AS INTEGER) END AS idRespH_1, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(c.idRespH, ':') THEN '0.0.0.0' ELSE c.idRespH END, '.'), 2), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(c.idRespH, ':') THEN '0.0.0.0' ELSE c.idRespH END, '.'), 2) AS INTEGER) END AS idRespH_2, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(c.idRespH, ':') THEN '0.0.0.0' ELSE c.idRespH END, '.'), 3), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(c.idRespH, ':') THEN '0.0.0.0' ELSE c.idRespH END, '.'), 3) AS INTEGER) END AS idRespH_3, CASE WHEN regexp_full_match(list_extract(string_split(CASE WHEN contains(c.idRespH, ':') THEN '0.0.0.0' ELSE c.idRespH END, '.'), 4), '[0-9]+') THEN TRY_CAST(list_extract(string_split(CASE WHEN contains(c.idRespH, ':') THEN '0.0.0.0' ELSE c.idRespH END, '.'), 4) AS INTEGER) END AS idRespH_4 FROM cleaned c LEFT JOIN final f ON c.history IS NOT DISTINCT FROM f.history),
complete AS (SELECT * FROM feature WHERE idOrigPort IS NOT NULL AND idRespPort IS NOT NULL AND proto IS NOT NULL AND connState IS NOT NULL AND missedBytes IS NOT NULL AND history IS NOT NULL AND origPkts IS NOT NULL AND origIpBytes IS NOT NULL AND respPkts IS NOT NULL AND respIpBytes IS NOT NULL AND label IS NOT NULL AND idOrigH_1 IS NOT NULL AND idOrigH_2 IS NOT NULL AND idOrigH_3 IS NOT NULL AND idOrigH_4 IS NOT NULL AND idRespH_1 IS NOT NULL AND idRespH_2 IS NOT NULL AND idRespH_3 IS NOT NULL AND idRespH_4 IS NOT NULL),
ord AS (SELECT 'idOrigPort' AS column_name, idOrigPort AS value, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, idOrigPort) - 1 AS INTEGER) AS idx FROM complete GROUP BY idOrigPort UNION ALL SELECT 'idRespPort' AS column_name, idRespPort AS value, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, idRespPort) - 1 AS INTEGER) AS idx FROM complete GROUP BY idRespPort UNION ALL SELECT 'proto' AS column_name, proto AS value, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, proto) - 1 AS INTEGER) AS idx FROM complete GROUP BY proto UNION ALL SELECT 'connState' AS column_name, connState AS value, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, connState) - 1 AS INTEGER) AS idx FROM complete GROUP BY connState UNION ALL SELECT 'history' AS column_name, history AS value, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, history) - 1 AS INTEGER) AS idx FROM complete GROUP BY history)
SELECT * FROM ord
