SELECT c.capture_id, c.capture_name, count(r.capture_id) AS rows, count_if(r.label = c.benign_value) AS benign_rows,
  count(DISTINCT r.id_orig_h) AS n_orig, count(DISTINCT r.id_resp_h) AS n_resp, min(CASE WHEN regexp_full_match(r.ts, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(r.ts AS DOUBLE) END) AS first_ts, max(CASE WHEN regexp_full_match(r.ts, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(r.ts AS DOUBLE) END) AS last_ts
FROM captures c LEFT JOIN conn_raw r ON r.capture_id = c.capture_id
WHERE c.source_format = 'landed_conn' GROUP BY c.capture_id, c.capture_name
