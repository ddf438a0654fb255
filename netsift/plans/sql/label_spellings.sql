SELECT r.capture_id, r.label, count(*) AS n, lower(trim(r.label)) AS normalised,
  CAST(CASE WHEN r.label = min(c.benign_value) THEN 0 ELSE min(c.class_code) END AS INTEGER) AS class_code
FROM conn_raw r LEFT JOIN captures c ON r.capture_id = c.capture_id GROUP BY r.capture_id, r.label
