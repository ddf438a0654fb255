WITH j AS (SELECT r.capture_id, r.label, coalesce(r.label = c.benign_value, false) AS benign FROM conn_raw r LEFT JOIN captures c ON r.capture_id = c.capture_id)
SELECT capture_id, 'shape' AS section, NULL AS value, count(*) AS n FROM j GROUP BY capture_id
UNION ALL SELECT capture_id, 'class', label, count(label) FROM j GROUP BY capture_id, label
UNION ALL SELECT capture_id, 'binary', CASE WHEN benign THEN '0' ELSE '1' END, count(*) FROM j GROUP BY capture_id, benign
