WITH standin AS (SELECT r.capture_id, CAST(CASE WHEN r.label = c.benign_value THEN 1 ELSE -1 END AS INTEGER) AS truth, CAST(CASE WHEN r.history = 'S' THEN -1 ELSE 1 END AS INTEGER) AS prediction FROM conn_raw r JOIN captures c ON r.capture_id = c.capture_id)
SELECT capture_id, truth, prediction, count(*) AS n FROM standin GROUP BY ALL
