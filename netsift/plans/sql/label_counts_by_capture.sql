SELECT capture_id, label, count(*) AS n FROM conn_raw GROUP BY capture_id, label
