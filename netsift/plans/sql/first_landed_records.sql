SELECT * FROM conn_raw ORDER BY arrived_at, uid, ts LIMIT 20
