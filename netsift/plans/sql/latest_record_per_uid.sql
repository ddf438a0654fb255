SELECT * FROM conn_raw QUALIFY row_number() OVER (PARTITION BY uid ORDER BY arrived_at DESC) = 1
