SELECT DISTINCT conn_state FROM conn_raw
