SELECT conn_state, CASE WHEN contains(conn_state, 'RST') THEN 'RST' WHEN contains(conn_state, 'SH') OR contains(conn_state, 'S1') OR contains(conn_state, 'S2') THEN 'N' WHEN conn_state = 'SF' THEN 'S0' ELSE conn_state END AS grp, count(*) AS n FROM conn_raw GROUP BY conn_state
