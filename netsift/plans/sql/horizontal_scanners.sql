SELECT id_orig_h AS orig_h, id_resp_p AS resp_port, count(*) AS n, count(DISTINCT id_resp_h) AS n_resp FROM conn_raw GROUP BY id_orig_h, id_resp_p HAVING count(DISTINCT id_resp_h) >= 20
