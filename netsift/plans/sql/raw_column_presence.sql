WITH req(column_name) AS (VALUES ('ts'), ('uid'), ('id_orig_h'), ('id_orig_p'), ('id_resp_h'), ('id_resp_p'), ('proto'), ('service'), ('duration'), ('orig_bytes'), ('resp_bytes'), ('conn_state'), ('local_orig'), ('local_resp'), ('missed_bytes'), ('history'), ('orig_pkts'), ('orig_ip_bytes'), ('resp_pkts'), ('resp_ip_bytes'), ('tunnel_parents'), ('label'), ('detailed_label')),
have AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'conn_raw'),
flags AS (SELECT column_name, column_name IN (SELECT column_name FROM have) AS present FROM req)
SELECT ids.capture_id, flags.column_name, flags.present, (SELECT bool_and(present) FROM flags) AS passed
FROM (SELECT DISTINCT capture_id FROM conn_raw) ids CROSS JOIN flags
