SELECT 'conn_raw' AS table_name, (SELECT count(*) FROM conn_raw) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'conn_raw') AS INTEGER) AS column_count
UNION ALL
SELECT 'conn_log_lines' AS table_name, (SELECT count(*) FROM conn_log_lines) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'conn_log_lines') AS INTEGER) AS column_count
UNION ALL
SELECT 'iiot_records' AS table_name, (SELECT count(*) FROM iiot_records) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'iiot_records') AS INTEGER) AS column_count
UNION ALL
SELECT 'captures' AS table_name, (SELECT count(*) FROM captures) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'captures') AS INTEGER) AS column_count
UNION ALL
SELECT 'history_flags' AS table_name, (SELECT count(*) FROM history_flags) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'history_flags') AS INTEGER) AS column_count
