SELECT 'shape' AS section, NULL AS value, count(*) AS n, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'iiot_records') AS INTEGER) AS columns FROM iiot_records
UNION ALL SELECT 'class', Attack_Type, count(Attack_Type), NULL FROM iiot_records GROUP BY Attack_Type
UNION ALL SELECT 'binary', CASE WHEN Attack_Type = 'Normal' THEN '0' ELSE '1' END, count(*), NULL FROM iiot_records GROUP BY 2
