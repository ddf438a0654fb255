SELECT * REPLACE (CAST(CASE WHEN Attack_Type = 'Normal' THEN 0 ELSE 1 END AS INTEGER) AS Attack_Type) FROM iiot_records
