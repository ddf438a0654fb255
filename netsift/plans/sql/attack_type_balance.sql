SELECT lower(trim(Attack_Type)) AS attack_type, count(*) AS n, count(*) / (SELECT count(*) FROM iiot_records) * 100 AS share, CAST(CASE WHEN lower(trim(Attack_Type)) = 'normal' THEN 0 ELSE 1 END AS INTEGER) AS binary FROM iiot_records GROUP BY 1
