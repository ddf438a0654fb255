WITH days AS (SELECT uid, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS delivered FROM conn_raw GROUP BY ALL),
     marked AS (SELECT *, arrival_day = min(arrival_day) OVER (PARTITION BY uid) AS is_new FROM days)
SELECT arrival_day, CAST(sum(delivered) AS BIGINT) AS delivered, count(*) FILTER (WHERE is_new) AS inserted, count(*) FILTER (WHERE NOT is_new) AS updated,
       CAST(sum(count(*) FILTER (WHERE is_new)) OVER (ORDER BY arrival_day) AS BIGINT) AS stored
FROM marked GROUP BY arrival_day
