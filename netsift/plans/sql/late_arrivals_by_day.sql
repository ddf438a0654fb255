WITH t AS (SELECT capture_id, CASE WHEN regexp_full_match(ts, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(ts AS DOUBLE) END AS s, epoch_us(arrived_at) / 1000000.0 AS a FROM conn_raw)
SELECT capture_id, CAST(to_timestamp(floor(s / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_day, count(*) AS rows, count_if(a - s > 3600) AS late, max(a - s) AS max_delay_s
FROM t WHERE s IS NOT NULL GROUP BY ALL
