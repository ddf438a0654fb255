WITH t AS (SELECT CASE WHEN regexp_full_match(ts, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(ts AS DOUBLE) END AS s, label, epoch_us(arrived_at) / 1000000.0 AS a FROM conn_raw)
SELECT make_timestamp(CAST(floor(s / 3600) * 3600 * 1000000 AS BIGINT)) AS hour_start, label, count(*) AS n
FROM t WHERE s IS NOT NULL AND a - s <= 7200 GROUP BY ALL
