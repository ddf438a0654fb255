WITH contacts AS (
    SELECT id_orig_h AS orig_h, id_resp_h AS resp_h, id_resp_p AS resp_p, CAST(ts AS DOUBLE) AS seconds,
           CAST(round(CAST(ts AS DOUBLE) * 1000000) AS BIGINT) AS micros
    FROM live_conn
    WHERE regexp_full_match(ts, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY arrived_at) = 1
),
spaced AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY orig_h, resp_h, resp_p ORDER BY micros) AS gap FROM contacts
),
centred AS (
    SELECT *, median(gap) OVER (PARTITION BY orig_h, resp_h, resp_p) AS middle FROM spaced
)
SELECT orig_h, resp_h, resp_p, count(*) AS n, any_value(middle) / 1000000 AS median_gap_s,
       count(*) FILTER (abs(gap - middle) * 10 <= middle) / count(gap) AS regular_share,
       min(seconds) AS first_ts, max(seconds) AS last_ts
FROM centred
GROUP BY orig_h, resp_h, resp_p
HAVING count(*) >= 20 AND any_value(middle) > 0
   AND count(*) FILTER (abs(gap - middle) * 10 <= middle) * 5 >= count(gap) * 4
