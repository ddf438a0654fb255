WITH RECURSIVE contacts AS (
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
),
beacons AS (
    SELECT orig_h, resp_h || ' ' || coalesce(resp_p, 'none') AS server
    FROM centred
    GROUP BY orig_h, resp_h, resp_p
    HAVING count(*) >= 20 AND any_value(middle) > 0
       AND count(*) FILTER (abs(gap - middle) * 10 <= middle) * 5 >= count(gap) * 4
),
steering AS (
    SELECT orig_h, server FROM beacons
    WHERE server IN (SELECT server FROM beacons GROUP BY server
                     HAVING count(*) * 2 <= (SELECT count(DISTINCT id_orig_h) FROM live_conn))
),
reached AS (
    SELECT DISTINCT orig_h, orig_h AS other FROM steering
    UNION
    SELECT r.orig_h, b.orig_h FROM reached r JOIN steering a ON a.orig_h = r.other JOIN steering b ON b.server = a.server
),
named AS (
    SELECT orig_h, min(other) AS group_id FROM reached GROUP BY orig_h
),
sizes AS (
    SELECT group_id, count(DISTINCT orig_h) AS devices, count(DISTINCT server) AS servers
    FROM named JOIN steering USING (orig_h) GROUP BY group_id
)
SELECT orig_h, group_id, devices, servers FROM named JOIN sizes USING (group_id)
