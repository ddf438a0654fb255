WITH standin AS (SELECT r.capture_id, CAST(CASE WHEN r.label = c.benign_value THEN 1 ELSE -1 END AS INTEGER) AS truth, CAST(CASE WHEN r.history = 'S' THEN -1 ELSE 1 END AS INTEGER) AS prediction FROM conn_raw r JOIN captures c ON r.capture_id = c.capture_id),
cells AS (SELECT capture_id, sum(CASE WHEN truth = -1 AND prediction = -1 THEN 1 ELSE 0 END) AS tpm, sum(CASE WHEN truth <> -1 AND prediction = -1 THEN 1 ELSE 0 END) AS fpm, sum(CASE WHEN truth = -1 AND prediction <> -1 THEN 1 ELSE 0 END) AS fnm, sum(CASE WHEN truth = -1 THEN 1 ELSE 0 END) AS supm, sum(CASE WHEN truth = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tpb, sum(CASE WHEN truth <> 1 AND prediction = 1 THEN 1 ELSE 0 END) AS fpb, sum(CASE WHEN truth = 1 AND prediction <> 1 THEN 1 ELSE 0 END) AS fnb, sum(CASE WHEN truth = 1 THEN 1 ELSE 0 END) AS supb, sum(CASE WHEN truth = prediction THEN 1 ELSE 0 END) AS correct, count(*) AS total FROM standin GROUP BY capture_id),
per AS (SELECT *, CASE WHEN (tpm + fpm) = 0 THEN 0.0 ELSE (tpm) / (tpm + fpm) END AS pm, CASE WHEN (tpm + fnm) = 0 THEN 0.0 ELSE (tpm) / (tpm + fnm) END AS rm, CASE WHEN (tpb + fpb) = 0 THEN 0.0 ELSE (tpb) / (tpb + fpb) END AS pb, CASE WHEN (tpb + fnb) = 0 THEN 0.0 ELSE (tpb) / (tpb + fnb) END AS rb FROM cells),
f AS (SELECT *, CASE WHEN pm + rm = 0 THEN 0.0 ELSE 2 * pm * rm / (pm + rm) END AS fm, CASE WHEN pb + rb = 0 THEN 0.0 ELSE 2 * pb * rb / (pb + rb) END AS fb FROM per)
SELECT capture_id, '-1' AS metric, pm AS precision, rm AS recall, fm AS f1, CAST(supm AS BIGINT) AS support FROM f
UNION ALL SELECT capture_id, '1', pb, rb, fb, CAST(supb AS BIGINT) FROM f
UNION ALL SELECT capture_id, 'accuracy', NULL, NULL, CASE WHEN (total) = 0 THEN 0.0 ELSE (correct) / (total) END, CAST(total AS BIGINT) FROM f
UNION ALL SELECT capture_id, 'macro avg', (pm + pb) / 2, (rm + rb) / 2, (fm + fb) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT capture_id, 'weighted avg', CASE WHEN (total) = 0 THEN 0.0 ELSE (pm * supm + pb * supb) / (total) END, CASE WHEN (total) = 0 THEN 0.0 ELSE (rm * supm + rb * supb) / (total) END, CASE WHEN (total) = 0 THEN 0.0 ELSE (fm * supm + fb * supb) / (total) END, CAST(total AS BIGINT) FROM f
