WITH h1 AS (SELECT history, CASE WHEN contains(history, 'r') THEN 'r' WHEN contains(history, 'i') THEN 'i' WHEN contains(history, 'q') THEN 'q' WHEN contains(history, '^') THEN '^' WHEN contains(history, 'R') THEN 'R' WHEN contains(history, 'I') THEN 'I' WHEN contains(history, 'Q') THEN 'Q' ELSE history END AS pass1, count(*) AS n FROM conn_raw GROUP BY history),
h2 AS (SELECT history, pass1, CASE WHEN (SELECT count(DISTINCT pass1) + max(CASE WHEN pass1 IS NULL THEN 1 ELSE 0 END) FROM h1) > 5 THEN CASE WHEN contains(pass1, 's') THEN 's' WHEN contains(pass1, 'a') THEN 'a' WHEN contains(pass1, 'd') THEN 'd' WHEN contains(pass1, 'f') THEN 'f' WHEN contains(pass1, 'S') THEN 'S' WHEN contains(pass1, 'A') THEN 'A' WHEN contains(pass1, 'D') THEN 'D' WHEN contains(pass1, 'F') THEN 'F' ELSE pass1 END ELSE pass1 END AS pass2, n FROM h1),
r0 AS (SELECT history, pass2 AS lab, n, 0 AS rounds FROM h2),
r1 AS (SELECT history, CASE WHEN FALSE THEN lab WHEN (SELECT sum(p.n) FROM r0 p WHERE p.lab IS NOT DISTINCT FROM r0.lab) / (SELECT sum(n) FROM h2) * 100 < 0.01 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN FALSE THEN rounds ELSE rounds + 1 END AS rounds FROM r0),
r2 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r1) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r1 p WHERE p.lab IS NOT DISTINCT FROM r1.lab) / (SELECT sum(n) FROM h2) * 100 < 0.05 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r1) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r1),
r3 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r2) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r2 p WHERE p.lab IS NOT DISTINCT FROM r2.lab) / (SELECT sum(n) FROM h2) * 100 < 0.1 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r2) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r2),
r4 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r3) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r3 p WHERE p.lab IS NOT DISTINCT FROM r3.lab) / (SELECT sum(n) FROM h2) * 100 < 0.2 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r3) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r3),
r5 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r4) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r4 p WHERE p.lab IS NOT DISTINCT FROM r4.lab) / (SELECT sum(n) FROM h2) * 100 < 0.3 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r4) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r4),
r6 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r5) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r5 p WHERE p.lab IS NOT DISTINCT FROM r5.lab) / (SELECT sum(n) FROM h2) * 100 < 0.4 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r5) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r5),
r7 AS (SELECT history, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r6) <= 5 THEN lab WHEN (SELECT sum(p.n) FROM r6 p WHERE p.lab IS NOT DISTINCT FROM r6.lab) / (SELECT sum(n) FROM h2) * 100 < 0.5 THEN CASE WHEN lab IN ('s', 'a', 'd', 'f', 'S', 'A', 'D', 'F') THEN 'B' WHEN lab IN ('r', 'i', 'q', '^', 'R', 'I', 'Q') THEN 'M' END ELSE lab END AS lab, n, CASE WHEN (SELECT count(DISTINCT lab) + max(CASE WHEN lab IS NULL THEN 1 ELSE 0 END) FROM r6) <= 5 THEN rounds ELSE rounds + 1 END AS rounds FROM r6)
SELECT history, coalesce(lab, 'NA') AS final_label, CAST(rounds AS INTEGER) AS rounds FROM r7
