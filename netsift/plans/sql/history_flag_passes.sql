WITH h1 AS (SELECT history, CASE WHEN contains(history, 'r') THEN 'r' WHEN contains(history, 'i') THEN 'i' WHEN contains(history, 'q') THEN 'q' WHEN contains(history, '^') THEN '^' WHEN contains(history, 'R') THEN 'R' WHEN contains(history, 'I') THEN 'I' WHEN contains(history, 'Q') THEN 'Q' ELSE history END AS pass1, count(*) AS n FROM conn_raw GROUP BY history),
h2 AS (SELECT history, pass1, CASE WHEN (SELECT count(DISTINCT pass1) + max(CASE WHEN pass1 IS NULL THEN 1 ELSE 0 END) FROM h1) > 5 THEN CASE WHEN contains(pass1, 's') THEN 's' WHEN contains(pass1, 'a') THEN 'a' WHEN contains(pass1, 'd') THEN 'd' WHEN contains(pass1, 'f') THEN 'f' WHEN contains(pass1, 'S') THEN 'S' WHEN contains(pass1, 'A') THEN 'A' WHEN contains(pass1, 'D') THEN 'D' WHEN contains(pass1, 'F') THEN 'F' ELSE pass1 END ELSE pass1 END AS pass2, n FROM h1)
SELECT history, pass1, pass2, n FROM h2
